"""Sentiment shifts: how far a minute's mean score departs from the half hour before it.

Posts are reduced to a count, a sum and a sum of squares per language and minute. Each minute then adds itself to
the baselines of the minutes after it, so one more small aggregate gives every baseline and no task holds a whole
language. All sums are whole numbers, which makes the result independent of the order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MINUTE = 60
BASELINE_MINUTES = 30


def minute_end(time_col: str = "created_at") -> F.Column:
    """End of the minute that holds the time."""
    return F.window(time_col, f"{MINUTE} seconds").getField("end")


def with_baselines(minutes: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Per window_end and keys: the minute's own measures, and as base_<measure> their sums over the minutes before it.

    Rows exist for every minute that has either. minutes has window_end, keys and measures, one row per minute and keys.
    """
    ahead = F.explode(F.sequence(F.lit(0), F.lit(BASELINE_MINUTES))).alias("ahead")
    spread = minutes.select("*", ahead).withColumn("window_end", F.timestamp_add("SECOND", F.col("ahead") * MINUTE, F.col("window_end")))
    own = F.col("ahead") == 0
    return spread.groupBy("window_end", *keys).agg(
        *[F.coalesce(F.sum(F.when(own, F.col(m))), F.lit(0)).alias(m) for m in measures],
        *[F.coalesce(F.sum(F.when(~own, F.col(m))), F.lit(0)).alias(f"base_{m}") for m in measures])


def sentiment_shifts(scored: DataFrame) -> DataFrame:
    """(window_end, lang, n_posts, mean_score, baseline_mean, shift) per minute with posts, from scored posts.

    shift is the departure from the baseline's mean in standard errors of the minute's mean; null without a baseline or
    with one whose scores are all equal.
    """
    score = F.col("score").cast("bigint")
    minutes = scored.groupBy(minute_end().alias("window_end"), "lang").agg(
        F.count("*").alias("n"), F.sum(score).alias("total"), F.sum(score * score).alias("squares"))
    rows = with_baselines(minutes, ["lang"], ["n", "total", "squares"]).where("n > 0")
    mean, base_mean = F.col("total") / F.col("n"), F.when(F.col("base_n") > 0, F.try_divide("base_total", "base_n"))
    wide = {name: F.col(name).cast("decimal(19,0)") for name in ("base_n", "base_total", "base_squares")}
    # The variance times the squared count: exactly 0 for equal scores.
    spread = wide["base_n"] * wide["base_squares"] - wide["base_total"] * wide["base_total"]
    deviation = F.when(spread > 0, F.sqrt(spread.cast("double")) / F.col("base_n"))
    return rows.select("window_end", "lang", F.col("n").alias("n_posts"), mean.alias("mean_score"), base_mean.alias("baseline_mean"),
                       ((mean - base_mean) * F.sqrt("n") / deviation).alias("shift"))


def shift_words(scored: DataFrame, hits: DataFrame) -> DataFrame:
    """What each word adds to a minute's departure from its baseline (window_end, lang, word, polarity, n_hits, n_baseline_hits, contribution).

    hits has a row per occurrence of a polar word in the scored posts: created_at, lang, word, polarity. The contributions of
    a minute add up to its mean score minus its baseline's. Minutes without posts or without a baseline have no rows.
    """
    end = minute_end().alias("window_end")
    posts = with_baselines(scored.groupBy(end, "lang").agg(F.count("*").alias("n")), ["lang"], ["n"]).where("n > 0 and base_n > 0")
    words = with_baselines(hits.groupBy(end, "lang", "word", "polarity").agg(F.count("*").alias("hits")), ["lang", "word", "polarity"], ["hits"])
    # One fraction, so that equal shares give exactly 0.
    wide = {name: F.col(name).cast("decimal(18,0)") for name in ("hits", "base_hits", "n", "base_n")}
    difference = wide["hits"] * wide["base_n"] - wide["base_hits"] * wide["n"]
    signed = F.when(F.col("polarity") > 0, difference).otherwise(-difference)
    return words.join(posts, ["window_end", "lang"]).select(
        "window_end", "lang", "word", "polarity", F.col("hits").alias("n_hits"), F.col("base_hits").alias("n_baseline_hits"),
        (signed.cast("double") / F.col("n") / F.col("base_n")).alias("contribution"))
