"""Leanings of unlisted words, from the listed words they appear with, directly or through other words.

A positive word has leaning 1, a negative one 0, and a post the mean leaning of its distinct words. Every other word follows

    leaning(w) = (1 - PASSED_ON) / 2 + PASSED_ON * mean leaning of the posts that hold w.

These linear equations have eigenvalues between 1 - PASSED_ON and 1, so Chebyshev iteration solves them in about a
third of the rounds of plain repetition, without sums over all words. What an equation is off by bounds the error.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodwave.config import DEFAULT, JobConfig
from moodwave.functions.lexicon import LexiconSets
from moodwave.operators import posts as P
from moodwave.operators.versions import latest_versions
from moodwave.session import stored

PASSED_ON = 0.85
# Largest error of a leaning: a third of a thousandth of the smallest one possible.
TOLERANCE = 2.5e-5


def word_sets(posts: DataFrame, sets: LexiconSets, cfg: JobConfig = DEFAULT) -> DataFrame:
    """(lang, words, n): the distinct sets of meaningful words of the latest versions of posts, and how many posts have each.

    Words are taken before versions are compared, so texts never move; posts with the same words go on as one row.
    """
    routed = P.is_routed("lang", cfg) & F.col("text").isNotNull()
    words = F.when(routed, F.array_sort(F.array_distinct(sets.meaningful_words("lang", "text"))))
    rows = posts.select("post_id", "received_at", "lang", words.alias("words"))
    return latest_versions(rows).where(F.size("words") > 0).groupBy("lang", "words").agg(F.count("*").alias("n"))


def leanings(sets_of_words: DataFrame, sets: LexiconSets, folder: str) -> DataFrame:
    """(lang, word, n_posts, leaning) of every word without polarity in sets_of_words (lang, words, n). Writes tables below folder."""
    numbered = stored(sets_of_words.withColumn("held_by", F.monotonically_increasing_id()), f"{folder}/word-sets")
    seen = numbered.select("held_by", "lang", "n", F.size("words").alias("size"), F.explode("words").alias("word"))
    seen = seen.withColumn("polarity", sets.polarity("lang", "word"))
    same_set = Window.partitionBy("held_by")
    seen = seen.withColumn("positive", F.count(F.when(F.col("polarity") == 1, 1)).over(same_set)).withColumn(
        "open", F.count(F.when(F.col("polarity") == 0, 1)).over(same_set)).where("polarity = 0")
    seen = stored(seen.drop("polarity"), f"{folder}/seen")
    words = stored(seen.groupBy("lang", "word").agg(F.sum("n").alias("n_posts")).withColumn("id", F.monotonically_increasing_id()), f"{folder}/words")
    links = stored(seen.join(words, ["lang", "word"]).select(
        "held_by", "id", "positive", "open", (PASSED_ON * F.col("n") / (F.col("n_posts") * F.col("size"))).alias("share")), f"{folder}/links")
    # All leanings start at 1/2; `off` is what each word's equation then lacks.
    middle, reach = 1 - PASSED_ON / 2, PASSED_ON / 2
    weight = reach / middle
    off = F.sum(F.col("share") * (F.col("positive") + F.col("open") / 2)) - PASSED_ON / 2
    values = links.groupBy("id").agg(off.alias("off")).select("id", F.lit(0.5).alias("leaning"), "off", (F.col("off") / middle).alias("change"))
    values = stored(values, f"{folder}/leanings-0")
    for step in count(1):
        if (values.agg(F.max(F.abs("off"))).first()[0] or 0) <= TOLERANCE * (1 - PASSED_ON):
            break
        received = (links.select("held_by", "id", "share").join(values.select("id", "change"), "id")
                    .select("id", (F.col("share") * F.sum("change").over(same_set)).alias("got"))
                    .groupBy("id").agg(F.sum("got").alias("got")))
        last, weight = weight, 1 / (2 * middle / reach - weight)
        off = F.col("off") - F.col("change") + F.col("got")
        values = stored(values.join(received, "id").select(
            "id", (F.col("leaning") + F.col("change")).alias("leaning"), off.alias("off"),
            (weight * last * F.col("change") + 2 * weight / reach * off).alias("change")), f"{folder}/leanings-{step}")
    return words.join(values, "id").select("lang", "word", "n_posts", "leaning")
