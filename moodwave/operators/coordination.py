"""Pairs of accounts that repost the same posts at nearly the same time, as coordinated campaigns do.

Time is cut into spans as long as two reposts may lie apart. Reposts in the same span are close; those in neighbouring
spans are if the last of one and the first of the other are. So an account's reposts of a post within a span are one
row, and accounts meet only near each other in time: never all accounts that ever reposted a post.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwave.session import stored

WITHIN_SECONDS = 60


def close_pairs(spans: DataFrame, within: int) -> DataFrame:
    """(repost_of_id, account_a, account_b), a < b: pairs close on a post, from its accounts' spans (span, first, last)."""
    earlier = spans.select("repost_of_id", "span", F.col("account").alias("one"), "last")
    later = spans.select("repost_of_id", F.col("account").alias("other"), "first", F.explode(F.array(F.lit(0), F.lit(1))).alias("ahead"),
                         F.col("span").alias("own")).withColumn("span", F.col("own") - F.col("ahead")).drop("own")
    same = (F.col("ahead") == 0) & (F.col("one") < F.col("other"))
    next_to = (F.col("ahead") == 1) & (F.col("one") != F.col("other")) & (F.col("first") - F.col("last") <= within)
    return (earlier.join(later, ["repost_of_id", "span"]).where(same | next_to)
            .select("repost_of_id", F.least("one", "other").alias("account_a"), F.greatest("one", "other").alias("account_b")).distinct())


def coordinated_reposts(posts: DataFrame, folder: str, within_seconds: int = WITHIN_SECONDS) -> DataFrame:
    """(author_a, author_b, n_close, n_common) per pair of accounts that reposted a post at most within_seconds apart.

    posts: post_id unique, author_id, created_at, repost_of_id. n_close counts the posts on which they are close, n_common
    those that both reposted at any time. Tables are written below folder.
    """
    within = within_seconds * 1_000_000
    time = F.unix_micros("created_at")
    spans = stored(posts.where("repost_of_id is not null").groupBy("repost_of_id", F.col("author_id").alias("account"), F.floor(time / within).alias("span"))
                   .agg(F.min(time).alias("first"), F.max(time).alias("last")), f"{folder}/spans")
    pairs = close_pairs(spans, within).groupBy("account_a", "account_b").agg(F.count("*").alias("n_close"))
    pairs = stored(pairs, f"{folder}/pairs")
    # Common posts are looked up from the account with fewer reposts, so one that reposts very much is never expanded for each partner.
    reposts = spans.select("account", "repost_of_id").distinct()
    totals = reposts.groupBy("account").agg(F.count("*").alias("n"))
    a, b = (totals.select(F.col("account").alias(f"account_{side}"), F.col("n").alias(f"n_{side}")) for side in "ab")
    fewer = F.col("n_a") <= F.col("n_b")
    asked = pairs.join(a, "account_a").join(b, "account_b").select(
        "account_a", "account_b", "n_close", F.when(fewer, F.col("account_a")).otherwise(F.col("account_b")).alias("account"),
        F.when(fewer, F.col("account_b")).otherwise(F.col("account_a")).alias("partner"))
    common = asked.join(reposts, "account").drop("account").withColumnRenamed("partner", "account").join(
        reposts, ["account", "repost_of_id"], "left_semi")
    return common.groupBy(F.col("account_a").alias("author_a"), F.col("account_b").alias("author_b")).agg(
        F.first("n_close").alias("n_close"), F.count("*").alias("n_common"))
