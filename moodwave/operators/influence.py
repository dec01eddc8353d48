"""Influence of accounts in the graph of who reposts whom.

An account passes most of its influence on to those it reposts, in proportion to how often, and the rest, like all influence of
accounts that repost nobody, to everyone alike. What everyone gets is the same for all, so the influences are in
proportion to the solution of

    value(a) = 1 + PASSED_ON * sum over b of value(b) * share(b, a),

which needs no running total of the accounts that repost nobody. Power iteration solves it. Only accounts that both
repost and are reposted can change after the first step, so the rounds run over those and the links between them.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwave.session import stored

PASSED_ON = 0.85
# Steps between two tables that are written.
STEPS = 4
# Largest relative change in a step after which the values count as found.
TOLERANCE = 2e-5


def repost_links(posts: DataFrame) -> DataFrame:
    """(reposter, author, n): reposts of each author's posts by others, from posts (post_id unique, author_id, repost_of_id).

    The reposts of a post are counted by account before they meet it.
    """
    reposts = posts.where("repost_of_id is not null").groupBy("repost_of_id", F.col("author_id").alias("reposter")).agg(F.count("*").alias("n"))
    authors = posts.select(F.col("post_id").alias("repost_of_id"), F.col("author_id").alias("author"))
    return reposts.join(authors, "repost_of_id").where("reposter <> author").groupBy("reposter", "author").agg(F.sum("n").alias("n"))


def received(links: DataFrame, values: DataFrame) -> DataFrame:
    """(account, value): what each author gets from the reposters among values (account, value), one row per link."""
    return links.join(values.select(F.col("account").alias("reposter"), "value"), "reposter").select(
        F.col("author").alias("account"), (PASSED_ON * F.col("value") * F.col("share")).alias("value"))


def influence(links: DataFrame, folder: str) -> DataFrame:
    """One row per account of links (reposter, author, n): author_id, n_reposts, n_reposters and influence, which sums to 1.

    Tables are written below folder.
    """
    totals = links.groupBy("reposter").agg(F.sum("n").alias("all"))
    links = stored(links.join(totals, "reposter").select("reposter", "author", "n", (F.col("n") / F.col("all")).alias("share")), f"{folder}/links")
    reposters = links.select(F.col("reposter").alias("account")).distinct()
    inner = stored(links.join(reposters.withColumnRenamed("account", "author"), "author", "left_semi"), f"{folder}/inner-links")
    base = stored(reposters.withColumn("value", F.lit(1.0)), f"{folder}/values-0")
    values = base
    for step in count(1):
        for _ in range(STEPS):
            last = values
            values = received(inner, last).unionByName(base.select("account", "value")).groupBy("account").agg(F.sum("value").alias("value"))
        change = last.select("account", F.col("value").alias("last"))
        values = stored(values.join(change, "account").select("account", "value", (1 - F.col("last") / F.col("value")).alias("change")),
                        f"{folder}/values-{step}")
        if (values.agg(F.max("change")).first()[0] or 0) <= TOLERANCE:
            break
    nobody = F.lit(0).cast("bigint")
    accounts = (received(links, values).withColumn("n_reposts", nobody)
                .unionByName(links.select(F.col("author").alias("account"), F.lit(0.0).alias("value"), F.col("n").alias("n_reposts")))
                .withColumn("n_reposters", F.when(F.col("n_reposts") > 0, 1).otherwise(0))
                .unionByName(reposters.select("account", F.lit(0.0).alias("value"), nobody.alias("n_reposts"), F.lit(0).alias("n_reposters")))
                .groupBy("account").agg((1 + F.sum("value")).alias("value"), F.sum("n_reposts").alias("n_reposts"), F.sum("n_reposters").alias("n_reposters")))
    accounts = stored(accounts, f"{folder}/accounts")
    whole = accounts.agg(F.sum("value")).first()[0]
    return accounts.select(F.col("account").alias("author_id"), "n_reposts", "n_reposters", (F.col("value") / F.lit(whole or 1.0)).alias("influence"))
