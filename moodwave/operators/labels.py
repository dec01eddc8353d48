"""Hand polarity labels: votes, consensus and agreement.

Each annotator's latest vote on a post counts once. Both steps are hash
aggregates with partial aggregation, keyed first on (post, annotator), then on
post, so no post's labels are ever gathered into one list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_votes(labels: DataFrame) -> DataFrame:
    """(post_id, annotator_id, vote): the annotator's latest non-null polarity.

    Ties on labeled_at go to the highest polarity. vote is null when the
    annotator only skipped.
    """
    order = F.when(F.col("polarity").isNotNull(), F.struct("labeled_at", "polarity"))
    return labels.groupBy("post_id", "annotator_id").agg(F.max_by("polarity", order).alias("vote"))


def consensus(votes: DataFrame) -> DataFrame:
    """(post_id, n_votes, consensus, agreement) for every post with a label row.

    consensus is the polarity with strictly the most votes, null on a tie or
    without votes; agreement is its share of the votes.
    """
    counts = votes.groupBy("post_id").agg(
        F.count("vote").alias("n_votes"),
        *[F.count(F.when(F.col("vote") == v, 1)).alias(f"n_{i}") for i, v in enumerate((-1, 0, 1))],
    )
    n = [F.col(f"n_{i}") for i in range(3)]
    top = F.greatest(*n)
    winners = sum(F.when(c == top, 1).otherwise(0) for c in n)
    pick = F.when(n[0] == top, -1).when(n[1] == top, 0).otherwise(1)
    cons = F.when((F.col("n_votes") > 0) & (winners == 1), pick)
    return counts.select(
        "post_id", "n_votes", cons.cast("int").alias("consensus"),
        F.when(cons.isNotNull(), top / F.col("n_votes")).cast("double").alias("agreement"),
    )


def annotator_agreement(votes: DataFrame, cons: DataFrame) -> DataFrame:
    """Per annotator: posts voted on, votes equal to the consensus, and the rate."""
    cast = votes.where(F.col("vote").isNotNull())
    joined = cast.join(cons.select("post_id", "consensus"), "post_id", "left")
    agree = F.col("consensus").isNotNull() & (F.col("consensus") == F.col("vote"))
    return joined.groupBy("annotator_id").agg(
        F.count("*").alias("n_votes"), F.count(F.when(agree, 1)).alias("n_agree")
    ).withColumn("rate", (F.col("n_agree") / F.col("n_votes")).cast("double"))
