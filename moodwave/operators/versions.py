"""Current state of redelivered and edited posts: latest arrival wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(posts: DataFrame, key: str = "post_id", order: str = "received_at") -> DataFrame:
    """One row per key: the row with the greatest `order` value.

    A hash aggregate with max_by keeps at most one candidate per key and task
    before the shuffle, so a key delivered very many times is combined
    map-side. Among rows tied on `order`, any one is kept.
    """
    cols = posts.columns
    return (
        posts.groupBy(key)
        .agg(F.max_by(F.struct(*cols), F.col(order)).alias("_row"))
        .select("_row.*")
    )
