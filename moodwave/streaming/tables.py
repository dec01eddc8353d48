"""Tables kept up to date by streams: the current version of every post, and the feed's posts, quarantine and delete notices.

Posts lie in keyed tables: each micro-batch replaces and removes stored rows, and a batch repeated after a
restart changes nothing. Quarantine and delete notices only grow: a batch writes its own folder, with overwrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from moodwave.sinks.keyed import KeyedTable
from moodwave.sources import feed as FD
from moodwave.sources.tables import POSTS

DEFAULT_TRIGGER = {"processingTime": "5 seconds"}

INGESTED = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("author_id", T.LongType()),
    T.StructField("msg_id", T.LongType()),
    T.StructField("deleted", T.BooleanType()),
])


def latest_posts_table(path: str) -> KeyedTable:
    """Posts by id; the latest arrival wins."""
    return KeyedTable(path, POSTS, ["post_id"], "received_at")


def ingested_table(path: str) -> KeyedTable:
    """Feed posts by id. The first delivery wins, and a deleted post's id stays without its content, so later copies stay out."""
    return KeyedTable(path, INGESTED, ["post_id"], "struct(deleted, -msg_id)")


def start_latest_versions(posts: DataFrame, table_dir: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Merge a post stream into the current-state table at table_dir (latest received_at wins)."""
    table = latest_posts_table(table_dir)
    return (posts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, _: table.merge(batch))
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())


def read_latest_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per post id."""
    return latest_posts_table(table_dir).read(spark)


def feed_changes(parsed: DataFrame, apply_deletes: bool) -> DataFrame:
    """Rows for the ingested table: the posts of parsed messages and, with apply_deletes, an empty row per delete notice."""
    posts = FD.posts_of(parsed).withColumn("deleted", F.lit(False))
    if not apply_deletes:
        return posts
    return posts.unionByName(FD.deleted_ids(parsed).withColumn("deleted", F.lit(True)), allowMissingColumns=True)


def start_feed_ingest(feed: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
                      apply_deletes: bool = False) -> StreamingQuery:
    """Parse a feed stream into out_dir/posts (first delivery per post id), out_dir/quarantine (bad messages with payload
    and reason) and out_dir/deletes (post ids named by delete notices). Limit notices are dropped.

    With apply_deletes, a notice also removes its post from out_dir/posts, whether it comes before or after the post.
    """
    posts = ingested_table(f"{out_dir}/posts")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        parsed = FD.parse(batch).persist()
        posts.merge(feed_changes(parsed, apply_deletes))
        for name, rows in (("quarantine", FD.quarantine(parsed)), ("deletes", FD.deleted_ids(parsed))):
            rows.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch={batch_id}")
        parsed.unpersist()

    return (feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(ingest)
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored posts, one row per post id."""
    return ingested_table(f"{out_dir}/posts").read(spark).where(~F.col("deleted")).drop("deleted")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Unusable messages (msg_id, arrived_at, reason, payload)."""
    return spark.read.parquet(f"{out_dir}/quarantine").drop("batch")


def read_deleted(spark: SparkSession, out_dir: str) -> DataFrame:
    """Distinct post ids named by delete notices."""
    return spark.read.parquet(f"{out_dir}/deletes").select("post_id").distinct()
