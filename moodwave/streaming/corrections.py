"""A stored sentiment summary in which no window is ever final.

The live job closes windows and ignores what comes later. Here a late post, a redelivery or a delete notice corrects the
windows it belongs to, however old they are. Three keyed tables hold the state: the scored posts, the
batch that last touched each window, and the summary itself. A batch first notes the windows it touches, then changes
the posts, then computes those windows anew. A batch that stops in between is sent again and finds its windows noted.

Every batch rewrites the buckets of its posts, so on a large feed run it each few minutes beside the live job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from moodwave.config import DEFAULT, JobConfig
from moodwave.functions.lexicon import LexiconSets
from moodwave.operators import posts as P
from moodwave.operators import windows as W
from moodwave.sinks.keyed import KeyedTable
from moodwave.sources import feed as FD

DEFAULT_TRIGGER = {"processingTime": "5 minutes"}

SCORED = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("lang", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("hashtag", T.StringType()),
    T.StructField("msg_id", T.LongType()),
    T.StructField("deleted", T.BooleanType()),
])
TOUCHED = T.StructType([
    T.StructField("window_end", T.TimestampType()),
    T.StructField("lang", T.StringType()),
    T.StructField("batch", T.LongType()),
])
MEASURES = W.SUMMARY_COLUMNS[2:]
SUMMARY = T.StructType([*TOUCHED.fields, *(T.StructField(name, T.LongType()) for name in MEASURES)])


def summary_table(out_dir: str) -> KeyedTable:
    """Summary rows by window and language; one without posts left counts none."""
    return KeyedTable(f"{out_dir}/summary", SUMMARY, ["window_end", "lang"], "batch")


def scored_changes(parsed: DataFrame, sets: LexiconSets, cfg: JobConfig) -> DataFrame:
    """A scored row for each delivered post of parsed messages, and an empty one for each deleted id."""
    posts = P.score_versions(FD.posts_of(parsed), sets, cfg, ("msg_id",)).withColumn("deleted", F.lit(False))
    return posts.unionByName(FD.deleted_ids(parsed).withColumn("deleted", F.lit(True)), allowMissingColumns=True).select(*SCORED.fieldNames())


def windows_of(scored: DataFrame, cfg: JobConfig) -> DataFrame:
    """Windows and languages (window_end, lang) in which these posts count."""
    ends = scored.where(F.col("score") != 0).select(F.window("created_at", cfg.window, cfg.slide)["end"].alias("window_end"), "lang")
    return ends.distinct()


def start(feed: DataFrame, sets: LexiconSets, out_dir: str, cfg: JobConfig = DEFAULT, trigger: dict | None = None) -> StreamingQuery:
    """Keep the summary of a feed stream below out_dir, with its checkpoint."""
    posts = KeyedTable(f"{out_dir}/posts", SCORED, ["post_id"], "struct(deleted, -msg_id)")
    touched = KeyedTable(f"{out_dir}/touched", TOUCHED, ["window_end", "lang"], "batch")
    summary = summary_table(out_dir)

    def correct(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changes = scored_changes(FD.parse(batch), sets, cfg).persist()
        before = posts.read(spark).join(changes.select("post_id"), "post_id", "left_semi")
        touched.merge(windows_of(before.unionByName(changes), cfg).withColumn("batch", F.lit(batch_id)))
        posts.merge(changes)
        changes.unpersist()
        windows = touched.read(spark).where(F.col("batch") == batch_id)
        first, last = windows.agg(F.min("window_end"), F.max("window_end")).first()
        if first is not None:
            since = F.timestamp_add("SECOND", F.lit(-cfg.window_seconds), F.lit(first))
            counting = posts.read(spark).where(~F.col("deleted") & (F.col("score") != 0)
                                               & (F.col("created_at") >= since) & (F.col("created_at") < F.lit(last)))
            summary.merge(windows.join(W.sentiment_summary(counting, cfg), ["window_end", "lang"], "left").fillna(0, MEASURES))

    return (feed.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint").foreachBatch(correct)
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())


def read_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """The summary of all messages read so far."""
    return summary_table(out_dir).read(spark).where(F.col("n_posts") > 0).select(*W.SUMMARY_COLUMNS)
