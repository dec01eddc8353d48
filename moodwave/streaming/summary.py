"""The continuous sentiment job under Structured Streaming.

Posts are read as a stream with a declared schema, an event-time watermark is
set on created_at before anything else, and the same scoring and window
transforms as the batch jobs run in append mode: a window's group counts are
emitted once, all in one micro-batch, when the watermark passes its end, and
never change afterwards. The summary of the windows a batch closes is then a
plain aggregate of that batch, so the job keeps a single state store.

Every filter of the scoring step runs inside a one-row generator above the
watermark (see moodwave.operators.posts.scored_posts), so all input rows,
including those later dropped, advance it.

Outputs go through foreachBatch and are written per batch id with overwrite,
so a batch replayed after a restart replaces its own earlier attempt: no loss
and no repeats. Report lines are written in one folder per language label.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodwave.config import DEFAULT, JobConfig
from moodwave.functions.lexicon import LexiconSets
from moodwave.operators import posts as P
from moodwave.operators import ranking as R
from moodwave.operators import windows as W
from moodwave.sources import feed as FD

DEFAULT_TRIGGER = {"processingTime": "5 seconds"}


def counts_stream(posts: DataFrame, sets: LexiconSets, cfg: JobConfig = DEFAULT, time_col: str = "created_at") -> DataFrame:
    """Streaming sliding-window group counts (window_end, lang, score, hashtag, n).

    In append mode a window's groups are emitted once, when the watermark
    passes the window's end, and all of them in the same micro-batch.
    """
    scored = P.scored_posts(posts.withWatermark(time_col, cfg.watermark), sets, cfg, time_col)
    return W.with_window_end(W.sliding_counts(scored, cfg, time_col)).select(*W.COUNT_COLUMNS)


def summary_stream(posts: DataFrame, sets: LexiconSets, cfg: JobConfig = DEFAULT, time_col: str = "created_at") -> DataFrame:
    """The stream behind the continuous summary: closed windows' group counts.

    Start it with `start(..., summarize=True)`: each micro-batch holds every
    group of the windows it closes, so the batch's summary rows are a plain
    aggregate of the batch. This needs one state store (the group counts)
    instead of a second one for the summary.
    """
    return counts_stream(posts, sets, cfg, time_col)


def feed_groups_stream(feed: DataFrame, sets: LexiconSets, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Scored posts of a feed stream by window, each post once (window_end, post_id, lang, score, hashtag).

    The window is the only state: it keeps each post's first delivery, neutral ones included, so a redelivery never adds
    to it and a late post still counts in the windows that are open. Posts that don't count have score 0; count_groups
    leaves them out once the window is closed.
    """
    posts = FD.posts_of(FD.parse(feed)).withWatermark("created_at", cfg.watermark)
    scored = P.score_versions(posts, sets, cfg, ("msg_id",))
    first = F.min_by(F.struct("lang", "score", "hashtag"), "msg_id").alias("first")
    return (scored.groupBy(F.window("created_at", cfg.window, cfg.slide).alias("window"), "post_id").agg(first)
            .select(F.col("window.end").alias("window_end"), "post_id", "first.*"))


def count_groups(posts: DataFrame) -> DataFrame:
    """Group counts of closed windows from feed_groups_stream's rows."""
    return posts.where(F.col("score") != 0).groupBy("window_end", "lang", "score", "hashtag").agg(F.count("*").alias("n"))


def summarize_closed(counts: DataFrame) -> DataFrame:
    """Summary rows of closed windows from their group counts."""
    return counts.groupBy("window_end", "lang").agg(
        F.count("*").alias("n_groups"),
        F.sum("score").cast("bigint").alias("score_sum"),
        F.sum("n").cast("bigint").alias("n_posts"),
        F.sum(F.col("n") * F.col("score")).cast("bigint").alias("weighted_score_sum"),
    ).select(*W.SUMMARY_COLUMNS)


def _batch_writer(out_dir: str, cfg: JobConfig, summarize: bool, shape: Callable[[DataFrame], DataFrame] | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        shaped = shape(batch) if shape else batch
        rows = (summarize_closed(shaped) if summarize else shaped).persist()
        rows.write.mode("overwrite").parquet(f"{out_dir}/rows/batch={batch_id}")
        if summarize:
            lines = R.summary_report_lines(rows, cfg).withColumn("batch", F.lit(batch_id))
            (lines.select("label", "batch", "line").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .partitionBy("label", "batch").text(f"{out_dir}/lines"))
        rows.unpersist()
    return write


def start(rows: DataFrame, out_dir: str, checkpoint: str, cfg: JobConfig = DEFAULT,
          trigger: dict | None = None, summarize: bool = False, name: str | None = None,
          shape: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Run closed-window counts in append mode into out_dir/rows (Parquet, one
    folder per batch). With summarize, the rows are each batch's summary rows
    and their report lines also go to out_dir/lines (text, one folder per label).
    shape turns the rows of a batch's closed windows into what is summarized or written."""
    writer = (rows.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_writer(out_dir, cfg, summarize, shape))
              .trigger(**(trigger or DEFAULT_TRIGGER)))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def read_rows(spark: SparkSession, out_dir: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/rows").select(*columns)


def read_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.text(f"{out_dir}/lines").select("label", F.col("value").alias("line"))
