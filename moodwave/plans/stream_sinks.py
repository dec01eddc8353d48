"""Streaming sources and sinks of the live job, each replayed over the stored
tables: the post stream itself, the gzip JSON archive, the summary report
lines, the per-window result text and the raw per-batch text dump.

Every job reads with a declared schema, writes under the shared folder with a
checkpoint, and returns what its sink holds, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwave.config import DEFAULT, JobConfig
from moodwave.operators import ranking as R
from moodwave.plans.common import lexicon_sets
from moodwave.session import new_run_dir
from moodwave.sinks import archive as A
from moodwave.sinks import text as TS
from moodwave.sources import tables
from moodwave.streaming import summary as SS

REPLAY = {"availableNow": True}


def post_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the posts as a stream into a Parquet table (exactly once through the
    file sink's commit log) and return the table."""
    run = new_run_dir(spark, "post-stream")
    source = tables.stream_table(spark, data_dir, "posts", max_files_per_trigger)
    (source.writeStream.format("parquet").option("checkpointLocation", f"{run}/checkpoint")
     .trigger(**REPLAY).start(f"{run}/posts").awaitTermination())
    return spark.read.schema(tables.POSTS).parquet(f"{run}/posts")


def json_archive_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw-post archive written by a stream: gzip JSON lines, read back with the posts schema."""
    run = new_run_dir(spark, "archive-stream")
    A.start_archive_stream(tables.stream_table(spark, data_dir, "posts"), f"{run}/archive",
                           f"{run}/checkpoint", REPLAY).awaitTermination()
    return A.read_archive(spark, f"{run}/archive", tables.POSTS)


def summary_line_sink(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The continuous summary's report lines, one folder per language label, read back."""
    run = new_run_dir(spark, "summary-lines")
    rows = SS.summary_stream(tables.stream_table(spark, data_dir, "posts"), lexicon_sets(spark, data_dir), cfg)
    SS.start(rows, f"{run}/out", f"{run}/checkpoint", cfg, REPLAY, summarize=True).awaitTermination()
    return SS.read_lines(spark, f"{run}/out")


def result_text_sink(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Each closed window's count rows saved as text by a stream, one folder per
    batch, label and window end, read back as (label, window_end, line).

    Writing a batch's folder with overwrite makes a replayed batch replace its
    own earlier attempt.
    """
    run = new_run_dir(spark, "result-text")
    counts = SS.counts_stream(tables.stream_table(spark, data_dir, "posts"), lexicon_sets(spark, data_dir), cfg)

    def write(batch: DataFrame, batch_id: int) -> None:
        TS.write_partitioned_lines(R.window_result_lines(batch, cfg), f"{run}/text/batch={batch_id}",
                                   ["label", "window_end"], mode="overwrite", encoded=True)

    (counts.writeStream.outputMode("append").option("checkpointLocation", f"{run}/checkpoint")
     .foreachBatch(write).trigger(**REPLAY).start().awaitTermination())
    back = TS.read_partitioned_lines(spark, f"{run}/text", {"label": "string", "window_end": "timestamp"},
                                     encoded=True)
    return back


def raw_text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw post as one JSON text line, written by a stream's text sink; read back as (line)."""
    run = new_run_dir(spark, "raw-text")
    source = tables.stream_table(spark, data_dir, "posts")
    (source.select(A.json_lines(source).alias("value")).writeStream.format("text")
     .option("checkpointLocation", f"{run}/checkpoint").trigger(**REPLAY).start(f"{run}/text").awaitTermination())
    return spark.read.text(f"{run}/text").select(F.col("value").alias("line"))
