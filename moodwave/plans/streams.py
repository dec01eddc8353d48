"""Streaming jobs replayed over the stored tables.

Each job reads its table as a stream, runs to the end of the available input
(`availableNow`) with a checkpoint under the shared folder, and returns what
the stream emitted. The same functions with the default 5-second trigger run
the live jobs.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from moodwave.config import DEFAULT, JobConfig
from moodwave.operators import ranking as R
from moodwave.operators import windows as W
from moodwave.plans.common import lexicon_sets
from moodwave.plans.labels import train_polarity_model
from moodwave.session import new_run_dir
from moodwave.sources import feed as FD
from moodwave.sources import tables
from moodwave.streaming import classify as SC
from moodwave.streaming import corrections as SK
from moodwave.streaming import late as SL
from moodwave.streaming import summary as SS

REPLAY = {"availableNow": True}
# Redelivered copies keep their first arrival time and follow up to 20 seconds later.
ARRIVAL = replace(DEFAULT, watermark_seconds=30)


def sentiment_summary_stream(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT,
                             max_files_per_trigger: int | None = None, time_col: str = "created_at") -> DataFrame:
    """The sentiment summary computed by the continuous job, replayed over the stored posts."""
    run = new_run_dir(spark, "summary-stream")
    source = tables.stream_table(spark, data_dir, "posts", max_files_per_trigger)
    rows = SS.summary_stream(source, lexicon_sets(spark, data_dir), cfg, time_col)
    SS.start(rows, f"{run}/out", f"{run}/checkpoint", cfg, REPLAY, summarize=True).awaitTermination()
    return SS.read_rows(spark, f"{run}/out", W.SUMMARY_COLUMNS)


def sentiment_summary_arrival_stream(spark: SparkSession, data_dir: str, cfg: JobConfig = ARRIVAL,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The continuous summary with windows and watermark on arrival time (received_at)."""
    return sentiment_summary_stream(spark, data_dir, cfg, max_files_per_trigger, time_col="received_at")


def sliding_counts_stream(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Sliding-window group counts computed by a stream, replayed over the stored posts."""
    run = new_run_dir(spark, "counts-stream")
    source = tables.stream_table(spark, data_dir, "posts", max_files_per_trigger)
    rows = SS.counts_stream(source, lexicon_sets(spark, data_dir), cfg)
    SS.start(rows, f"{run}/out", f"{run}/checkpoint", cfg, REPLAY).awaitTermination()
    return SS.read_rows(spark, f"{run}/out", W.COUNT_COLUMNS)


def feed_sentiment_summary_stream(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """From raw payloads to the summary: parse, quarantine, count each post once, score, window."""
    run = new_run_dir(spark, "feed-summary-stream")
    sets = lexicon_sets(spark, data_dir)
    feed = tables.stream_table(spark, data_dir, "feed_messages", max_files_per_trigger)
    quarantine = (FD.quarantine(FD.parse(feed)).writeStream.format("parquet")
                  .option("checkpointLocation", f"{run}/quarantine-checkpoint")
                  .trigger(**REPLAY).start(f"{run}/quarantine"))
    SS.start(SS.feed_groups_stream(feed, sets, cfg), f"{run}/out", f"{run}/checkpoint", cfg, REPLAY, summarize=True,
             shape=SS.count_groups).awaitTermination()
    quarantine.awaitTermination()
    return SS.read_rows(spark, f"{run}/out", W.SUMMARY_COLUMNS)


def sentiment_summary_corrected(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """The summary kept true: late posts and delete notices of the feed correct windows that were already reported."""
    run = new_run_dir(spark, "corrected-summary")
    feed = tables.stream_table(spark, data_dir, "feed_messages", max_files_per_trigger)
    SK.start(feed, lexicon_sets(spark, data_dir), run, cfg, REPLAY).awaitTermination()
    return SK.read_summary(spark, run)


def window_top_k_report_stream(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """The live ranking: each window's top-k text report, written once as the window closes.

    All groups of a window leave the stream in one micro-batch, so the batch ranks them as the stored table would be.
    """
    run = new_run_dir(spark, "top-k-stream")
    source = tables.stream_table(spark, data_dir, "posts", max_files_per_trigger)
    SS.start(SS.counts_stream(source, lexicon_sets(spark, data_dir), cfg), f"{run}/out", f"{run}/checkpoint", cfg, REPLAY,
             shape=lambda counts: R.window_top_k_report(counts, cfg)).awaitTermination()
    return SS.read_rows(spark, f"{run}/out", ["window_end", "lang", "line_no", "line"])


def predicted_sentiment_stream(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """The live series with learned polarity: a classifier is trained on the hand labels and saved, then loaded by the stream."""
    run = new_run_dir(spark, "predicted-stream")
    train_polarity_model(spark, data_dir, f"{run}/model", cfg)
    source = tables.stream_table(spark, data_dir, "posts", max_files_per_trigger)
    SS.start(SC.polarity_counts_stream(source, f"{run}/model", cfg), f"{run}/out", f"{run}/checkpoint", cfg, REPLAY).awaitTermination()
    return SS.read_rows(spark, f"{run}/out", ["window_end", "lang", "n_posts", "n_negative", "n_neutral", "n_positive"])


def late_rows_dropped(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT, batches: int = SL.BATCHES) -> DataFrame:
    """Per language: scored posts that a live run left out of some or all of their windows, because they came after the watermark."""
    return SL.late_row_report(tables.posts(spark, data_dir), lexicon_sets(spark, data_dir), new_run_dir(spark, "late-rows"), cfg, batches)
