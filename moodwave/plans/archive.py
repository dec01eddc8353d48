"""Archive jobs: raw posts as compressed JSON, replay of the summary from the
archive, and per-arrival-batch text dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwave.config import DEFAULT, JobConfig
from moodwave.operators import posts as P
from moodwave.operators import windows as W
from moodwave.plans.common import lexicon_sets
from moodwave.session import new_run_dir
from moodwave.sinks import archive as A
from moodwave.sinks import text as TS
from moodwave.sources import tables


def raw_post_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every posts row to a fresh archive folder and return the archive read back."""
    path = new_run_dir(spark, "post-archive")
    A.append_archive(tables.posts(spark, data_dir), path)
    return A.read_archive(spark, path, tables.POSTS)


def archive_replay_summary(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The sentiment summary computed from the compressed JSON archive of the posts."""
    archived = raw_post_archive(spark, data_dir)
    return W.sentiment_summary(P.scored_posts(archived, lexicon_sets(spark, data_dir), cfg), cfg)


def raw_batch_text_dump(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Every post as a JSON line, in one folder per 5-second arrival batch; read back."""
    posts = tables.posts(spark, data_dir)
    batch_end = F.window("received_at", cfg.slide).getField("end")
    lines = posts.select(batch_end.alias("batch_end"), A.json_lines(posts).alias("line"))
    path = new_run_dir(spark, "batch-dump")
    TS.write_partitioned_lines(lines, path, ["batch_end"])
    return TS.read_partitioned_lines(spark, path, {"batch_end": "timestamp"})
