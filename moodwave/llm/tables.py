"""Readers of the corpus tables and the shared folder for intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from moodwave.session import shared_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand labels: doc_id, quality, toxic."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw web pages: page_id, url, html."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write frame once as Parquet in the shared folder and read it back, so later steps and retries don't recompute it."""
    spark = frame.sparkSession
    path = f"{shared_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def stored_alone(frame: DataFrame, name: str) -> DataFrame:
    """Like stored, for steps that shuffle much more than they return: their shuffle files are removed once the result is written."""
    conf, key = frame.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key, None)
    conf.set(key, "true")
    try:
        return stored(frame, name)
    finally:
        if before is None:
            conf.unset(key)
        else:
            conf.set(key, before)
