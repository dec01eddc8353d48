"""Raw post archive: gzip-compressed JSON lines appended to a folder.

Timestamps are written with microseconds so a read-back with the declared
schema returns every row exactly. Appends add new files and never touch
earlier ones. The streaming variant uses Spark's file sink, whose commit log
makes a restart from the checkpoint neither lose nor repeat rows; it writes to
its own folder because batch readers of that folder then read through the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_OPTIONS = {"timestampFormat": TIMESTAMP_FORMAT, "compression": "gzip"}


def append_archive(df: DataFrame, path: str) -> None:
    df.write.mode("append").options(**JSON_OPTIONS).json(path)


def read_archive(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", TIMESTAMP_FORMAT).json(path)


def start_archive_stream(posts: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    writer = (posts.writeStream.format("json").options(**JSON_OPTIONS)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start(path)


def json_lines(df: DataFrame) -> F.Column:
    """Each row as one JSON object, nested structs as objects, microsecond timestamps."""
    return F.to_json(F.struct(*df.columns), {"timestampFormat": TIMESTAMP_FORMAT})
