"""Declared schemas of the input tables and readers for them.

Reading with a declared schema keeps batch and streaming plans identical and
avoids a schema-inference pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from moodwave.session import table_path

AUTHOR = T.StructType([
    T.StructField("handle", T.StringType()),
    T.StructField("followers", T.LongType()),
    T.StructField("verified", T.BooleanType()),
])

PLACE = T.StructType([
    T.StructField("country_code", T.StringType()),
    T.StructField("name", T.StringType()),
])

POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("author_id", T.LongType()),
    T.StructField("author", AUTHOR),
    T.StructField("reply_to_post_id", T.LongType()),
    T.StructField("repost_of_id", T.LongType()),
    T.StructField("source_app", T.StringType()),
    T.StructField("place", PLACE),
])

FEED_MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("channel", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

POST_LABELS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("annotator_id", T.LongType()),
    T.StructField("polarity", T.IntegerType()),
    T.StructField("labeled_at", T.TimestampType()),
])

WORD_LISTS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("entry", T.StringType()),
])

SCHEMAS = {
    "posts": POSTS,
    "feed_messages": FEED_MESSAGES,
    "post_labels": POST_LABELS,
    "word_lists": WORD_LISTS,
}


def use_utc(spark: SparkSession) -> None:
    """All times of the data model are UTC: report stamps, folder names and parsed
    feed times are rendered in the session time zone, so jobs pin it to UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from a folder of Parquet tables."""
    use_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_messages")


def post_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_labels")


def word_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_lists")


# Input of one micro-batch: bounds the state that a replay of a large table builds up at once.
BATCH_BYTES = 4 << 30


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as a stream: its files are the stream's input, in order.

    The path is passed as a glob that names the table, so the same table the
    batch jobs read is replayed without a copy.
    """
    use_utc(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    path = table_path(data_dir, name)
    return reader.parquet(path if _is_dir(spark, path) else _as_glob(path))


def _as_glob(path: str) -> str:
    # A one-character class turns a plain file path into a glob that matches
    # only that file, which the file stream source accepts.
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
