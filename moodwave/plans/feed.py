"""Jobs over the raw feed: ingest, quarantine, delete notices and schema inference."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from moodwave.session import new_run_dir
from moodwave.sources import tables
from moodwave.streaming import tables as ST

REPLAY = {"availableNow": True}
# Types of JSON values that tables lack, outside quoted names and apart from members of the same name.
TYPE_NAME = re.compile(r"`(?:[^`]|``)*`|\b(OBJECT|VARIANT|VOID)\b(?!:)")


def ingest_feed_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                       apply_deletes: bool = False) -> str:
    """Run the streaming feed ingest over the stored feed to its end; return its output folder.

    It writes the ingested posts, the quarantine (payload and reason) and the
    delete notices as separate tables, with a checkpoint for restarts.
    """
    run = new_run_dir(spark, "feed-ingest")
    feed = tables.stream_table(spark, data_dir, "feed_messages", max_files_per_trigger)
    ST.start_feed_ingest(feed, f"{run}/out", f"{run}/checkpoint", REPLAY, apply_deletes).awaitTermination()
    return f"{run}/out"


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post rows parsed from the feed, one per post id (first delivery), ingested as a stream."""
    return ST.read_ingested(spark, ingest_feed_stream(spark, data_dir))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable messages with the reason; the quarantine table also keeps the payload."""
    return ST.read_quarantine(spark, ingest_feed_stream(spark, data_dir)).select("msg_id", "arrived_at", "reason")


def apply_delete_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored posts after delete notices removed theirs, whether a notice came before or after its post."""
    return ST.read_ingested(spark, ingest_feed_stream(spark, data_dir, apply_deletes=True))


def document_schema(payloads: DataFrame) -> StructType:
    """The fields of all JSON objects among payloads (payload), inferred in one distributed pass.

    Members whose types differ between documents, or that are always null, are read as text.
    """
    objects = payloads.where(F.col("payload").rlike(r"\A\s*\{")).select(F.try_parse_json("payload").alias("doc")).where("doc is not null")
    found = objects.agg(F.count("*"), F.schema_of_variant_agg("doc")).first()
    if not found[0]:
        return StructType()
    as_sql = {"OBJECT": "STRUCT", "VARIANT": "STRING", "VOID": "STRING"}
    return DataType.fromDDL(TYPE_NAME.sub(lambda name: as_sql.get(name[1], name[0]), found[1]))


def json_infer_scan(spark: SparkSession, data_dir: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Payloads as a table whose schema is inferred from the JSON documents.

    Each message is parsed with the fields found in all of them, keeping msg_id; unparseable payloads keep their text in
    _corrupt_record. On large feeds, a lower sampling_ratio infers from fewer documents.
    """
    feed = tables.feed_messages(spark, data_dir)
    fields = document_schema(feed if sampling_ratio >= 1 else feed.sample(sampling_ratio))
    schema = StructType([StructField("_corrupt_record", StringType()), *(field for field in fields if field.name != "_corrupt_record")])
    parsed = F.from_json("payload", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    return feed.select("msg_id", parsed.alias("doc")).select("msg_id", "doc.*")
