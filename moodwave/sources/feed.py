"""Raw feed payloads: parse with a declared schema, route posts, delete and
limit notices, and quarantine what is unusable.

Every scalar is read as a string and converted here, so that an id sent as a
number or as a digit string parses the same way and a type surprise in one
field never voids the whole message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()

PAYLOAD = T.StructType([
    T.StructField("created_at", S),
    T.StructField("id", S),
    T.StructField("id_str", S),
    T.StructField("text", S),
    T.StructField("lang", S),
    # Optional parts stay text, so that one of an unexpected type does not spoil the post.
    T.StructField("user", S),
    T.StructField("truncated", S),
    T.StructField("timestamp_ms", S),
    T.StructField("extended_text", S),
    T.StructField("delete", S),
    T.StructField("limit", S),
])

# created_at as the feed writes it: English day and month names, UTC offset +0000.
CREATED_AT_SHAPE = (r"\A(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
                    r"\d{2} \d{2}:\d{2}:\d{2} \+0000 \d{4}\z")
# Spark parses no day names, so the part after the day name is parsed.
CREATED_AT_PATTERN = "MMM dd HH:mm:ss '+0000' yyyy"

POST_COLUMNS = ["post_id", "created_at", "received_at", "lang", "text", "author_id", "msg_id"]


def as_bigint(value: Column) -> Column:
    """A non-negative integer (JSON number or digit string) that fits in a bigint, else null."""
    return F.when(value.rlike(r"\A[0-9]+\z"), value.try_cast("bigint"))


def parse(feed: DataFrame) -> DataFrame:
    """Add `doc` (the parsed payload), `kind` (post, delete, limit, bad) and `reason`
    (why a bad message is quarantined: null, empty, malformed, missing_id,
    bad_created_at)."""
    payload = F.col("payload")
    # As the only element of a list, a document with anything after its closing brace does not parse.
    listed = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), T.ArrayType(PAYLOAD), {"allowSingleQuotes": "false"})
    df = _once(feed, docs=listed).withColumn("doc", F.when(F.size("docs") == 1, F.col("docs")[0])).drop("docs")
    d = F.col("doc")
    stripped = F.regexp_replace(payload, r"\A\s+|\s+\z", "")
    object_shaped = stripped.startswith("{") & stripped.endswith("}")
    post_id = F.coalesce(as_bigint(d["id"]), as_bigint(d["id_str"]))
    created = F.when(d["created_at"].rlike(CREATED_AT_SHAPE),
                     F.try_to_timestamp(F.substring(d["created_at"], 5, 64), F.lit(CREATED_AT_PATTERN)))
    is_notice = d["delete"].isNotNull() | d["limit"].isNotNull()
    reason = (
        F.when(payload.isNull(), "null")
        .when(payload.rlike(r"\A\s*\z"), "empty")
        .when(d.isNull() | ~object_shaped, "malformed")
        .when(is_notice, None)
        .when(post_id.isNull(), "missing_id")
        .when(created.isNull(), "bad_created_at")
    )
    kind = (
        F.when(reason.isNotNull(), "bad")
        .when(d["delete"].isNotNull(), "delete")
        .when(d["limit"].isNotNull(), "limit")
        .otherwise("post")
    )
    return _once(df, reason=reason, kind=kind, _post_id=post_id, _created_at=created)


def _once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns through a one-row generator so later filters never re-evaluate them."""
    return df.select("*", F.inline(F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))))


def posts_of(parsed: DataFrame) -> DataFrame:
    """Post rows of parsed messages, one per delivery (redeliveries not yet removed)."""
    d = F.col("doc")
    return parsed.where(F.col("kind") == "post").select(
        F.col("_post_id").alias("post_id"),
        F.col("_created_at").alias("created_at"),
        F.col("arrived_at").alias("received_at"),
        d["lang"].alias("lang"),
        F.coalesce(F.get_json_object(d["extended_text"], "$.full_text"), d["text"]).alias("text"),
        as_bigint(F.get_json_object(d["user"], "$.id")).alias("author_id"),
        "msg_id",
    )


def first_delivery(posts: DataFrame) -> DataFrame:
    """One row per post id: the delivery with the smallest msg_id (hash aggregate, map-side combined)."""
    return posts.groupBy("post_id").agg(F.min_by(F.struct(*POST_COLUMNS), "msg_id").alias("_r")).select("_r.*")


def ingest(feed: DataFrame) -> DataFrame:
    return first_delivery(posts_of(parse(feed)))


def quarantine(parsed: DataFrame) -> DataFrame:
    """(msg_id, arrived_at, reason, payload) of unusable messages."""
    return parsed.where(F.col("kind") == "bad").select("msg_id", "arrived_at", "reason", "payload")


def deleted_ids(parsed: DataFrame) -> DataFrame:
    """Distinct post ids named by delete notices."""
    notice = F.col("doc")["delete"]
    ids = F.coalesce(*[as_bigint(F.get_json_object(notice, f"$.status.{name}")) for name in ("id", "id_str")])
    return parsed.where(F.col("kind") == "delete").select(ids.alias("post_id")).where(
        F.col("post_id").isNotNull()).distinct()


def apply_deletes(posts: DataFrame, deleted: DataFrame) -> DataFrame:
    """Posts minus those named by any delete notice, whenever it arrived."""
    return posts.join(deleted, "post_id", "left_anti")
