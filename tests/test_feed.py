"""Feed payload parsing, quarantine and delete notices (made-up payloads)."""

import datetime as dt

from pyspark.sql import functions as F

from moodwave.sources import feed as FD
from moodwave.sources import tables

T = dt.datetime(2026, 3, 14, 10, 0, 0)
GOOD = '{"created_at": "Sat Mar 14 10:01:15 +0000 2026", "id": %s, "text": "a \\u00e9 b", "lang": "en", "user": {"id": 7}}'

MESSAGES = [
    (1, GOOD % "5", "post"),
    (2, GOOD % '"6"', "post"),
    (3, GOOD % "5", "post"),  # redelivery of 5
    (4, None, "null"),
    (5, "  \t", "empty"),
    (6, '{"id": 8, "text": "cut', "malformed"),
    (7, "[1, 2]", "malformed"),
    (8, '{"created_at": "Sat Mar 14 10:01:15 +0000 2026", "text": "x"}', "missing_id"),
    (9, '{"id": 1.5, "id_str": "9", "created_at": "Sat Mar 14 10:01:15 +0000 2026"}', "post"),
    (10, '{"id": 10, "created_at": "2026-03-14 10:01:15"}', "bad_created_at"),
    (11, '{"delete": {"status": {"id": 6, "id_str": "6", "user_id": 1}, "timestamp_ms": "1"}}', "delete"),
    (12, '{"limit": {"track": 3, "timestamp_ms": "1"}}', "limit"),
    (13, '{"id": 12, "created_at": "Sat Mar 14 10:01:15 +0000 2026", "text": "short\\u2026", '
         '"truncated": true, "extended_text": {"full_text": "short but longer"}}', "post"),
    (14, '{"delete": {"status": {"id_str": "12"}}}', "delete"),
]


def _feed(spark):
    rows = [(m, m % 8, T + dt.timedelta(seconds=m), p) for m, p, _ in MESSAGES]
    return spark.createDataFrame(rows, tables.FEED_MESSAGES)


def test_kinds_and_reasons(spark):
    parsed = FD.parse(_feed(spark)).select("msg_id", "kind", "reason").collect()
    got = {r["msg_id"]: (r["reason"] or r["kind"]) for r in parsed}
    assert got == {m: k for m, _, k in MESSAGES}


def test_ingest_first_delivery_and_full_text(spark):
    rows = {r["post_id"]: r for r in FD.ingest(_feed(spark)).collect()}
    assert sorted(rows) == [5, 6, 9, 12]
    assert rows[5]["msg_id"] == 1 and rows[5]["text"] == "a é b" and rows[5]["author_id"] == 7
    assert rows[12]["text"] == "short but longer"
    assert rows[5]["created_at"] == dt.datetime(2026, 3, 14, 10, 1, 15)
    assert rows[5]["received_at"] == T + dt.timedelta(seconds=1)


def test_delete_notices_apply_whenever_they_arrive(spark):
    parsed = FD.parse(_feed(spark))
    kept = FD.apply_deletes(FD.first_delivery(FD.posts_of(parsed)), FD.deleted_ids(parsed))
    assert sorted(r["post_id"] for r in kept.collect()) == [5, 9]


def test_streaming_ingest_equals_batch_and_restarts(spark, tmp_path):
    """Messages arrive in two files; the second run resumes from the checkpoint.
    The delete notice for post 5 arrives before the post's redelivery."""
    from pyspark.sql import functions as F

    from moodwave.streaming import tables as ST

    feed = _feed(spark)
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    late = [(15, 0, T, '{"delete": {"status": {"id": 5}}}'), (16, 0, T, GOOD % "5")]
    feed.where(F.col("msg_id") <= 7).write.parquet(f"{src}/a")
    for part in ("a", "b"):
        if part == "b":
            feed.where(F.col("msg_id") > 7).unionByName(
                spark.createDataFrame(late, tables.FEED_MESSAGES)).write.parquet(f"{src}/b")
        stream = spark.readStream.schema(tables.FEED_MESSAGES).parquet(f"{src}/*")
        ST.start_feed_ingest(stream, out, ckpt, {"availableNow": True}).awaitTermination()
        ST.start_feed_ingest(stream, f"{out}-current", f"{ckpt}-current", {"availableNow": True}, apply_deletes=True).awaitTermination()
    batch = FD.ingest(feed)
    got = ST.read_ingested(spark, out)
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0
    assert sorted(r["post_id"] for r in ST.read_ingested(spark, f"{out}-current").collect()) == [9]
    assert sorted(r["post_id"] for r in ST.read_deleted(spark, out).collect()) == [5, 6, 12]
    reasons = {r["msg_id"]: r["reason"] for r in ST.read_quarantine(spark, out).collect()}
    assert reasons == {m: k for m, _, k in MESSAGES if k not in ("post", "delete", "limit")}


def test_latest_version_stream_merge(spark, tmp_path):
    import datetime as dt2

    from moodwave.operators.versions import latest_versions
    from moodwave.streaming import tables as ST

    def row(pid, sec, text):
        return (pid, T, T + dt2.timedelta(seconds=sec), "en", text, 1, None, None, None, None, None)

    runs = [[row(1, 5, "b"), row(2, 1, "x")], [row(1, 2, "older"), row(1, 9, "newest")], [row(2, 1, "x"), row(3, 0, "y")]]
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    for i, rows in enumerate(runs):
        spark.createDataFrame(rows, tables.POSTS).write.parquet(f"{src}/{i}")
        stream = spark.readStream.schema(tables.POSTS).parquet(f"{src}/*")
        ST.start_latest_versions(stream, table, ckpt, {"availableNow": True}).awaitTermination()
    got = {r["post_id"]: r["text"] for r in ST.read_latest_versions(spark, table).collect()}
    assert got == {1: "newest", 2: "x", 3: "y"}
    every = spark.createDataFrame([r for rows in runs for r in rows], tables.POSTS)
    assert latest_versions(every).count() == 3


def test_payloads_with_trailing_text_or_odd_optional_fields(spark):
    """Made-up payloads: text after the document is malformed; an optional field of another type leaves the post usable."""
    post = '{"created_at":"Sat Mar 14 10:00:01 +0000 2026","id":%d,"text":"hi","lang":"en"%s}'
    payloads = [post % (1, "") + ' {"x":1}', post % (2, "") + "}", post % (3, ',"user":"someone"'), post % (4, ',"extended_text":[1]'),
                post % (5, ',"user":{"id":7},"extended_text":{"full_text":"longer"}')]
    feed = spark.createDataFrame([(k, 0, p) for k, p in enumerate(payloads)], "msg_id long, channel int, payload string").withColumn(
        "arrived_at", F.lit("2026-03-14 10:00:02").cast("timestamp"))
    parsed = FD.parse(feed)
    assert [r["reason"] for r in parsed.orderBy("msg_id").collect()] == ["malformed", "malformed", None, None, None]
    rows = FD.posts_of(parsed).orderBy("post_id").collect()
    assert [(r["post_id"], r["text"], r["author_id"]) for r in rows] == [(3, "hi", None), (4, "hi", None), (5, "longer", 7)]
