"""Archive round trips and text outputs on the stored posts."""

import os

from moodwave.plans import archive, summary
from moodwave.sinks import archive as A
from moodwave.sources import tables


def test_archive_round_trip_and_append(spark, odd, tmp_path):
    posts = tables.posts(spark, odd)
    path = str(tmp_path / "archive")
    A.append_archive(posts, path)
    back = A.read_archive(spark, path, tables.POSTS)
    assert back.exceptAll(posts).count() == 0 and posts.exceptAll(back).count() == 0
    files = set(os.listdir(path))
    A.append_archive(posts, path)
    assert files <= set(os.listdir(path))
    assert A.read_archive(spark, path, tables.POSTS).count() == 2 * posts.count()
    assert all(f.endswith(".json.gz") for f in os.listdir(path) if f.startswith("part-"))


def test_archive_stream_restart_neither_loses_nor_repeats(spark, odd, tmp_path):
    src = str(tmp_path / "src")
    posts = tables.posts(spark, odd)
    posts.write.parquet(src + "/a")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stream = spark.readStream.schema(tables.POSTS).parquet(src + "/*")
    A.start_archive_stream(stream, out, ckpt, {"availableNow": True}).awaitTermination()
    posts.write.parquet(src + "/b")
    stream = spark.readStream.schema(tables.POSTS).parquet(src + "/*")
    A.start_archive_stream(stream, out, ckpt, {"availableNow": True}).awaitTermination()
    back = A.read_archive(spark, out, tables.POSTS)
    assert back.count() == 2 * posts.count()
    assert back.exceptAll(posts.unionAll(posts)).count() == 0


def test_archive_replay_equals_summary(spark, sf001):
    a = archive.archive_replay_summary(spark, sf001)
    b = summary.sentiment_summary(spark, sf001)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_batch_dump_lines_parse_back(spark, odd):
    from pyspark.sql import functions as F
    dump = archive.raw_batch_text_dump(spark, odd)
    parsed = dump.select(F.from_json("line", tables.POSTS, {"timestampFormat": A.TIMESTAMP_FORMAT}).alias("r")).select("r.*")
    posts = tables.posts(spark, odd)
    assert parsed.exceptAll(posts).count() == 0 and posts.exceptAll(parsed).count() == 0
    bad = dump.join(posts.select(F.window("received_at", "5 seconds").end.alias("batch_end")).distinct(),
                    "batch_end", "left_anti")
    assert bad.count() == 0
