"""Streaming sources and sinks return exactly what they were given."""

import datetime as dt

from pyspark.sql import functions as F

from moodwave.operators import ranking as R
from moodwave.plans import stream_sinks as K
from moodwave.plans import summary as S
from moodwave.sinks import archive as A
from moodwave.sources import tables


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_post_stream_archive_and_raw_text(spark, odd):
    posts = tables.posts(spark, odd)
    assert _same(K.post_stream(spark, odd), posts)
    assert _same(K.json_archive_sink(spark, odd), posts)
    lines = K.raw_text_sink(spark, odd)
    parsed = lines.select(F.from_json("line", tables.POSTS, {"timestampFormat": A.TIMESTAMP_FORMAT}).alias("r"))
    assert _same(parsed.select("r.*"), posts)


def test_line_sinks_equal_batch_up_to_the_watermark(spark, odd):
    posts = tables.posts(spark, odd)
    limit = posts.agg(F.max("created_at")).first()[0] - dt.timedelta(seconds=10)
    summary = S.sentiment_summary(spark, odd).where(F.col("window_end") <= F.lit(limit))
    assert _same(K.summary_line_sink(spark, odd), R.summary_report_lines(summary).select("label", "line"))
    counts = S.sliding_counts(spark, odd).where(F.col("window_end") <= F.lit(limit))
    assert _same(K.result_text_sink(spark, odd), R.window_result_lines(counts))
