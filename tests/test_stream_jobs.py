"""The streaming jobs over the stored tables equal their batch versions up to the final watermark."""

import datetime as dt

from pyspark.sql import functions as F

from moodwave.operators import posts as P
from moodwave.operators import windows as W
from moodwave.plans import feed, streams, summary
from moodwave.plans.common import lexicon_sets
from moodwave.sources import tables


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _limit(df):
    return df.agg(F.max("created_at")).first()[0] - dt.timedelta(seconds=10)


def test_summary_and_counts_streams(spark, odd):
    limit = _limit(tables.posts(spark, odd))
    batch = summary.sentiment_summary(spark, odd).where(F.col("window_end") <= F.lit(limit))
    assert _same(streams.sentiment_summary_stream(spark, odd), batch)
    counts = summary.sliding_counts(spark, odd).where(F.col("window_end") <= F.lit(limit))
    assert _same(streams.sliding_counts_stream(spark, odd), counts)


def test_arrival_summary_stream(spark, odd):
    last = tables.posts(spark, odd).agg(F.max("received_at")).first()[0]
    batch = summary.sentiment_summary_arrival(spark, odd).where(F.col("window_end") <= F.lit(last - dt.timedelta(seconds=30)))
    assert _same(streams.sentiment_summary_arrival_stream(spark, odd), batch)


def test_feed_summary_stream(spark, odd):
    ingested = feed.feed_ingest(spark, odd)
    batch = W.sentiment_summary(P.scored_posts(ingested, lexicon_sets(spark, odd)))
    batch = batch.where(F.col("window_end") <= F.lit(_limit(ingested)))
    assert _same(streams.feed_sentiment_summary_stream(spark, odd), batch)
