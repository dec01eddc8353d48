"""Hashtag expressions: raw hashtags, per-post histogram, dominant tag.

Hashtags are the space-separated pieces of the raw text that start with '#',
compared exactly: '#A', '#a' and '#A,' are three tags and a bare '#' is one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodwave.functions.text import tokens


def extract_hashtags(text: str | Column) -> Column:
    return F.filter(tokens(text), lambda t: t.startswith("#"))


def hashtag_histogram(tags: Column) -> Column:
    """array<struct<hashtag, n, first_pos>>, one entry per distinct tag in first-seen order."""
    return F.transform(
        F.array_distinct(tags),
        lambda h: F.struct(
            h.alias("hashtag"),
            F.size(F.filter(tags, lambda x: x == h)).alias("n"),
            (F.array_position(tags, h) - 1).cast("int").alias("first_pos"),
        ),
    )


def dominant_of(tags: Column) -> Column:
    """The most frequent tag of a tag list; ties go to the one seen first; null if none.

    The minimum of (-count, first position) over the distinct tags picks it; the
    positions are unique, so the tag itself never decides. `tags` should be a
    column reference (see moodwave.operators.posts.materialize): it is read
    once per distinct tag.
    """
    ranked = F.transform(
        F.array_distinct(tags),
        lambda h: F.struct(
            (-F.size(F.filter(tags, lambda x: x == h))).alias("neg_n"),
            F.array_position(tags, h).alias("pos"),
            h.alias("hashtag"),
        ),
    )
    return F.array_min(ranked).getField("hashtag")
