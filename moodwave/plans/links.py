"""Jobs over the links between posts: reply threads, replies and reposts.

Each uses the latest version of every post. Posts are scored before versions are compared, so texts never move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodwave.config import DEFAULT, JobConfig
from moodwave.operators import coordination as C
from moodwave.operators import influence as I
from moodwave.operators import posts as P
from moodwave.operators import threads as T
from moodwave.operators import versions as V
from moodwave.plans.common import lexicon_sets
from moodwave.session import new_run_dir, stored
from moodwave.sources import tables


def scored_versions(spark: SparkSession, data_dir: str, folder: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The latest version of every post with its score instead of its text, written below folder."""
    posts = tables.posts(spark, data_dir).select("post_id", "received_at", "author_id", "reply_to_post_id", "lang", "text")
    return stored(V.latest_versions(P.with_score(posts, lexicon_sets(spark, data_dir), cfg)), f"{folder}/posts")


def thread_sentiment(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per reply thread, from its opening post down: size, authors, depth, and the opening score against the replies'."""
    folder = new_run_dir(spark, "threads")
    return T.thread_sentiment(scored_versions(spark, data_dir, folder, cfg), folder)


def reply_sentiment(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per language: how replies score against the posts they answer, to see whether threads turn negative."""
    return T.reply_sentiment(scored_versions(spark, data_dir, new_run_dir(spark, "replies"), cfg))


def repost_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: its reposts, who made them, and its influence in the graph of who reposts whom."""
    folder = new_run_dir(spark, "influence")
    posts = V.latest_versions(tables.posts(spark, data_dir).select("post_id", "received_at", "author_id", "repost_of_id"))
    return I.influence(I.repost_links(stored(posts, f"{folder}/posts")), folder)


def coordinated_reposts(spark: SparkSession, data_dir: str, within_seconds: int = C.WITHIN_SECONDS) -> DataFrame:
    """Pairs of accounts that repost the same posts within a minute of each other, as coordinated campaigns do."""
    posts = V.latest_versions(tables.posts(spark, data_dir).select("post_id", "received_at", "author_id", "created_at", "repost_of_id"))
    return C.coordinated_reposts(posts, new_run_dir(spark, "coordinated"), within_seconds)
