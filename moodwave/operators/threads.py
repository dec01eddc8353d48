"""Reply threads: the root and depth of every post, however deep, and what threads and replies feel like.

Parent links are followed by pointer doubling: in each round every post takes over what the post it points to
already knows, so a thread of depth d needs about log2(d) rounds. A round that brings no post to its root proves
that the rest has none, because the least deep post still on its way would have arrived.

Joins follow links to posts, whose ids are unique. A post with very many replies is therefore a hot key on one side
only, which adaptive execution splits.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwave.session import stored


def roots(links: DataFrame, folder: str) -> DataFrame:
    """(post_id, root, depth) of every post below a root, from links (post_id, parent), one per post.

    A parent without a link of its own is a root. Posts on a cycle, or that lead into one, are left out. Each round's
    table is written below folder.
    """
    state = stored(links.select("post_id", F.col("parent").alias("root"), F.lit(1).alias("depth"), F.lit(False).alias("arrived")), f"{folder}/links-0")
    before = 0
    for step in count(1):
        ahead = state.select(F.col("post_id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"), F.col("arrived").alias("known"))
        moved = state.where(~F.col("arrived")).join(ahead, "root", "left").select(
            "post_id", F.coalesce("next", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("known", F.lit(True)).alias("arrived"))
        state = stored(state.where("arrived").unionByName(moved), f"{folder}/links-{step}")
        arrived = state.where("arrived").count()
        if arrived == before:
            return state.where("arrived").select("post_id", "root", "depth")
        before = arrived


def thread_sentiment(posts: DataFrame, folder: str) -> DataFrame:
    """One row per thread of posts (post_id unique, author_id, reply_to_post_id, score): its size and the scores of root and replies."""
    known = posts.select(F.col("post_id").alias("parent"))
    links = posts.select("post_id", F.col("reply_to_post_id").alias("parent")).join(known, "parent", "left_semi")
    below = roots(links, folder)
    members = below.unionByName(below.select(F.col("root").alias("post_id"), "root", F.lit(0).alias("depth")).distinct())
    reply_score = F.when(F.col("depth") > 0, F.col("score"))
    return (members.join(posts.select("post_id", "author_id", "score"), "post_id").groupBy(F.col("root").alias("root_post_id")).agg(
        F.count("*").alias("n_posts"), F.countDistinct("author_id").alias("n_authors"), F.max("depth").alias("max_depth"),
        F.max(F.when(F.col("depth") == 0, F.col("score"))).alias("root_score"), F.count(reply_score).alias("n_scored_replies"),
        F.coalesce(F.sum(reply_score), F.lit(0)).cast("bigint").alias("reply_score_sum")))


def reply_sentiment(posts: DataFrame) -> DataFrame:
    """Per language of the reply: scores of replies against those of the posts they answer, where both have one.

    posts is (post_id unique, reply_to_post_id, lang, score). Replies to one post are counted by language and score before
    they meet it, so a post with very many replies weighs no more than any other.
    """
    scored = posts.where(F.col("score").isNotNull())
    replies = (scored.where(F.col("reply_to_post_id") != F.col("post_id")).groupBy("reply_to_post_id", "lang", "score").agg(F.count("*").alias("n")))
    answered = scored.select(F.col("post_id").alias("reply_to_post_id"), F.col("score").alias("parent"))
    n, score, parent = F.col("n"), F.col("score"), F.col("parent")

    def pairs(test: F.Column) -> F.Column:
        return F.sum(F.when(test, n).otherwise(0)).cast("bigint")

    return replies.join(answered, "reply_to_post_id").groupBy("lang").agg(
        F.sum(n).cast("bigint").alias("n_replies"), (F.sum(n * score) / F.sum(n)).alias("mean_reply_score"),
        (F.sum(n * parent) / F.sum(n)).alias("mean_parent_score"), pairs(score < parent).alias("n_lower"), pairs(score > parent).alias("n_higher"),
        pairs((score < 0) & (parent >= 0)).alias("n_turned_negative"))
