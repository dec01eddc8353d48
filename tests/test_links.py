"""Threads, replies and reposts against plain Python versions. The small graphs are made up for the tests."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodwave.operators import coordination as C
from moodwave.operators import influence as I
from moodwave.operators import threads as T
from moodwave.plans import links
from moodwave.session import new_run_dir
from moodwave.sources import tables
from tests.fixtures import posts_df, word_lists_df

POSTS = "post_id long, author_id long, reply_to_post_id long, lang string, score int"


def place(post_id, parents):
    """Root and depth of a post, or None on or below a cycle."""
    depth = 0
    while parents.get(post_id) in parents:
        post_id, depth = parents[post_id], depth + 1
        if depth > len(parents):
            return None
    return post_id, depth


def threads(rows):
    parents = {row[0]: row[2] for row in rows}
    members = defaultdict(list)
    for row in rows:
        if found := place(row[0], parents):
            members[found[0]].append((found[1], row))
    for root, own in members.items():
        if len(own) > 1:
            replies = [row[4] for depth, row in own if depth and row[4] is not None]
            yield (root, len(own), len({row[1] for _, row in own}), max(depth for depth, _ in own),
                   next(row[4] for depth, row in own if not depth), len(replies), sum(replies))


def replies(rows):
    scores = {row[0]: row[4] for row in rows}
    pairs = defaultdict(list)
    for post_id, _, parent, lang, score in rows:
        if parent != post_id and score is not None and scores.get(parent) is not None:
            pairs[lang].append((score, scores[parent]))
    for lang, own in pairs.items():
        yield (lang, len(own), sum(a for a, _ in own) / len(own), sum(b for _, b in own) / len(own), sum(a < b for a, b in own),
               sum(a > b for a, b in own), sum(a < 0 <= b for a, b in own))


def graph(seed):
    """Random replies with deep threads, a hot parent, cycles, self-replies and missing parents."""
    rnd = random.Random(seed)
    rows = [(k, rnd.randrange(9), rnd.choice([None, rnd.randrange(400), k - 1 or None, k, 7, 9999]), rnd.choice(["en", "it"]), rnd.choice([None, -2, 0, 1]))
            for k in range(300)]
    return rows + [(1000 + k, 1, 999 + k if k else None, "pt", k % 3 - 1) for k in range(70)] + [(2000, 1, 2001, "en", 1), (2001, 1, 2000, "en", 1), (2002, 1, 2001, "en", 1)]


@pytest.mark.parametrize("seed", [1, 2])
def test_threads_and_replies(spark, seed):
    rows = graph(seed)
    posts = spark.createDataFrame(rows, POSTS)
    got = T.thread_sentiment(posts, new_run_dir(spark, "threads")).collect()
    assert sorted(map(tuple, got)) == sorted(threads(rows))
    assert sorted(map(tuple, T.reply_sentiment(posts).collect())) == sorted(replies(rows))
    assert T.thread_sentiment(posts.limit(0), new_run_dir(spark, "threads")).count() == 0


def solved(pairs):
    """Influence by the dense linear equations."""
    accounts = sorted({a for pair in pairs for a in pair})
    at = {account: k for k, account in enumerate(accounts)}
    weights = np.zeros((len(at), len(at)))
    for (reposter, author), n in Counter(pairs).items():
        weights[at[author], at[reposter]] = n
    out = weights.sum(0)
    shares = np.where(out > 0, weights / np.maximum(out, 1), 1 / len(at))
    values = np.linalg.solve(np.eye(len(at)) - 0.85 * shares, np.full(len(at), 0.15 / len(at)))
    return dict(zip(accounts, values))


@pytest.mark.parametrize("seed", [1, 3])
def test_influence_solves_the_equations(spark, seed):
    rnd = random.Random(seed)
    pairs = [(a, b) for a, b in ((int(rnd.triangular(0, 60, 5)), rnd.randrange(12 * seed)) for _ in range(400)) if a != b]
    pairs += [(500, 501), (501, 500), (502, 500)]
    counted = spark.createDataFrame([(*pair, n) for pair, n in Counter(pairs).items()], "reposter long, author long, n long")
    got = {row["author_id"]: row for row in I.influence(counted, new_run_dir(spark, "influence")).collect()}
    want = solved(pairs)
    assert {account: row["influence"] for account, row in got.items()} == pytest.approx(want, rel=1e-4)
    assert sum(row["influence"] for row in got.values()) == pytest.approx(1)
    assert {a: (row["n_reposts"], row["n_reposters"]) for a, row in got.items()} == {
        a: (sum(b == a for _, b in pairs), len({r for r, b in pairs if b == a})) for a in want}
    assert I.influence(counted.limit(0), new_run_dir(spark, "influence")).count() == 0


def coordinated(rows, within=60):
    """Close pairs by comparing every two accounts; rows are (account, time, reposted post)."""
    times = defaultdict(lambda: defaultdict(list))
    for account, time, post in rows:
        if post is not None:
            times[account][post].append(time)
    for a, b in itertools.combinations(sorted(times), 2):
        common = times[a].keys() & times[b].keys()
        close = sum(any(abs((x - y).total_seconds()) <= within for x in times[a][post] for y in times[b][post]) for post in common)
        if close:
            yield a, b, close, len(common)


@pytest.mark.parametrize("within", [60, 7])
def test_coordinated_reposts(spark, within):
    """Reposts on and around the limit, repeated ones, times before 1970 and one account that reposts everything."""
    rnd = random.Random(within)
    start = dt.datetime(1969, 12, 31, 23, 50)
    rows = [(rnd.randrange(25), start + dt.timedelta(seconds=rnd.randrange(1500)), rnd.choice([None, *range(12)])) for _ in range(400)]
    rows += [(99, start + dt.timedelta(seconds=60 * k), k % 12) for k in range(24)]
    rows += [(201, start, 50), (202, start + dt.timedelta(seconds=within), 50), (203, start + dt.timedelta(seconds=2 * within, microseconds=1), 50)]
    posts = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "post_id long, author_id long, created_at timestamp, repost_of_id long")
    got = sorted(map(tuple, C.coordinated_reposts(posts, new_run_dir(spark, "coordinated"), within).collect()))
    assert got == sorted(coordinated(rows, within))
    assert (201, 202, 1, 1) in got and not any(203 in row[:2] for row in got)
    assert C.coordinated_reposts(posts.limit(0), new_run_dir(spark, "coordinated")).count() == 0


def test_jobs_over_the_stored_posts(spark, odd):
    """All jobs equal the plain versions on one choice of latest versions; odd rows repeat posts."""
    rows = links.scored_versions(spark, odd, new_run_dir(spark, "posts")).select("post_id", "author_id", "reply_to_post_id", "lang", "score").collect()
    assert sorted(map(tuple, links.thread_sentiment(spark, odd).collect())) == sorted(threads(rows))
    assert sorted(map(tuple, links.reply_sentiment(spark, odd).collect())) == sorted(replies(rows))
    latest = {row["post_id"]: row for row in tables.posts(spark, odd).orderBy("received_at").collect()}
    pairs = [(row["author_id"], latest[row["repost_of_id"]]["author_id"]) for row in latest.values() if row["repost_of_id"] in latest]
    got = {row["author_id"]: row["influence"] for row in links.repost_influence(spark, odd).collect()}
    assert got == pytest.approx(solved([pair for pair in pairs if pair[0] != pair[1]]), rel=1e-4)
    reposts = [(row["author_id"], row["created_at"], row["repost_of_id"]) for row in latest.values()]
    assert sorted(map(tuple, links.coordinated_reposts(spark, odd).collect())) == sorted(coordinated(reposts))


def test_edited_and_redelivered_posts_count_once(spark, tmp_path):
    """The later version of a reply decides; a repeated row changes nothing."""
    first = posts_df(spark, [(1, 0, "en", "bad news"), (2, 1, "en", "good day")]).withColumn(
        "reply_to_post_id", F.when(F.col("post_id") == 2, 1).cast("long"))
    edited = first.where("post_id = 2").withColumn("text", F.lit("sick")).withColumn("received_at", F.lit(dt.datetime(2024, 1, 2)))
    first.unionByName(first).unionByName(edited).write.parquet(str(tmp_path / "posts.parquet"))
    word_lists_df(spark).write.parquet(str(tmp_path / "word_lists.parquet"))
    assert [tuple(row) for row in links.reply_sentiment(spark, str(tmp_path)).collect()] == [("en", 1, -1.0, -1.0, 0, 0, 0)]
    assert [tuple(row) for row in links.thread_sentiment(spark, str(tmp_path)).collect()] == [(1, 2, 1, 1, -1, 1, -1)]
