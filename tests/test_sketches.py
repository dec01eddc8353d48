"""Approximate jobs checked against exact brute-force counts, within their error bounds."""

import os

import pytest
from pyspark.sql import functions as F

from moodwave.functions import hashtags as H
from moodwave.plans import insights
from moodwave.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _keyword_tags(spark, data_dir):
    posts = insights.keyword_posts(tables.posts(spark, data_dir))
    return posts.select("created_at", "lang", H.extract_hashtags("text").alias("tags"))


def test_approx_distinct_within_bounds(spark, data_dir):
    approx = insights.approx_distinct_hashtags(spark, data_dir)
    tags = _keyword_tags(spark, data_dir).select("created_at", "lang", F.explode("tags").alias("hashtag"))
    exact = tags.groupBy(F.window("created_at", "60 seconds", "5 seconds").end.alias("window_end"), "lang").agg(
        F.countDistinct("hashtag").alias("exact"))
    rows = exact.join(approx, ["window_end", "lang"], "full").collect()
    assert all(r["exact"] is not None and r["approx_distinct"] is not None for r in rows)
    errs = [abs(r["approx_distinct"] - r["exact"]) for r in rows]
    within5 = sum(e <= 0.05 * r["exact"] for e, r in zip(errs, rows))
    assert within5 >= 0.95 * len(rows)
    assert all(e <= max(0.15 * r["exact"], 2) for e, r in zip(errs, rows))


def test_heavy_hitters_within_bounds(spark, data_dir):
    got = {(r["lang"], r["hashtag"]): r["est_count"] for r in insights.hashtag_heavy_hitters(spark, data_dir).collect()}
    occ = _keyword_tags(spark, data_dir).select("lang", F.explode("tags").alias("hashtag"))
    counts = occ.groupBy("lang", "hashtag").count().collect()
    totals = {}
    for r in counts:
        totals[r["lang"]] = totals.get(r["lang"], 0) + r["count"]
    for r in counts:
        n, c, key = totals[r["lang"]], r["count"], (r["lang"], r["hashtag"])
        if c >= 0.01 * n:
            assert key in got and abs(got[key] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert key not in got


def test_quantiles_within_rank_error(spark, data_dir):
    got = insights.approx_score_quantiles(spark, data_dir).collect()
    scores = insights.score_distribution(spark, data_dir).collect()
    by_lang = {}
    for r in scores:
        by_lang.setdefault(r["lang"], []).append((r["score"], r["n"]))
    assert {r["lang"] for r in got} == set(by_lang)
    for r in got:
        hist = by_lang[r["lang"]]
        n = sum(c for _, c in hist)
        below = sum(c for s, c in hist if s < r["value"])
        at_most = sum(c for s, c in hist if s <= r["value"])
        assert r["value"] in {s for s, _ in hist}
        assert below <= (r["q"] + 0.01) * n and at_most >= (r["q"] - 0.01) * n
