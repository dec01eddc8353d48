"""Scoring, tagging and the window summary on the hand-derived cases (made-up posts and word lists)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from moodwave.config import JobConfig
from moodwave.functions.lexicon import LexiconSets
from moodwave.operators import lexicon_join as LJ
from moodwave.operators import posts as P
from moodwave.operators import ranking as R
from moodwave.operators import windows as W
from moodwave.sources.lexicon import lexicon_scan
from tests.fixtures import POSTS, SUMMARY, T0, posts_df, word_lists_df

NO_KEYWORD = JobConfig(keywords=())


@pytest.fixture(scope="module")
def lexicon(spark):
    return lexicon_scan(word_lists_df(spark))


@pytest.fixture(scope="module")
def sets(lexicon):
    return LexiconSets.load(lexicon)


def test_lexicon_scan_maps_br_and_strips_one_cr(spark):
    wl = spark.createDataFrame(
        [("pos-words-br.dat", 1, "bom"), ("stop-words-en.dat", 1, "a\r"), ("stop-words-en.dat", 2, "a"),
         ("stop-words-en.dat", 3, ""), ("neg-words-it.dat", 1, "Male \r\r"), ("readme.txt", 1, "x")],
        "file_name string, line_no int, entry string")
    got = sorted(tuple(r) for r in lexicon_scan(wl).collect())
    assert got == [("en", "stop", ""), ("en", "stop", "a"), ("it", "neg", "Male \r"), ("pt", "pos", "bom")]


def test_scores_and_hashtags(spark, sets):
    got = {r["post_id"]: (r["score"], r["hashtag"])
           for r in P.score_hashtag_projection(posts_df(spark), sets).collect()}
    for pid, _, lang, text, score, tag, _ in POSTS:
        if lang in ("en", "it", "pt") and text is not None:
            assert got[pid] == (score, tag), pid
        else:
            assert pid not in got


def test_scored_posts_keeps_expected(spark, sets):
    got = sorted(r["post_id"] for r in P.scored_posts(posts_df(spark), sets, NO_KEYWORD).collect())
    assert got == sorted(p[0] for p in POSTS if p[6])


def test_summary_matches_hand_derived(spark, sets):
    scored = P.scored_posts(posts_df(spark), sets, NO_KEYWORD)
    got = sorted(tuple(r) for r in W.sentiment_summary(scored, NO_KEYWORD).collect())
    want = sorted((T0 + dt.timedelta(seconds=e), lang, g, s, n, w)
                  for lang, ends, g, s, n, w in SUMMARY for e in ends)
    assert got == want
    assert len(got) == 37


def test_summary_laws(spark, sets):
    scored = P.scored_posts(posts_df(spark), sets, NO_KEYWORD)
    summary = W.sentiment_summary(scored, NO_KEYWORD)
    total = summary.agg(F.sum("n_posts")).first()[0]
    assert total == 12 * scored.count()
    assert summary.where((F.col("n_groups") < 1) | (F.col("n_groups") > F.col("n_posts"))).count() == 0


def test_report_lines(spark, sets):
    scored = P.scored_posts(posts_df(spark), sets, NO_KEYWORD)
    lines = R.summary_report_lines(W.sentiment_summary(scored, NO_KEYWORD)).orderBy("window_end").collect()
    assert lines[0]["line"] == "####en; 24-01-01 12:00:05; 2;1"
    assert [r["line"] for r in lines if r["label"] == "br"][0] == "####br; 24-01-01 12:01:05; 1;-1"


def test_table_scorers_equal_inline_sets(spark, lexicon, sets):
    routed = P.routed_posts(posts_df(spark)).select("post_id", "lang", "text")
    inline = sorted(tuple(r) for r in P.score_posts(routed, sets).collect())
    table = sorted(tuple(r) for r in LJ.score_posts(routed, lexicon).collect())
    assert inline == table
    words_inline = sorted((r[0], tuple(r[2])) for r in P.meaningful_words(routed, sets).collect())
    words_table = sorted((r[0], tuple(r[2])) for r in LJ.remove_stop_words(routed, lexicon).collect())
    assert words_inline == words_table


def test_table_scorers_keep_repeated_rows_and_versions(spark, lexicon):
    """Made-up posts: one three times, its edited version once, and two copies of a post without words."""
    rows = [(1, 0, "en", "good the good"), (1, 0, "en", "bad")] + [(1, 0, "en", "good the good")] * 2 + [(2, 0, "en", "!")] * 2
    posts = posts_df(spark, [(*row, None, None, None) for row in rows])
    assert sorted(map(tuple, LJ.score_posts(posts, lexicon).collect())) == [(1, "en", -1)] + [(1, "en", 2)] * 3 + [(2, "en", 0)] * 2
    words = sorted((row["post_id"], row["words"]) for row in LJ.remove_stop_words(posts, lexicon).collect())
    assert words == [(1, ["bad"])] + [(1, ["good", "good"])] * 3 + [(2, [])] * 2


def test_repeated_rows_count_each_time(spark, sets):
    rows = [p for p in POSTS if p[0] in (1, 2)] * 3
    scored = P.scored_posts(posts_df(spark, rows), sets, NO_KEYWORD)
    assert scored.count() == 6
    summary = W.sentiment_summary(scored, NO_KEYWORD).where(F.col("window_end") == T0 + dt.timedelta(seconds=5))
    assert [tuple(r)[2:] for r in summary.collect()] == [(1, 2, 6, 12)]


def test_rank_and_top_k(spark, sets):
    scored = P.scored_posts(posts_df(spark), sets, NO_KEYWORD)
    counts = W.sliding_count_rows(scored, NO_KEYWORD)
    ranked = R.rank_by_count(counts).where(F.col("window_end") == T0 + dt.timedelta(seconds=10))
    order = [(r["score"], r["hashtag"], r["rank"]) for r in ranked.orderBy("rank").collect()]
    assert order[0] == (2, "#A", 1)
    assert order[1:] == [(1, "#", 2), (1, "#a", 3), (1, "#b", 4), (-1, "#A", 5), (-1, "#A,", 6)]
    small = JobConfig(keywords=(), top_k={"en": 2, "it": 10, "pt": 10})
    top = R.top_k(counts, small).where((F.col("lang") == "en") & (F.col("window_end") == T0 + dt.timedelta(seconds=10)))
    assert top.count() == 2
    report = R.window_top_k_report(counts, small).where(
        (F.col("lang") == "en") & (F.col("window_end") == T0 + dt.timedelta(seconds=10))).orderBy("line_no").collect()
    assert [r["line"] for r in report] == [
        "English in last 1 min. (6 total):", "Score: 2 ( 2 tweets) - Hashtag: #A", "Score: 1 ( 1 tweets) - Hashtag: #"]


def test_skip_empty_windows(spark):
    ends = [T0 + dt.timedelta(seconds=s) for s in (5, 10, 25)]
    summary = spark.createDataFrame([(e, "en") for e in ends] + [(ends[0], "it")], "window_end timestamp, lang string")
    got = sorted(tuple(r) for r in W.skip_empty_windows(summary).collect())
    assert got == [("en", T0 + dt.timedelta(seconds=15)), ("en", T0 + dt.timedelta(seconds=20))]


def test_scoring_with_a_lexicon_of_many_entries(spark):
    """Made-up words: 210,000 negative entries beside one positive."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    word = F.concat(F.lit("zz"), *[F.substring(F.lit(letters), (F.floor(F.col("id") / 26 ** k) % 26 + 1).cast("int"), F.lit(1)) for k in range(4)])
    many = spark.range(210_000).select(F.lit("en").alias("lang"), F.lit("neg").alias("kind"), word.alias("word"))
    sets = LexiconSets.load(many.union(spark.createDataFrame([("en", "pos", "good")], many.schema)))
    posts = spark.createDataFrame([(1, "en", "good zzaaaa zzbaaa day"), (2, "en", "good day")], "post_id long, lang string, text string")
    assert {r["post_id"]: r["score"] for r in P.score_posts(posts, sets).collect()} == {1: -1, 2: 1}


def test_no_text_above_the_word_join(spark, lexicon):
    posts = spark.createDataFrame([(1, "en", "good day")], "post_id long, lang string, text string")
    plan = LJ.score_posts(posts, lexicon)._jdf.queryExecution().optimizedPlan().toString()
    assert "text" not in plan[:plan.index("Generate")]


def test_summary_per_keyword_counts_a_post_in_each_series(spark, sets, tmp_path):
    from moodwave.plans import summary as SP
    from moodwave.sources import tables

    # Made-up posts: one mentions both keywords, one each.
    rows = [(1, 0, "en", "good #A alpha beta"), (2, 1, "en", "great #A alpha"), (3, 2, "en", "bad #b BETA!")]
    posts = posts_df(spark, [(p, t, lang, text, None, None, None) for p, t, lang, text in rows])
    data = str(tmp_path / "data")
    posts.write.parquet(f"{data}/posts.parquet")
    word_lists_df(spark).write.parquet(f"{data}/word_lists.parquet")
    cfg = JobConfig(keywords=("alpha", "beta"))
    got = SP.summary_per_keyword(spark, data, cfg)
    at5 = {r["keyword"]: tuple(r)[3:] for r in got.where(F.col("window_end") == T0 + dt.timedelta(seconds=5)).collect()}
    assert at5 == {"alpha": (1, 1, 2, 2), "beta": (2, 0, 2, 0)}
    for kw in ("alpha", "beta"):
        single = SP.sentiment_summary(spark, data, JobConfig(keywords=(kw,)))
        series = got.where(F.col("keyword") == kw).drop("keyword")
        assert series.exceptAll(single).count() == 0 and single.exceptAll(series).count() == 0
    assert tables.posts(spark, data).count() == 3


def test_skip_empty_windows_across_grid_chunks(spark):
    present = [5, 10, 3600, 3605, 7205]
    summary = spark.createDataFrame([(T0 + dt.timedelta(seconds=s), "en") for s in present],
                                    "window_end timestamp, lang string")
    got = sorted(int((r["window_end"] - T0).total_seconds()) for r in W.skip_empty_windows(summary).collect())
    assert got == [s for s in range(5, 7206, 5) if s not in present]
