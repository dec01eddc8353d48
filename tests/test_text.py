"""Text and hashtag expressions on hand-built rows (made-up text)."""

import datetime as dt

from pyspark.sql import functions as F

from moodwave.functions import hashtags as H
from moodwave.functions import text as X


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "text string").select(expr("text").alias("r")).first()["r"]


def test_tokens_keep_empty_pieces_and_other_whitespace(spark):
    assert _one(spark, X.tokens, " a  b\tc\n ") == ["", "a", "", "b\tc\n", ""]
    assert _one(spark, X.tokens, "") == [""]


def test_lowercase_tokens_unicode(spark):
    assert _one(spark, X.lowercase_tokens, "ÉTÉ Good! 12") == ["été", "good!", "12"]


def test_alphabetic_tokens_do_not_fold_case(spark):
    assert _one(spark, X.alphabetic_tokens, "Good good good! good\n well-made café x") == ["good", "x"]


def test_extract_words(spark):
    text = "GOOD Good good! #good @good good\n café don't it's well-made ok"
    assert _one(spark, X.extract_words, text) == ["good", "good", "ok"]


def test_keyword_whole_word_ascii_case(spark):
    df = spark.createDataFrame(
        [(t,) for t in ["COVID-19 x", "#covid", "(covid)", "COVID's", "covid19", "postcovid", "xcovid_", "écovid", None]],
        "text string")
    got = [r["m"] for r in df.select(X.mentions_keyword("text", ["COVID"]).alias("m")).collect()]
    assert got == [True, True, True, True, False, False, False, True, None]


def test_hashtags_and_dominant(spark):
    df = spark.createDataFrame([("#b #A #A",), ("#b #A",), ("x\n#A y",), ("#A, # #A,",), ("none",)], "text string")
    rows = df.select(H.extract_hashtags("text").alias("tags")).select(
        "tags", H.dominant_of(F.col("tags")).alias("d"), H.hashtag_histogram(F.col("tags")).alias("h")).collect()
    assert [r["d"] for r in rows] == ["#A", "#b", None, "#A,", None]
    assert rows[0]["h"][0].asDict() == {"hashtag": "#b", "n": 1, "first_pos": 0}
    assert rows[0]["h"][1].asDict() == {"hashtag": "#A", "n": 2, "first_pos": 1}
    assert rows[2]["tags"] == []


def test_strip_newlines_and_preview(spark):
    assert _one(spark, X.strip_newlines, "a\nb\r\n") == "ab\r"
    assert _one(spark, X.text_preview, "first line\nsecond") == "first line..."
    assert _one(spark, X.text_preview, "") == "..."
    long = "😀" * 150
    assert _one(spark, X.text_preview, long) == "😀" * 144 + "..."


def test_scored_preview_padding(spark):
    df = spark.createDataFrame([(3, "hi"), (-1, "x"), (12, "y"), (-12, "z")], "score int, text string")
    got = [r[0] for r in df.select(X.scored_preview("score", "text")).collect()]
    assert got == ["[  3 ] hi...", "[ -1 ] x...", "[ 12 ] y...", "[ -12 ] z..."]


def test_report_time_twelve_hour_clock(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 3, 14, 13, 5, 9, 900000),), (dt.datetime(2026, 3, 14, 0, 30),)], "ts timestamp")
    got = [r[0] for r in df.select(X.report_time("ts")).collect()]
    assert got == ["26-03-14 01:05:09", "26-03-14 12:30:00"]
