"""The live ranking, the learned live series and the feed summary: restarts, redeliveries and late posts. Payloads are made up for the tests."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from moodwave.config import JobConfig
from moodwave.functions import text as X
from moodwave.functions.lexicon import LexiconSets
from moodwave.operators import posts as P
from moodwave.operators import ranking as R
from moodwave.operators import windows as W
from moodwave.plans import streams, summary
from moodwave.plans.common import lexicon_sets
from moodwave.plans.labels import train_polarity_model
from moodwave.sources import tables
from moodwave.sources.lexicon import lexicon_scan
from moodwave.streaming import classify as SC
from moodwave.streaming import summary as SS
from tests.fixtures import T0, word_lists_df

REPLAY = {"availableNow": True}


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def parts(odd, tmp_path_factory):
    """The stored posts in event order, in three files with ascending times."""
    posts = pq.read_table(os.path.join(odd, "posts.parquet")).sort_by("created_at")
    folder, size = tmp_path_factory.mktemp("parts"), posts.num_rows // 3 + 1
    for k in range(3):
        pq.write_table(posts.slice(k * size, size), folder / f"{k}.parquet")
    return folder


def in_two_runs(spark, parts, folder, start):
    """Run a stream over two files, stop it, and resume it from its checkpoint with the third."""
    (folder / "src").mkdir()
    for k in range(3):
        path = folder / "src" / f"{k}.parquet"
        os.link(parts / f"{k}.parquet", path)
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))
        if k:
            source = spark.readStream.schema(tables.POSTS).option("maxFilesPerTrigger", 1).parquet(f"{folder}/src")
            start(source, f"{folder}/out", f"{folder}/checkpoint").awaitTermination()


def limit(posts):
    return F.col("window_end") <= F.lit(posts.agg(F.max("created_at")).first()[0] - dt.timedelta(seconds=10))


def test_live_ranking_equals_the_stored_one_after_a_restart(spark, odd, parts, tmp_path):
    cfg, sets = JobConfig(), lexicon_sets(spark, odd)
    in_two_runs(spark, parts, tmp_path, lambda source, out, checkpoint: SS.start(
        SS.counts_stream(source, sets, cfg), out, checkpoint, cfg, REPLAY, shape=R.window_top_k_report))
    want = summary.window_top_k_report(spark, odd).where(limit(tables.posts(spark, odd)))
    assert want.count() > 0
    assert same(SS.read_rows(spark, f"{tmp_path}/out", want.columns), want)
    assert same(streams.window_top_k_report_stream(spark, odd), want)


def test_learned_series_equals_the_batch_count_after_a_restart(spark, odd, parts, tmp_path):
    cfg, model = JobConfig(), str(tmp_path / "model")
    train_polarity_model(spark, odd, model, cfg)
    in_two_runs(spark, parts, tmp_path, lambda source, out, checkpoint: SS.start(
        SC.polarity_counts_stream(source, model, cfg), out, checkpoint, cfg, REPLAY))
    posts = tables.posts(spark, odd)
    told = PipelineModel.load(model).transform(P.routed_posts(posts, cfg).where(X.mentions_keyword("text", cfg.keywords)).select("created_at", "lang", "text"))
    window = F.window("created_at", cfg.window, cfg.slide).getField("end").alias("window_end")
    counts = [F.count(F.when(F.col("_prediction") == k, 1)).alias(name) for k, name in enumerate(("n_negative", "n_neutral", "n_positive"))]
    want = told.groupBy(window, "lang").agg(F.count("*").alias("n_posts"), *counts).where(limit(posts))
    assert want.count() > 0
    assert same(SS.read_rows(spark, f"{tmp_path}/out", want.columns), want)
    assert streams.predicted_sentiment_stream(spark, odd).columns == want.columns


def test_feed_summary_counts_redelivered_and_late_posts_once(spark, tmp_path):
    """The first delivery decides, also across batches; a late post counts in the windows that are still open."""
    def message(number, post_id, second, text):
        when = (T0 + dt.timedelta(seconds=second)).strftime("%a %b %d %H:%M:%S +0000 %Y")
        return number, 0, T0, json.dumps({"id": post_id, "created_at": when, "text": text, "lang": "en"})

    batches = [[message(1, 1, 100, "good #A"), message(2, 2, 100, "the #A")],
               [message(3, 1, 100, "good #A"), message(4, 2, 100, "bad #A"), message(5, 3, 72, "good #A")],
               [message(6, 1, 100, "good #A"), message(7, 9, 1000, "good #A")]]
    cfg, sets = JobConfig(keywords=(), watermark_seconds=0), LexiconSets.load(lexicon_scan(word_lists_df(spark)))
    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, tables.FEED_MESSAGES).write.parquet(str(tmp_path / "src" / str(k)))
        feed = spark.readStream.schema(tables.FEED_MESSAGES).parquet(f"{tmp_path}/src/*")
        SS.start(SS.feed_groups_stream(feed, sets, cfg), f"{tmp_path}/out", f"{tmp_path}/checkpoint", cfg, REPLAY, summarize=True,
                 shape=SS.count_groups).awaitTermination()
    got = {int((row["window_end"] - T0).total_seconds()): row["n_posts"] for row in SS.read_rows(spark, f"{tmp_path}/out", W.SUMMARY_COLUMNS).collect()}
    assert got == {end: 2 if end <= 130 else 1 for end in range(105, 161, 5)}


def test_word_lists_from_files(spark, odd, tmp_path):
    """A word counts as soon as its file has it; the order of lines and Windows line ends don't matter."""
    lists = tables.word_lists(spark, odd).orderBy("file_name", "line_no").collect()
    for name in {row["file_name"] for row in lists}:
        lines = [row["entry"] for row in lists if row["file_name"] == name]
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in reversed(lines)).encode())
    stored = summary.sentiment_summary(spark, odd)
    assert same(summary.sentiment_summary_from_files(spark, odd, str(tmp_path)), stored)
    word = P.meaningful_words(tables.posts(spark, odd).where("text ilike '%covid %'"), lexicon_sets(spark, odd)).where("lang = 'en'").select(
        F.explode("words").alias("word")).groupBy("word").count().orderBy(F.desc("count")).first()["word"]
    with open(tmp_path / "pos-words-en.dat", "ab") as file:
        file.write(f"{word}\r\n".encode())
    assert not same(summary.sentiment_summary_from_files(spark, odd, str(tmp_path)), stored)
