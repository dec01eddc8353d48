"""Streaming jobs: replay equals batch, late rows, and restart from a checkpoint.

Input files are staged in a folder one by one, the way a landing folder fills;
their modification times are set so the file source reads them in order.
"""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from moodwave.config import JobConfig
from moodwave.functions.lexicon import LexiconSets
from moodwave.operators import posts as P
from moodwave.operators import windows as W
from moodwave.session import new_run_dir
from moodwave.sources import tables
from moodwave.sources.lexicon import lexicon_scan
from moodwave.streaming import late as SL
from moodwave.streaming import summary as SS
from tests.fixtures import POSTS, SUMMARY, T0, word_lists_df

REPLAY = {"availableNow": True}


@pytest.fixture(scope="module")
def sets(spark):
    return LexiconSets.load(lexicon_scan(word_lists_df(spark)))


def _stage(folder, name, rows, order):
    """Write posts rows (post_id, seconds, lang, text) as one Parquet file with mtime `order`."""
    os.makedirs(folder, exist_ok=True)
    table = pa.table({
        "post_id": pa.array([r[0] for r in rows], pa.int64()),
        "created_at": pa.array([T0 + dt.timedelta(seconds=r[1]) for r in rows], pa.timestamp("us", tz="UTC")),
        "received_at": pa.array([T0 + dt.timedelta(seconds=r[1]) for r in rows], pa.timestamp("us", tz="UTC")),
        "lang": pa.array([r[2] for r in rows], pa.string()),
        "text": pa.array([r[3] for r in rows], pa.string()),
    })
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + order, 1_700_000_000 + order))


def _stream(spark, folder, max_files=None):
    reader = spark.readStream.schema(tables.POSTS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def test_replay_with_closing_row_equals_batch(spark, sets, tmp_path):
    cfg = JobConfig(keywords=(), watermark_seconds=0)
    src = str(tmp_path / "src")
    rows = [(p[0], p[1], p[2], p[3]) for p in POSTS]
    _stage(src, "a", rows, 1)
    # A closing row far ahead: dropped by every filter, it still advances the watermark.
    _stage(src, "b", [(-1, 86400, "xx", "")], 2)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    SS.start(SS.summary_stream(_stream(spark, src, 1), sets, cfg), out, ckpt, cfg, REPLAY,
             summarize=True).awaitTermination()
    got = sorted(tuple(r) for r in SS.read_rows(spark, out, W.SUMMARY_COLUMNS).collect())
    want = sorted((T0 + dt.timedelta(seconds=e), lang, g, s, n, w) for lang, ends, g, s, n, w in SUMMARY for e in ends)
    assert got == want
    lines = SS.read_lines(spark, out)
    assert lines.where(F.col("label") == "br").count() == 12
    assert lines.where(F.col("line") == "####en; 24-01-01 12:00:05; 2;1").count() == 1


def test_late_rows_and_restart_share_a_checkpoint(spark, sets, tmp_path):
    cfg = JobConfig(keywords=(), watermark_seconds=0)
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    runs = [[(1, 100, "en", "good #A")], [(2, 72, "en", "good #A"), (3, 1, "en", "good #A")],
            [(4, 1000, "en", "good #A")]]
    for i, rows in enumerate(runs):
        _stage(src, f"run{i}", rows, i)
        SS.start(SS.counts_stream(_stream(spark, src), sets, cfg), out, ckpt, cfg, REPLAY).awaitTermination()
    got = {(r["window_end"] - T0).total_seconds(): r["n"] for r in SS.read_rows(spark, out, W.COUNT_COLUMNS).collect()}
    assert got == {**{float(e): 2 for e in range(105, 131, 5)}, **{float(e): 1 for e in range(135, 161, 5)}}


@pytest.mark.parametrize("in_event_order", [True, False])
def test_restart_equals_one_run(spark, tmp_path, sf001, in_event_order):
    """The stored posts cut into four files: stopping after two files and resuming
    from the checkpoint loses and repeats nothing. Without late rows (posts in
    event-time order) both runs equal the batch summary up to the final watermark;
    in table order, late rows may be missing from closed windows, but no window
    is emitted twice."""
    sets = LexiconSets.load(lexicon_scan(tables.word_lists(spark, sf001)))
    cfg = JobConfig()
    posts = pq.read_table(os.path.join(sf001, "posts.parquet"))
    if in_event_order:
        posts = posts.sort_by("created_at")
    src = str(tmp_path / "src")
    os.makedirs(src)
    cuts = [0, posts.num_rows // 4, posts.num_rows // 2, 3 * posts.num_rows // 4, posts.num_rows]
    paths = []
    for i in range(4):
        path = os.path.join(src, f"part{i}.parquet")
        pq.write_table(posts.slice(cuts[i], cuts[i + 1] - cuts[i]), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)

    one = str(tmp_path / "one")
    SS.start(SS.summary_stream(_stream(spark, src, 1), sets, cfg), f"{one}/out", f"{one}/ckpt", cfg,
             REPLAY, summarize=True).awaitTermination()

    two = str(tmp_path / "two")
    part = str(tmp_path / "part-src")
    os.makedirs(part)
    for i, path in enumerate(paths):
        os.link(path, os.path.join(part, os.path.basename(path)))
        os.utime(os.path.join(part, os.path.basename(path)), (1_700_000_000 + i, 1_700_000_000 + i))
        if i in (1, 3):
            SS.start(SS.summary_stream(_stream(spark, part, 1), sets, cfg), f"{two}/out", f"{two}/ckpt", cfg,
                     REPLAY, summarize=True).awaitTermination()

    a = SS.read_rows(spark, f"{one}/out", W.SUMMARY_COLUMNS)
    b = SS.read_rows(spark, f"{two}/out", W.SUMMARY_COLUMNS)
    assert a.count() > 0
    for rows in (a, b):
        assert rows.groupBy("window_end", "lang").count().where("count > 1").count() == 0
    assert SS.read_lines(spark, f"{two}/out").count() == b.count()
    if in_event_order:
        batch = spark.read.schema(tables.POSTS).parquet(src)
        limit = batch.agg(F.max("created_at")).first()[0] - dt.timedelta(seconds=cfg.watermark_seconds)
        want = W.sentiment_summary(P.scored_posts(batch, sets, cfg), cfg).where(F.col("window_end") <= F.lit(limit))
        for rows in (a, b):
            assert rows.exceptAll(want).count() == 0 and want.exceptAll(rows).count() == 0


def test_stream_plan_filters_stay_above_watermark(spark, sets, tmp_path):
    src = str(tmp_path / "src")
    _stage(src, "a", [(1, 0, "en", "good #A")], 1)
    cfg = JobConfig(keywords=())
    rows = SS.summary_stream(_stream(spark, src), sets, cfg)
    query = SS.start(rows, str(tmp_path / "out"), str(tmp_path / "ckpt"), cfg, REPLAY, summarize=True)
    query.awaitTermination()
    plan = query._jsq.explainInternal(True)
    optimized = plan[plan.index("== Optimized Logical Plan =="):plan.index("== Physical Plan ==")]
    assert "Filter" not in optimized[optimized.index("EventTimeWatermark"):]
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_batch_scoring_plan_is_narrow_and_jvm_only(spark, sf001):
    sets = LexiconSets.load(lexicon_scan(tables.word_lists(spark, sf001)))
    posts = tables.posts(spark, sf001)
    plan = P.scored_posts(posts, sets)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Exchange" not in plan
    scan = plan[plan.index("PushedFilters: "):]
    assert scan.startswith("PushedFilters: [In(lang, [en,it,pt])") and "IsNotNull(text)" in scan
    assert "ReadSchema: struct<post_id:bigint,created_at:timestamp,lang:string,text:string>" in plan


def test_late_row_report(spark, sets):
    """Posts arrive in consecutive 5-second spans, one micro-batch each, some created well before they arrive (made-up
    rows). Each window slot at or before the watermark of the batches before is lost, and no other."""
    cfg = JobConfig(keywords=(), watermark_seconds=10)
    # (post_id, created seconds, received seconds)
    arrivals = [(1, 100, 100), (2, 120, 105), (3, 131, 110), (4, 60, 115), (5, 140, 120), (6, 95, 125),
                (7, 150, 130), (8, 118, 135), (9, 30, 140), (10, 160, 145)]
    rows = [(pid, T0 + dt.timedelta(seconds=created), T0 + dt.timedelta(seconds=received), lang, text, 1, None, None, None, None, None)
            for pid, created, received, lang, text in [*((*a, "en", "good #A") for a in arrivals), (-1, 100_000, 150, "xx", "")]]
    lost = []
    for k, (_, created, _) in enumerate(arrivals):
        watermark = max((earlier for _, earlier, _ in arrivals[:k]), default=0) - 10
        ends = range(created // 5 * 5 + 5, created // 5 * 5 + 65, 5)
        lost.append(sum(end <= watermark for end in ends))
    report = SL.late_row_report(spark.createDataFrame(rows, tables.POSTS), sets, new_run_dir(spark, "late"), cfg, len(rows))
    assert 12 in lost and sum(0 < n < 12 for n in lost) > 1
    assert [tuple(row) for row in report.collect()] == [("en", len(arrivals), sum(n > 0 for n in lost), lost.count(12), sum(lost))]
    assert SL.late_row_report(spark.createDataFrame([], tables.POSTS), sets, new_run_dir(spark, "late"), cfg).count() == 0
