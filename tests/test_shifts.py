"""Sentiment shifts against a brute-force baseline. Scores are made up for the tests."""

import datetime as dt
import random
import statistics
from collections import defaultdict

import pytest

from moodwave.operators import shifts as S
from moodwave.plans import shifts, summary

T0 = dt.datetime(2024, 1, 1)


def brute_force(rows):
    for end, lang in {(T0 + dt.timedelta(minutes=(when - T0) // dt.timedelta(minutes=1) + 1), lang) for when, lang, _ in rows}:
        own = [s for when, other, s in rows if other == lang and end - dt.timedelta(minutes=1) <= when < end]
        base = [s for when, other, s in rows if other == lang and end - dt.timedelta(minutes=31) <= when < end - dt.timedelta(minutes=1)]
        mean = sum(own) / len(own)
        spread = statistics.pstdev(base) if base else 0
        yield (end, lang), (len(own), mean, sum(base) / len(base) if base else None,
                            (mean - sum(base) / len(base)) * len(own) ** 0.5 / spread if spread else None)


def same(got, want):
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert [x is None for x in got[key]] == [x is None for x in row], key
        assert [x or 0 for x in got[key]] == pytest.approx([x or 0 for x in row]), key


def found(frame):
    return {(row["window_end"], row["lang"]): tuple(row)[2:] for row in frame.collect()}


def test_shifts_equal_a_brute_force_baseline(spark):
    """With gaps longer than the baseline, constant scores and times on the edges of minutes."""
    rnd = random.Random(4)
    rows = [(T0 + dt.timedelta(minutes=rnd.choice([*range(8), *range(30, 45), 120, 121]), seconds=rnd.choice([0, 59.999999, 30])), "en", rnd.randint(-4, 4))
            for _ in range(200)]
    rows += [(T0 + dt.timedelta(minutes=k), "it", 3) for k in range(0, 70, 5)] + [(T0, "pt", 1)]
    scored = spark.createDataFrame(rows, "created_at timestamp, lang string, score int")
    same(found(S.sentiment_shifts(scored)), dict(brute_force(rows)))
    assert S.sentiment_shifts(scored.limit(0)).count() == 0


def test_stored_posts_and_the_words_behind_the_shifts(spark, odd):
    rows = [(row["created_at"], row["lang"], row["score"]) for row in summary.scored_posts(spark, odd).collect()]
    got = found(shifts.sentiment_shifts(spark, odd))
    same(got, dict(brute_force(rows)))
    moved = defaultdict(float)
    for row in shifts.sentiment_shift_words(spark, odd).collect():
        assert row["n_hits"] or row["n_baseline_hits"]
        moved[row["window_end"], row["lang"]] += row["contribution"]
    departures = {key: mean - base for key, (_, mean, base, _) in got.items() if base is not None}
    assert dict(moved) == pytest.approx(departures, abs=1e-9)
