"""The corrected summary equals the batch summary of the messages so far, after every run and after a failure (made-up messages)."""

import datetime as dt
import json
import random

import pytest
from pyspark.errors import StreamingQueryException

from moodwave.functions.lexicon import LexiconSets
from moodwave.operators import posts as P
from moodwave.operators import windows as W
from moodwave.sinks.keyed import KeyedTable
from moodwave.sources import feed as FD
from moodwave.sources import tables
from moodwave.sources.lexicon import lexicon_scan
from moodwave.streaming import corrections
from tests.fixtures import word_lists_df

START = dt.datetime(2026, 3, 14, 10, 0, 0)


def _messages(rng, first, count):
    """Posts, redeliveries with another text and time, and delete notices before or after their post, over ten minutes."""
    for msg_id in range(first, first + count):
        post_id = rng.randrange(60)
        if rng.random() < 0.2:
            payload = {"delete": {"status": {"id": post_id}}}
        else:
            made = START + dt.timedelta(seconds=rng.randrange(600))
            payload = {"id": post_id, "created_at": made.strftime("%a %b %d %H:%M:%S +0000 %Y"), "lang": rng.choice(["en", "it", "de"]),
                       "text": f"COVID {rng.choice(['good', 'bad', 'buono', 'day'])} #{rng.choice('ab')}"}
        yield msg_id, 0, START, json.dumps(payload)


def test_every_run_corrects_reported_windows(spark, tmp_path, monkeypatch):
    rng, src, out = random.Random(5), str(tmp_path / "feed"), str(tmp_path / "out")
    sets = LexiconSets.load(lexicon_scan(word_lists_df(spark)))

    def run():
        stream = spark.readStream.schema(tables.FEED_MESSAGES).parquet(f"{src}/*")
        corrections.start(stream, sets, out, trigger={"availableNow": True}).awaitTermination()

    merge, removed = KeyedTable.merge, 0
    seen = set()
    for part in range(3):
        spark.createDataFrame(list(_messages(rng, 40 * part, 40)), tables.FEED_MESSAGES).coalesce(1).write.parquet(f"{src}/{part}")
        if part == 1:
            def fail(table, rows):
                if table.path.endswith("summary"):
                    raise RuntimeError("stopped before the summary changed")
                merge(table, rows)

            monkeypatch.setattr(KeyedTable, "merge", fail)
            with pytest.raises(StreamingQueryException):
                run()
            monkeypatch.setattr(KeyedTable, "merge", merge)
        run()
        parsed = FD.parse(spark.read.schema(tables.FEED_MESSAGES).parquet(f"{src}/*"))
        posts = FD.apply_deletes(FD.first_delivery(FD.posts_of(parsed)), FD.deleted_ids(parsed))
        want = sorted(map(tuple, W.sentiment_summary(P.scored_posts(posts, sets)).collect()))
        assert sorted(map(tuple, corrections.read_summary(spark, out).collect())) == want and want
        now = {row[:2] for row in want}
        removed += len(seen - now)
        seen = now
    assert removed
