"""Keyed tables against a plain dictionary, over random merges (made-up rows)."""

import os
import random

from pyspark.sql import types as T

from moodwave.sinks.keyed import KeyedTable

SCHEMA = T.StructType().add("id", "long").add("seen", "integer").add("text", "string")


def _table(path, **options):
    return KeyedTable(str(path), SCHEMA, ["id"], "seen", **options)


def _content(spark, table):
    return {row["id"]: (row["seen"], row["text"]) for row in table.read(spark).collect()}


def test_merges_equal_a_dictionary(spark, tmp_path):
    """Each merge comes twice; half way a new object takes over, with another wish for the number of buckets."""
    rng, want, table = random.Random(3), {}, _table(tmp_path, buckets=5)
    assert _content(spark, table) == {}
    for step in range(6):
        rows = [(rng.choice([None, *range(12)]), rng.choice([None, *range(50)])) for _ in range(rng.choice([0, 3, 15]))]
        rows = [(key, seen, f"{key} {seen}") for key, seen in rows]
        for key, seen, text in rows:
            if key not in want or (want[key][0] is None) or (seen is not None and seen > want[key][0]):
                want[key] = (seen, text)
        for _ in range(2):
            table.merge(spark.createDataFrame(rows, SCHEMA))
        assert _content(spark, table) == want
        assert table.read(spark).count() == len(want)
        if step == 2:
            table = _table(tmp_path, buckets=9)


def test_a_merge_rewrites_only_its_buckets_and_leaves_the_last_state_readable(spark, tmp_path):
    table = _table(tmp_path, buckets=64)
    table.merge(spark.createDataFrame([(k, 1, "first") for k in range(40)], SCHEMA))
    before, files = table.read(spark), set(table.read(spark).inputFiles())
    table.merge(spark.createDataFrame([(7, 2, "second")], SCHEMA))
    assert len(files - set(table.read(spark).inputFiles())) == 1
    assert before.where("text = 'first'").count() == 40
    table.merge(spark.createDataFrame([(7, 3, "third")], SCHEMA))
    assert sum(not os.path.exists(file.removeprefix("file://")) for file in files) == 1
    assert _content(spark, table)[7] == (3, "third")


def test_an_unfinished_merge_is_not_seen(spark, tmp_path):
    table = _table(tmp_path)
    table.merge(spark.createDataFrame([(1, 1, "kept")], SCHEMA))
    os.makedirs(tmp_path / "current" / f"{2:012d}" / "_temporary")
    assert _content(spark, table) == {1: (1, "kept")}
    table.merge(spark.createDataFrame([(1, 2, "next")], SCHEMA))
    assert _content(spark, table) == {1: (2, "next")}
