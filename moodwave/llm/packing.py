"""Packs documents into training sequences of a fixed number of tokens, in as few as it can.

Large items first: pieces above a third of the capacity fit at most twice into a sequence, so they are matched
greedily, each with the largest partner that fits. Smaller pieces then go, largest first, where they
leave the smallest gap. Sequences of equal content are planned together, so the plan depends on the
number of pieces per length (at most the capacity), never on single documents; tasks then find each
piece's sequence by its rank among those of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodwave.llm import tables
from moodwave.llm.placement import Range, place
from moodwave.llm.vocabulary import encoder, tokenizer_file

CAPACITY = 4_096
END_OF_TEXT = 1
# Ranks are counted in groups of about this many pieces, so a frequent length is no single task's work.
RANKED_TOGETHER = 4_096


def pieces(text: Column, path: str, capacity: int) -> Column:
    """Array of (piece, start, length, ids_crc32) for a text's ids and END_OF_TEXT; only texts above capacity are cut."""

    def cut(whole: str | None) -> list[tuple[int, int, int, int]]:
        ids = encoder(path).encode(whole) + END_OF_TEXT.to_bytes(4, "little")
        parts = [ids[k:k + 4 * capacity] for k in range(0, len(ids), 4 * capacity)]
        return [(k, k * capacity, len(part) // 4, zlib.crc32(part)) for k, part in enumerate(parts)]

    @F.pandas_udf("array<struct<piece: int, start: long, length: long, ids_crc32: long>>")
    def cuts(texts: pd.Series) -> pd.Series:
        return texts.map(cut)

    return cuts(text)


def plan(counts: dict[int, int], capacity: int) -> list[Range]:
    """Sequences for counts[length] pieces of each length from 1 to capacity."""
    left = dict(counts)
    used = dict.fromkeys(left, 0)
    ranges: list[Range] = []
    gaps: list[tuple[int, int, int]] = []  # gap, first sequence, number of sequences; smallest gap first
    sequences = 0

    def put(length: int, rows: int, first: int, each: int, base: int) -> None:
        ranges.append(Range(length, used[length], first, each, base, length))
        used[length] += rows
        left[length] -= rows

    def leave(gap: int, first: int, bins: int) -> None:
        if gap and bins:
            insort(gaps, (gap, first, bins))

    large = sorted((length for length in left if 3 * length > capacity), reverse=True)
    for length in large:
        if pairs := left[length] // 2 if 2 * length <= capacity else 0:
            put(length, 2 * pairs, sequences, 2, 0)
            leave(capacity - 2 * length, sequences, pairs)
            sequences += pairs
        for partner in large:
            if partner < length and partner + length <= capacity and (pairs := min(left[length], left[partner])):
                put(length, pairs, sequences, 1, 0)
                put(partner, pairs, sequences, 1, length)
                leave(capacity - length - partner, sequences, pairs)
                sequences += pairs
        if alone := left[length]:
            put(length, alone, sequences, 1, 0)
            leave(capacity - length, sequences, alone)
            sequences += alone
    for length in sorted((length for length in left if 3 * length <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, (length,))
            if at < len(gaps):
                gap, first, bins = gaps.pop(at)
            else:
                gap, first, bins = capacity, sequences, -(-left[length] // (capacity // length))
                sequences += bins
            each = gap // length
            if full := min(bins, left[length] // each):
                put(length, full * each, first, each, capacity - gap)
                leave(gap - each * length, first, full)
            if full < bins and (rest := left[length]):
                put(length, rest, first + full, rest, capacity - gap)
                leave(gap - rest * length, first + full, 1)
                full += 1
            leave(gap, first + full, bins - full)
    return ranges


def ranked(rows: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Adds rank: 0, 1, 2, ... among the pieces of a length, counted in groups of about RANKED_TOGETHER."""
    groups = F.create_map(*[F.lit(x) for length, n in counts.items() for x in (length, 1 + n // RANKED_TOGETHER)])
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "start"), groups[F.col("length").cast("int")]))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("length", "part").agg(F.count("*").alias("n"))
               .select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead")))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    return (rows.withColumn("row", F.row_number().over(within)).join(offsets, ["length", "part"])
            .withColumn("rank", F.col("ahead") + F.col("row") - 1).drop("part", "row", "ahead"))


def pack(docs: DataFrame, path: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of docs (doc_id, text) with its sequence and its offset there.

    A null or empty text is one piece holding only END_OF_TEXT; an empty table gives no rows.
    """
    rows = tables.stored(
        docs.select("doc_id", F.explode(pieces(F.col("text"), path, capacity)).alias("cut")).select("doc_id", "cut.*"), "pieces")
    counts = {row["length"]: row["n"] for row in rows.groupBy("length").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return rows.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    placed = ranked(rows, counts).withColumn("at", place(F.col("length"), F.col("rank"), plan(counts, capacity)))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32",
                         F.col("at.bin").alias("sequence_id"), F.col("at.place").alias("offset"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of CAPACITY tokens."""
    return pack(tables.documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"))
