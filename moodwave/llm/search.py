"""Ranked lexical search of many items at once, by an automaton over the documents' texts.

There is no index of the documents. The terms of all items form one Aho-Corasick automaton, which runs once over each text
and counts the terms in it. Each term is guarded by spaces on both sides, and in a text everything
between terms becomes spaces, so only whole terms match. What the automaton finds leads to the items that hold the term.

Items are searched in blocks that bound the automaton and the table from terms to items, whatever the number of items.
Each task keeps the best documents per item, so few rows meet in the final ranking.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodwave.llm import tables

# A-Z in lower case, a-z, 0-9 and all bytes of other characters stay; the rest of ASCII separates terms.
LETTERS = bytes(byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)).lower()
# Most cells of a block's table of terms and items.
CELLS = 1 << 22
NO_ID = (1 << 63) - 1


def terms(text: str | None) -> list[bytes]:
    """The terms of a whole text in order: maximal runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode().translate(LETTERS).split()


@dataclass(frozen=True)
class Block:
    """Items searched together: their ids and how often each holds which of the terms."""

    item_ids: list
    terms: list[bytes]
    holds: list[Counter]

    def automaton(self) -> ahocorasick.Automaton:
        """Finds the block's terms, each as its number."""
        found = ahocorasick.Automaton()
        for number, term in enumerate(self.terms):
            found.add_word(f" {term.decode('latin-1')} ", number)
        if self.terms:
            found.make_automaton()
        return found

    def weights(self, documents: int, holding: dict[int, int]) -> np.ndarray:
        """Weight of each term, times its occurrences, per term and item."""
        numbers = {term: number for number, term in enumerate(self.terms)}
        table = np.zeros((len(self.terms), len(self.item_ids)), np.int64)
        for item, own in enumerate(self.holds):
            for term, times in own.items():
                table[numbers[term], item] = times
        rare = [math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(k, 0) + 1))) for k in range(len(self.terms))]
        return table * np.array(rare, np.int64)[:, None]


def blocks(items: DataFrame) -> Iterator[Block]:
    """Items (item_id, text) in blocks of at most CELLS terms times items, or of one item."""
    ids, holds, known = [], [], set()
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        own = Counter(terms(text))
        if ids and len(known | own.keys()) * (len(ids) + 1) > CELLS:
            yield Block(ids, sorted(known), holds)
            ids, holds, known = [], [], set()
        ids.append(item_id)
        holds.append(own)
        known |= own.keys()
    if ids:
        yield Block(ids, sorted(known), holds)


def occurrences(docs: DataFrame, block: Block) -> DataFrame:
    """doc_id, length (terms of the whole text), and the block's terms in it with their counts (found, times)."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = block.automaton()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                plain = (text or "").encode().translate(LETTERS)
                seen = Counter(map(itemgetter(1), automaton.iter(f" {plain.decode('latin-1')} "))) if block.terms else {}
                rows.append((doc_id, len(plain.split()), list(seen), list(seen.values())))
            yield pd.DataFrame(rows, columns=["doc_id", "length", "found", "times"])

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    return rows.mapInPandas(scan, "doc_id long, length long, found array<int>, times array<int>")


@dataclass
class Best:
    """The best documents per item so far: higher scores first, then smaller ids."""

    items: int
    most: int

    def __post_init__(self) -> None:
        self.kept: list[list[tuple[int, int]]] = [[] for _ in range(self.items)]
        self.least = np.zeros(self.items, np.int64)
        self.least_id = np.full(self.items, -1, np.int64)

    def offer(self, doc_id: int, scores: np.ndarray) -> None:
        """Take a document in wherever it belongs to the best."""
        for item in np.flatnonzero((scores > self.least) | ((scores == self.least) & (doc_id < self.least_id))):
            own = self.kept[item]
            own.append((-int(scores[item]), doc_id))
            own.sort()
            if len(own) >= self.most:
                del own[self.most:]
                self.least[item], self.least_id[item] = -own[-1][0], own[-1][1]


def search_block(docs: DataFrame, block: Block, most: int) -> DataFrame:
    """The best documents of each item of a block (item, doc_id, score), some more than `most` of them."""
    counted = tables.stored(occurrences(docs, block), "term-counts")
    documents, total = counted.agg(F.count(F.when(F.col("length") > 0, 1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = {row["term"]: row["count"] for row in counted.select(F.explode("found").alias("term")).groupBy("term").count().collect()}
    weights = block.weights(documents, holding)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = Best(len(block.item_ids), most)
        for batch in batches:
            for doc_id, length, found, times in batch.itertuples(index=False, name=None):
                if len(found):
                    tf = np.asarray(times, np.int64)
                    m = 100 - 75 + 75 * length * documents // total
                    best.offer(doc_id, (1_000_000_000 * tf // (1000 * tf + 8 * m)) @ weights[np.asarray(found)])
        rows = [(item, doc_id, -score) for item, own in enumerate(best.kept) for score, doc_id in own]
        yield pd.DataFrame(rows, columns=["item", "doc_id", "score"], dtype="int64")

    return counted.mapInPandas(score, "item long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """The `most` documents of docs (doc_id, text) that suit each of items (item_id, text) best: item_id, rank, doc_id, score.

    A term counts for more the fewer documents hold it, and for less in long documents. Only scores above 0 count, and
    equal ones go by ascending doc_id, null last. Repeated items are one; the texts of items with the same id are one text.
    Null and empty texts hold no terms, so such items, like an empty table of documents, give no rows.
    """
    spark = docs.sparkSession
    distinct = items.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_set("text")), " ").alias("text"))
    kind = items.schema["item_id"].dataType.simpleString()
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    results = []
    for block in blocks(distinct):
        ids = spark.createDataFrame(list(enumerate(block.item_ids)), f"item long, item_id {kind}")
        found = search_block(docs, block, most).join(F.broadcast(ids), "item").withColumn("rank", F.row_number().over(order))
        results.append(tables.stored(found.where(F.col("rank") <= most).select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"),
                                     "search"))
    empty = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, results) if results else empty


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return search(tables.documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
