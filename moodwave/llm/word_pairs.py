"""Costs of documents' words under an interpolated Kneser-Ney model of word pairs, one model per language.

The model is made of sorted arrays of hashes, never of single rows. Documents of a language are kept in blocks, which hold
each word once and the texts as places in that list. The distinct word pairs of a block are one sorted array. It is cut
into ranges; the same range of all blocks is added up in one place, and the sums return in the order of the block's
own array. So the block knows the counts of its pairs without sending its documents. Words are added up in the same way.
"""

from __future__ import annotations

import math
import re
import uuid
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwave.llm import tables
from moodwave.llm.shingles import mixed

HASH_BITS = 48
# What stands before a document's first word.
START = np.uint64(0)
# A block ends with the document that reaches one of these. A document's number and a hash fit into 64 bits together.
BLOCK_WORDS = 3_000_000
BLOCK_DOCUMENTS = 1 << 64 - HASH_BITS
# Words of the corpus per range of hashes, and the least number of ranges as a power of two.
RANGE_WORDS = 4_000_000
LEAST_RANGE_BITS = 5
# Blocks move to meet their sums. They do so in this many turns, so that only a part of the corpus is on its way at a time.
TURNS = 4

BLOCK = "block long, lang string, n_words long, doc_ids binary, lengths binary, places binary, hashes binary"
RANGE = "lang string, range int, block long, hashes binary, counts binary"
SUMS = "lang string, range int, block long, sums binary, spread array<long>"


def packed(values: np.ndarray) -> bytes:
    """Integers as compressed bytes: first all lowest bytes, then all second ones, and so on."""
    values = np.ascontiguousarray(values).ravel()
    return zlib.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """The integers of packed, as a flat array of their kind."""
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


class Waiting:
    """Documents of one language that are not yet in a block."""

    def __init__(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.doc_ids: list[int] = []
        self.places: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_id: int, words: list[str]) -> None:
        self.doc_ids.append(doc_id)
        self.places.append(np.fromiter(map(self.numbers.__getitem__, words), np.uint32, len(words)))
        self.size += len(words)

    def block(self, lang: str) -> pd.DataFrame:
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.numbers), np.uint64, len(self.numbers)) >> np.uint64(64 - HASH_BITS)
        return pd.DataFrame({"block": [uuid.uuid4().int >> 65], "lang": [lang], "n_words": [self.size],
                             "doc_ids": [packed(np.array(self.doc_ids, np.int64))],
                             "lengths": [packed(np.array([len(own) for own in self.places], np.uint32))],
                             "places": [packed(np.concatenate(self.places))], "hashes": [packed(hashes)]})


def blocks(docs: DataFrame, word: re.Pattern) -> DataFrame:
    """The lower-cased words of docs (doc_id, lang, text) in blocks; documents without words are in none."""

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: defaultdict[str, Waiting] = defaultdict(Waiting)
        size = 0
        for batch in batches:
            for doc_id, lang, text in zip(batch["doc_id"], batch["lang"], batch["text"]):
                if not (words := word.findall(text.lower())):
                    continue
                waiting[lang].add(doc_id, words)
                size += len(words)
                if size >= BLOCK_WORDS or len(waiting[lang].doc_ids) == BLOCK_DOCUMENTS:
                    full = lang if size < BLOCK_WORDS else max(waiting, key=lambda name: waiting[name].size)
                    size -= waiting[full].size
                    yield waiting.pop(full).block(full)
        for lang, rest in waiting.items():
            yield rest.block(lang)

    return docs.select("doc_id", "lang", "text").mapInPandas(fill, BLOCK)


class Words:
    """The words of a block in order: their hashes, and for each the places of it and of the word before it among those."""

    def __init__(self, block: pd.Series) -> None:
        self.lengths = unpacked(block["lengths"], np.uint32).astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.hashes = np.append(unpacked(block["hashes"], np.uint64), START)
        self.second = unpacked(block["places"], np.uint32)
        self.first = np.roll(self.second, 1)
        self.first[self.starts] = len(self.hashes) - 1
        self.pairs = mixed(mixed(self.hashes)[self.first] + self.hashes[self.second]) >> np.uint64(64 - HASH_BITS)

    def pair_documents(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pairs in ascending order, and how many of the block's documents have each."""
        shift = np.uint64(64 - HASH_BITS)
        both = self.pairs << shift | np.repeat(np.arange(len(self.lengths), dtype=np.uint64), self.lengths)
        both.sort()
        pairs = both[np.append(True, both[1:] != both[:-1])] >> shift
        at = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
        return pairs[at], np.diff(at, append=len(pairs))

    def distinct_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each distinct pair stands, in ascending order of pairs, and the number of the pair at every place."""
        order = np.argsort(self.pairs)
        ascending = self.pairs[order]
        new = np.append(True, ascending[1:] != ascending[:-1])
        numbers = np.empty(len(order), np.int64)
        numbers[order] = np.cumsum(new) - 1
        return order[new], numbers


def ranges(block: pd.Series, hashes: np.ndarray, counts: np.ndarray, bits: int) -> pd.DataFrame:
    """Ascending hashes of a block and their counts (one row per kind of count), cut into 2**bits ranges."""
    edges = np.searchsorted(hashes, np.arange(2 ** bits + 1, dtype=np.uint64) << np.uint64(HASH_BITS - bits))
    return pd.DataFrame([(block["lang"], k, block["block"], packed(np.diff(hashes[a:b], prepend=np.uint64(0))), packed(counts[:, a:b]))
                         for k, (a, b) in enumerate(pairwise(edges)) if b > a], columns=["lang", "range", "block", "hashes", "counts"])


def summed(parts: DataFrame) -> DataFrame:
    """For the hashes of each block's range the sums of their counts over all blocks of the language, in the same order.

    A last row of the sums is 1 in one block for each hash and 0 in the others. One block of a range has its spread: how many
    hashes have 0, 1, ..., 5 and more as the sum of their first count, and the total of those sums.
    """

    def add(group: pd.DataFrame) -> pd.DataFrame:
        hashes = [np.cumsum(unpacked(own, np.uint64), dtype=np.uint64) for own in group["hashes"]]
        counts = np.concatenate([unpacked(own, np.int64).reshape(-1, len(of)) for own, of in zip(group["counts"], hashes)], axis=1)
        _, at, numbers = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        sums = np.stack([np.bincount(numbers, weights=row) for row in counts]).astype(np.int64)
        once = np.zeros(len(numbers), np.int64)
        once[at] = 1
        edges = np.cumsum([0, *map(len, hashes)])
        spread = [*np.bincount(np.minimum(sums[0], 6), minlength=7), sums[0].sum()]
        return pd.DataFrame({"lang": group["lang"], "range": group["range"], "block": group["block"],
                             "sums": [packed(np.vstack([sums[:, numbers[a:b]], once[a:b]])) for a, b in pairwise(edges)],
                             "spread": [spread] + [None] * (len(group) - 1)})

    return parts.groupBy("lang", "range").applyInPandas(add, SUMS)


def spreads(sums: DataFrame) -> dict[str, list[int]]:
    """The spread of each language."""
    each = F.array(*(F.sum(F.col("spread")[k]) for k in range(8)))
    return {row["lang"]: row["spread"] for row in sums.where("spread is not null").groupBy("lang").agg(each.alias("spread")).collect()}


def discounts(seen: list[int]) -> np.ndarray:
    """Modified Kneser-Ney discounts of the counts 0, 1, 2 and 3 or more, from how often the counts 1 to 4 were seen."""
    n1, n2, n3, n4 = (max(1, n) for n in seen)
    y = n1 / (n1 + 2 * n2)
    cuts = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return np.array([0.0, *(max(0.1 * k, min(0.9 * k, cut)) for k, cut in enumerate(cuts, 1))])


def returned(sums: pd.DataFrame) -> np.ndarray:
    """The sums of all ranges of a block, side by side in ascending order."""
    sums = sums.sort_values("range")
    sizes = [unpacked(own, np.int64) for own in sums["sums"]]
    rows = 2 if sums["kind"].iloc[0] == "pairs" else 7
    return np.concatenate([own.reshape(rows, -1) for own in sizes], axis=1)


def pair_ranges(kept: DataFrame, bits: int) -> DataFrame:
    """Every block's pairs and their numbers of documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, block in batch.iterrows():
                pairs, documents = Words(block).pair_documents()
                yield ranges(block, pairs, documents[None], bits)

    return kept.mapInPandas(count, RANGE)


def word_ranges(kept: DataFrame, pair_sums: DataFrame, bits: int) -> DataFrame:
    """Every block's words and what the pairs tell of them; each pair is told of by one block.

    Counts: pairs of several documents that end in the word; documents of the pairs that begin with it; and how many
    of those pairs have 0, 1, 2, or 3 and more other documents.
    """

    def count(own: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
        words = Words(own.iloc[0])
        documents, once = returned(sums)
        at = words.distinct_pairs()[0][once == 1]
        others = documents[once == 1] - 1
        first, second, size = words.first[at], words.second[at], len(words.hashes)
        counts = np.stack([np.bincount(second[others > 0], minlength=size),
                           np.bincount(first, weights=others + 1, minlength=size).astype(np.int64),
                           *(np.bincount(first[np.minimum(others, 3) == k], minlength=size) for k in range(4))])
        order = np.argsort(words.hashes)
        return ranges(own.iloc[0], words.hashes[order], counts[:, order], bits)

    return kept.groupBy("block").cogroup(pair_sums.groupBy("block")).applyInPandas(count, RANGE)


def document_costs(kept: DataFrame, sums: DataFrame, pair_spreads: dict[str, list[int]], word_spreads: dict[str, list[int]]) -> DataFrame:
    """Negative log probability of each document's words and their number, from the sums of pairs and words."""

    def score(own: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
        block = own.iloc[0]
        words = Words(block)
        others = returned(sums[sums["kind"] == "pairs"])[0] - 1
        told = np.empty((7, len(words.hashes)), np.int64)
        told[:, np.argsort(words.hashes)] = returned(sums[sums["kind"] == "words"])
        before, total, beginning = told[0], told[1], told[2:6]
        # Lower order: after how many different words a word stands. The start of a document is no word.
        seen = word_spreads[block["lang"]]
        cuts = discounts(seen[1:5])
        everything, vocabulary = max(1, seen[7]), sum(seen[:7]) - 1
        left = seen[7] - cuts[1] * seen[1] - cuts[2] * seen[2] - cuts[3] * sum(seen[3:7])
        chance = (before - cuts[np.minimum(before, 3)] + (everything - left) / vocabulary) / everything
        cuts = discounts(pair_spreads[block["lang"]][2:6])
        spare = (1 + cuts) @ beginning
        at, numbers = words.distinct_pairs()
        first, second = words.first[at], words.second[at]
        costs = -np.log((others - cuts[np.minimum(others, 3)] + spare[first] * chance[second]) / total[first])
        return pd.DataFrame({"doc_id": unpacked(block["doc_ids"], np.int64), "cost": np.add.reduceat(costs[numbers], words.starts),
                             "words": words.lengths})

    return kept.groupBy("block").cogroup(sums.groupBy("block")).applyInPandas(score, "doc_id long, cost double, words long")


def in_turns(step: Callable[[DataFrame, DataFrame], DataFrame], kept: DataFrame, sums: DataFrame, name: str) -> DataFrame:
    """What step returns for all blocks and their sums, stored turn by turn."""
    turn = F.pmod("block", F.lit(TURNS))
    return reduce(DataFrame.union, [tables.stored_alone(step(kept.where(turn == k), sums.where(turn == k)), name) for k in range(TURNS)])


def costs(docs: DataFrame, word: re.Pattern) -> DataFrame:
    """Summed cost of each document's words and their number (doc_id, cost, words), from doc_id, lang and text without nulls.

    A pair counts once per document, and is taken to occur in one document fewer than it does. Documents without words have no row.
    """
    kept = tables.stored(blocks(docs, word), "word-blocks")
    size = kept.agg(F.sum("n_words")).first()[0] or 1
    bits = max(LEAST_RANGE_BITS, math.ceil(math.log2(size / RANGE_WORDS)))
    pairs = tables.stored_alone(summed(pair_ranges(kept, bits)), "pair-sums").withColumn("kind", F.lit("pairs"))
    told = in_turns(lambda own, sums: word_ranges(own, sums, bits), kept, pairs, "word-ranges")
    words = tables.stored_alone(summed(told), "word-sums").withColumn("kind", F.lit("words"))
    seen = spreads(pairs), spreads(words)
    return in_turns(lambda own, sums: document_costs(own, sums, *seen), kept, pairs.union(words).drop("spread"), "word-costs")
