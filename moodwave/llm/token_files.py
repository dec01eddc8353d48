"""Token ids of documents as binary files with keyed access in constant time.

A file holds the ids of neighbouring documents as one raw array, ready to be mapped into memory, and before it:

* a header of whole numbers: MAGIC, the file's number, documents, ids, bytes per id, levels of the index and their sizes;
* keys (document ids) in ascending order and where each document's ids start;
* a minimal perfect hash of the keys, with a fingerprint and a document's place in each slot.

The hash has levels of bits. A key belongs to the first level where no other key left over shares its bit, and its
slot is the number of bits set before that one. A slot's fingerprint turns away keys that the file doesn't hold.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodwave.llm import tables
from moodwave.llm.shingles import mixed
from moodwave.llm.vocabulary import encoder, tokenizer_file
from moodwave.session import new_run_dir

MAGIC = 0x3153_4449_4E45_4B4F
END_OF_TEXT = 1
# Ids after which a file ends with its current document.
FILE_IDS = 1 << 22
# Files of one partition are numbered side by side.
FILE_BITS = 24
# Stands for a null document id.
NO_KEY = -(1 << 63)


def level_bits(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Each key's bit in a level."""
    return (mixed(mixed(keys) + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32 bits of each key that its slot does not follow from."""
    return (mixed(~keys) >> np.uint64(32)).astype(np.uint32)


@dataclass(frozen=True)
class KeyIndex:
    """A minimal perfect hash of distinct keys."""

    levels: list[np.ndarray]

    @staticmethod
    def of(keys: np.ndarray) -> KeyIndex:
        levels = []
        while len(keys):
            bits = level_bits(keys, len(levels), 2 * len(keys))
            alone = np.bincount(bits, minlength=2 * len(keys)) == 1
            levels.append(alone)
            keys = keys[~alone[bits]]
        return KeyIndex(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; of other keys any slot, or -1."""
        found = np.full(len(keys), -1, np.int64)
        left, before = np.arange(len(keys)), 0
        for level, alone in enumerate(self.levels):
            bits = level_bits(keys[left], level, len(alone))
            ranks = before + np.cumsum(alone) - 1
            hit = alone[bits]
            found[left[hit]] = ranks[bits[hit]]
            left, before = left[~hit], before + int(alone.sum())
        return found


@dataclass(frozen=True)
class TokenFile:
    """The documents of one file; starts has one entry more than keys."""

    number: int
    keys: np.ndarray
    starts: np.ndarray
    marks: np.ndarray
    places: np.ndarray
    index: KeyIndex
    ids: np.ndarray

    @staticmethod
    def packed(number: int, keys: list[int], documents: list[np.ndarray]) -> bytes:
        """The file's bytes; documents with equal keys stay next to each other, and the first is found by the key."""
        own = np.array(keys, np.int64)
        distinct, first = np.unique(own.view(np.uint64), return_index=True)
        index = KeyIndex.of(distinct)
        marks, places = np.zeros(len(distinct), np.uint32), np.zeros(len(distinct), np.uint32)
        slots = index.slots(distinct)
        marks[slots], places[slots] = fingerprints(distinct), first
        ids = np.concatenate(documents)
        header = [MAGIC, number, len(own), len(distinct), len(ids), ids.itemsize, len(index.levels), *map(len, index.levels)]
        starts = np.concatenate([[0], np.cumsum([len(one) for one in documents])])
        parts = [np.array(header, "<i8"), own.astype("<i8"), starts.astype("<i8"), marks.astype("<u4"), places.astype("<u4"),
                 *map(np.packbits, index.levels), ids]
        return b"".join(part.tobytes() for part in parts)

    @staticmethod
    def opened(data: bytes) -> TokenFile:
        """A file from its bytes, which are not copied."""
        at = 0

        def read(count: int, kind: str) -> np.ndarray:
            nonlocal at
            part = np.frombuffer(data, kind, count, at)
            at += part.nbytes
            return part

        magic, number, documents, distinct, ids, width, levels = map(int, read(7, "<i8"))
        if magic != MAGIC:
            raise ValueError("not a file of token ids")
        sizes = read(levels, "<i8").tolist()
        keys, starts = read(documents, "<i8"), read(documents + 1, "<i8")
        marks, places = read(distinct, "<u4"), read(distinct, "<u4")
        index = KeyIndex([np.unpackbits(read(-(-size // 8), "u1"), count=size).astype(bool) for size in sizes])
        return TokenFile(number, keys, starts, marks, places, index, read(ids, f"<u{width}"))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key's document in this file, -1 for keys that it doesn't hold."""
        own = np.asarray(keys, np.int64).view(np.uint64)
        slots = self.index.slots(own)
        held = slots >= 0
        held[held] = self.marks[slots[held]] == fingerprints(own[held])
        places = np.where(held, self.places[slots] if len(self.places) else 0, 0).astype(np.int64)
        if len(self.keys):
            held &= self.keys[places] == keys
        return np.where(held, places, -1)

    def document(self, place: int) -> np.ndarray:
        """Ids of the document at a place."""
        return self.ids[self.starts[place]:self.starts[place + 1]]


def write_files(docs: DataFrame, path: str, folder: str) -> None:
    """Write the ids of docs (doc_id, text), each document ended by END_OF_TEXT, to files in folder in ascending doc_id order.

    path is a tokenizer file. Null texts count as empty, null ids come first, and an empty table gives no documents. Texts
    move once; a task holds the ids of one file at a time.
    """

    def files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = encoder(path)
        width = "<u2" if own.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        number = TaskContext.get().partitionId() << FILE_BITS
        keys, documents, size = [], [], 0
        for batch in batches:
            for key, text in zip(batch["doc_id"], batch["text"]):
                ids = np.frombuffer(own.encode(text) + END_OF_TEXT.to_bytes(4, "little"), "<u4").astype(width)
                keys.append(key)
                documents.append(ids)
                size += len(ids)
                if size >= FILE_IDS:
                    yield pd.DataFrame({"file": [TokenFile.packed(number, keys, documents)]})
                    keys, documents, size, number = [], [], 0, number + 1
        if keys:
            yield pd.DataFrame({"file": [TokenFile.packed(number, keys, documents)]})

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_KEY)).alias("doc_id"), "text")
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInPandas(files, "file binary")
    # The text writer stores bytes as they are, in any file system that Spark knows; the line end after them is never read.
    rows.select(F.col("file").cast("string")).write.option("maxRecordsPerFile", 1).text(folder)


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of the files in folder, fetched by its key: doc_id, file, start (in the file), ids (unsigned 32-bit)."""

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["content"]:
                if data:
                    own = TokenFile.opened(data)
                    places = own.find(own.keys)
                    again = np.arange(len(places)) - np.searchsorted(own.keys, own.keys)
                    for low in range(0, len(places), 1_024):
                        some = (places + again)[low:low + 1_024]
                        yield pd.DataFrame({"doc_id": own.keys[some], "file": own.number, "start": own.starts[some],
                                            "ids": [own.document(place).astype("<u4").tobytes() for place in some]})

    rows = spark.read.format("binaryFile").load(folder).select("content")
    return (rows.mapInPandas(documents, "doc_id long, file long, start long, ids binary")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_KEY))))


def located(documents: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32 of read_files' rows.

    Only one row per file is put in order.
    """
    rows = tables.stored(documents.select("doc_id", "file", "start", F.crc32("ids").alias("ids_crc32"),
                                          (F.octet_length("ids") / 4).cast("long").alias("n_tokens")), "token-places")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("n")).select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return rows.join(files, "file").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to files of token ids and read them back."""
    folder = new_run_dir(spark, "token-files")
    write_files(tables.documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"), folder)
    return located(read_files(spark, folder))
