"""Exact Jaccard join of documents on word shingles, by pivots in the metric space of shingle sets.

1 - Jaccard similarity is a metric, which allows to compare few pairs and miss none:

* Equal sets count once.
* Sets that may be near share a key (shingles.meeting_keys); under each key the smallest set id is the pivot. All
  sets that met a pivot form its region, so a set near the edge of several regions is replicated into each.
* Within a region sets are ordered by their distance from the pivot. By the triangle inequality only sets
  whose distances differ by no more than the threshold can be near, so each is compared with a window.
  Sets as near to the pivot as half the threshold are near each other without a comparison.
* Regions of more than REGION sets are joined in pairs of blocks, so no task holds more.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodwave.llm import tables
from moodwave.llm.components import smallest_reachable
from moodwave.llm.shingles import meeting_keys, shingle_set

REGION = 1_024
# Set ids have 40 bits, which compresses the largest shuffle. They only find candidates.
ID_MASK = (1 << 40) - 1
# Largest bitmap of ids that is sent to the tasks (16 MB).
SIEVE_BITS = 1 << 27


def near_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets between which a chain of similarities of percent or more leads."""
    sizes = np.array([len(one) for one in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    marked = np.zeros(codes.max() + 1, bool)
    starts = np.cumsum(sizes) - sizes

    def distances(one: int, others: slice) -> tuple[np.ndarray, np.ndarray]:
        """Intersection and union sizes of one set with a range of sets."""
        own = codes[starts[one]:starts[one] + sizes[one]]
        marked[own] = True
        low, high = starts[others][0], starts[others][-1] + sizes[others][-1]
        shared = np.add.reduceat(marked[codes[low:high]], starts[others] - low, dtype=np.int64)
        marked[own] = False
        return shared, sizes[others] + sizes[one] - shared

    shared, union = distances(0, slice(0, len(sets)))
    far = 1 - shared / union
    order = np.argsort(far, kind="stable")
    codes = np.concatenate([codes[starts[k]:starts[k] + sizes[k]] for k in order])
    far, sizes = far[order], sizes[order]
    starts = np.cumsum(sizes) - sizes
    group = np.arange(len(sets))
    links = []
    reach = 1 - percent / 100
    ends = np.searchsorted(far, far + reach + 1e-9, "right")
    core = int(np.searchsorted(far, reach / 2, "right"))
    for one in range(len(sets) - 1):
        first = max(one + 1, core) if 0 < one < core else one + 1
        if first >= ends[one] or (group[first:ends[one]] == group[one]).all():
            continue
        shared, union = distances(one, slice(first, int(ends[one])))
        for other in first + np.flatnonzero(100 * shared >= percent * union):
            if group[other] != group[one]:
                links.append((int(order[one]), int(order[other])))
                group[group == group[other]] = group[one]
    return links


def set_names(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, set_id and twin (two hashes of the set) of each document."""

    def name(text: str | None) -> tuple[int, int, int]:
        own = shingle_set(text, words)
        set_id, twin = np.frombuffer(hashlib.blake2b(own.tobytes(), digest_size=16).digest(), np.int64)
        return len(own), int(set_id) & ID_MASK, int(twin)

    @F.pandas_udf("n_shingles long, set_id long, twin long")
    def names(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([name(text) for text in texts], columns=["n_shingles", "set_id", "twin"])

    return docs.select("doc_id", names("text").alias("own")).select("doc_id", "own.*")


def regions(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Distinct (pivot, set_id): sets that share a key with the pivot, itself included; keys of one set only say nothing.

    Of equal sets in a batch only the first sends its keys, so a large group of copies sends few.
    """

    @F.pandas_udf("set_id long, keys array<long>")
    def keys(texts: pd.Series) -> pd.DataFrame:
        sent: set[int] = set()
        rows = []
        for text in texts:
            own = shingle_set(text, words)
            set_id = int(np.frombuffer(hashlib.blake2b(own.tobytes(), digest_size=16).digest(), np.int64)[0]) & ID_MASK
            # 48 bits of a key find the same sets, and compress better.
            rows.append((set_id, [] if set_id in sent else (meeting_keys(own, percent) >> np.uint64(16)).view(np.int64)))
            sent.add(set_id)
        return pd.DataFrame(rows, columns=["set_id", "keys"])

    cell = Window.partitionBy("key")
    return (docs.select(keys("text").alias("own")).select("own.set_id", F.explode("own.keys").alias("key"))
            .select("set_id", F.min("set_id").over(cell).alias("pivot"), F.max("set_id").over(cell).alias("last"))
            .where("pivot <> last").select("pivot", "set_id").distinct())


def units(members: DataFrame) -> DataFrame:
    """What is joined together: members (pivot, doc_id) by region, or by pairs (low, high) of blocks in a large one."""
    blocks = members.groupBy("pivot").agg(F.ceil(F.count("*") / REGION).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    return (members.join(blocks, "pivot").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("pivot", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "doc_id"))


def join_units(rows: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the documents of each unit; rows has pivot, low, high, doc_id and packed shingles."""

    def join(unit: pd.DataFrame) -> pd.DataFrame:
        unit = unit.sort_values("doc_id")
        ids = unit["doc_id"].to_numpy()
        found = near_links([unpacked(one) for one in unit["shingles"]], percent)
        return pd.DataFrame([(ids[a], ids[b]) for a, b in found], columns=["a", "b"], dtype="int64")

    return rows.groupBy("pivot", "low", "high").applyInPandas(join, "a long, b long")


def sifted(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """docs without most of the rows whose doc_id is not in wanted, so that few texts move to meet it.

    A bitmap of hashed ids tells them apart. It has a bounded size; where wanted is too large for it, docs stay as they are.
    """
    ids = wanted.count()
    bits = min(SIEVE_BITS, 1 << (16 * ids + 64).bit_length())
    if 2 * ids > bits:
        return docs
    place = F.pmod(F.xxhash64("doc_id"), F.lit(bits))
    found = (wanted.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("marks")).toPandas())
    marks = np.zeros(bits >> 6, np.uint64)
    marks[found["word"].to_numpy(np.int64)] = found["marks"].to_numpy(np.int64).view(np.uint64)

    @F.pandas_udf("boolean")
    def marked(places: pd.Series) -> pd.Series:
        at = places.to_numpy(np.uint64)
        return pd.Series((marks[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool))

    return docs.where(marked(place))


def packed(shingles: np.ndarray) -> bytes:
    """The upper 40 bits of each hash: enough to tell the shingles of two documents apart, and less to move."""
    return shingles.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def unpacked(packed_shingles: bytes) -> np.ndarray:
    """Shingle hashes from packed bytes, still sorted."""
    whole = np.zeros((len(packed_shingles) // 5, 8), np.uint8)
    whole[:, :5] = np.frombuffer(packed_shingles, np.uint8).reshape(-1, 5)
    return whole.view(">u8").ravel().astype(np.uint64)


def group_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest doc_id reachable by links between documents.

    Documents link when 100 * |intersection| >= percent * |union| of their sets of distinct shingles. Documents without
    words (null, empty, white space) have no shingles and link with nothing. Needs doc_id (unique) and text.
    """
    rows = tables.stored(set_names(docs, words), "set-names")
    equal = rows.where("n_shingles > 0").groupBy("set_id", "twin").agg(F.min("doc_id").alias("first"))
    equal = tables.stored(equal, "equal-sets")
    near = tables.stored(regions(docs, words, percent), "regions")
    members = tables.stored(units(near.join(equal, "set_id").select("pivot", F.col("first").alias("doc_id")).distinct()), "units")

    @F.pandas_udf("binary")
    def shingles(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: packed(shingle_set(text, words)))

    # Partitioned by doc_id once: the texts do not move again when their sets meet the units.
    wanted = tables.stored(members.select("doc_id").distinct(), "compared")
    sets = (sifted(docs.select("doc_id", "text"), wanted).join(wanted.hint("merge"), "doc_id", "left_semi")
            .select("doc_id", shingles("text").alias("shingles")))
    links = join_units(members.join(sets.hint("merge"), "doc_id"), percent)
    found = smallest_reachable(links)
    named = equal.join(found, equal["first"] == found["id"], "left").select(
        "set_id", "twin", F.coalesce("component", "first").alias("component_id"))
    return (rows.join(named, ["set_id", "twin"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all documents: three-word shingles, similarity of 0.9 or more."""
    return group_near_duplicates(tables.documents(spark, data_dir), words=3, percent=90)
