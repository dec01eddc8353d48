"""Spreads documents over shards by a consistent-hash ring with bounded loads.

Every shard owns many arcs of the ring. A document belongs to the shard whose arc its hashed id falls
into; where that shard is full, it goes on clockwise to the next one with room. The bounds add up to the number
of documents, so every shard ends up full and no two differ by more than one row. One more or
one fewer shard changes the owner of few arcs, so most documents stay where they are.

The ring is cut into a fixed number of cells. How many rows overflow from which cell is planned from the counts per
cell; tasks then place each row by its rank in its cell.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodwave.llm import tables
from moodwave.llm.placement import Range, place

SHARDS = 24
CELL_BITS = 16
ARCS_PER_SHARD = 256


def preferences(shards: int) -> tuple[list[int], list[list[int]]]:
    """Ends of the ring's arcs in cells, and for each arc all shards in the order met clockwise."""
    arcs = sorted((int(hashlib.sha256(f"{shard}/{arc}".encode()).hexdigest()[:8], 16) >> (32 - CELL_BITS), shard)
                  for shard in range(shards) for arc in range(ARCS_PER_SHARD))
    owners = [shard for _, shard in arcs]
    order: list[list[int]] = []
    following = list(dict.fromkeys(owners))
    for owner in reversed(owners):
        following = [owner, *(shard for shard in following if shard != owner)]
        order.append(following)
    return [end for end, _ in arcs], order[::-1]


def plan(counts: dict[int, int], shards: int) -> list[Range]:
    """Shard and slots for counts[cell] rows of each cell; loads differ by one at most."""
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    load = [0] * shards
    ends, order = preferences(shards)
    ranges: list[Range] = []
    for cell, rows in sorted(counts.items()):
        start = 0
        for shard in order[bisect_left(ends, cell) % len(ends)]:
            if taken := min(rows - start, room[shard] - load[shard]):
                ranges.append(Range(cell, start, 0, 1 << 40, (shard << 40) + load[shard], 1))
                load[shard] += taken
                start += taken
            if start == rows:
                break
    return ranges


def shard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Adds shard and slot (gapless from 0 within the shard) to docs (doc_id and any other columns but these).

    Rows with equal ids share a cell and take different slots; an empty table gives no rows.
    """
    cell = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - CELL_BITS)
    counts = {row["cell"]: row["n"] for row in docs.groupBy(cell.alias("cell")).agg(F.count("*").alias("n")).collect()}
    others = [name for name in docs.columns if name not in ("shard", "slot")]
    if not counts:
        return docs.select(*others, F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    rank = F.row_number().over(Window.partitionBy(cell).orderBy("doc_id", *[x for x in others if x in ("size", "text_crc32")])) - 1
    at = place(cell, F.col("__rank"), plan(counts, shards))
    return (docs.select(*others, rank.alias("__rank")).withColumn("__at", at["place"])
            .select(*others, F.shiftright("__at", 40).cast("int").alias("shard"),
                    F.col("__at").bitwiseAND((1 << 40) - 1).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document; row counts per shard differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = tables.documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard(rows).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                              F.lit(None).cast("int").alias("grown_shard"))
