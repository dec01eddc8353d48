"""Repairs the structure of conversations by weighted interval parsing.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn. The
repair grammar has a symbol (p, q) for each pair of places in that form: it spans the turns that lead from p to q.
In Chomsky normal form,

* (p, q) -> turn, where keeping, re-roling or deleting that turn leads from p to q, and
* (p, r) -> (p, q) (q, r).

Turns may also be inserted anywhere; closing each turn's cells over insertions keeps them out of the grammar. A span's
cell holds the least (cost, audit) per symbol, and cells are combined bottom-up by span length. As every
split of a span allows the same symbols, one split each is enough, and spans double in length.

An audit names the edits in order: K keep, R re-role, D delete, I insert. Of equally cheap ones the least in ASCII order
counts. None of them is the beginning of another, so the least parts make the least whole.

Conversations are read as a stream of blocks. Edits leave the task once every audit that can still win
begins with them, so memory does not follow the length of a conversation.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
BLOCK = 1_024
# Edits handed to Spark at once.
TOGETHER = 4_096
START, SYSTEM, USER, ASSISTANT = "start", "s", "u", "a"
# The role that leads from one place to the next, besides a system turn at the start.
NEXT = {START: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
# From any place, two insertions and the deletion of one system turn do what could have been done from any other.
LEAD = 2 * INSERT + DELETE

Cell = dict[tuple[str, str], tuple[int, str]]

EDITS = "conv_id long, turn long, role_before string, fault string, edit string, cost long, role string, text string"


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    cell: Cell = {}
    for (p, q), (cost, audit) in left.items():
        for (start, r), (more, rest) in right.items():
            if start == q:
                found = cost + more, audit + rest
                if (p, r) not in cell or found < cell[p, r]:
                    cell[p, r] = found
    return cell


def insertions() -> Cell:
    """What inserted turns alone can span."""
    cell: Cell = {(place, place): (0, "") for place in NEXT}
    for place, after in NEXT.items():
        for audit in ("I", "II"):
            cell.setdefault((place, after), (INSERT * len(audit), audit))
            after = NEXT[after]
    return cell


@lru_cache(maxsize=None)
def turn_cell(initial: str, fault: str | None) -> Cell:
    """The cell of one turn and any insertions after it."""
    cell: Cell = {(place, place): (DELETE, "D") for place in NEXT}
    if fault not in ("blank", "duplicate"):
        more = TRUNCATED if fault == "truncated" else 0
        for place, after in NEXT.items():
            cell[place, after] = (KEEP + more, "K") if initial == after else (REROLE + more, "R")
        if initial == SYSTEM:
            cell[START, SYSTEM] = KEEP + more, "K"
    return joined(cell, insertions())


def parse(cells: list[Cell]) -> Cell:
    """The cell of all given neighbouring spans, combined bottom-up by length."""
    while len(cells) > 1:
        pairs = [joined(*cells[k:k + 2]) for k in range(0, len(cells) - 1, 2)]
        cells = pairs + cells[len(cells) - len(cells) % 2:]
    return cells[0]


class Repair:
    """Repairs one conversation, fed in blocks of turns (turn, role, text, fault)."""

    def __init__(self) -> None:
        self.before: Cell = {pair: found for pair, found in insertions().items() if pair[0] == START}
        self.waiting: deque[tuple] = deque()
        self.place = START

    def feed(self, turns: list[tuple]) -> Iterator[tuple]:
        """Edits that are certain by now (turn, role_before, fault, edit, cost, role, text)."""
        self.waiting.extend(turns)
        self.before = joined(self.before, parse([turn_cell((role or "")[:1], fault) for _, role, _, fault in turns]))
        least = min(cost for cost, _ in self.before.values())
        self.before = {pair: found for pair, found in self.before.items() if found[0] <= least + LEAD}
        certain = commonprefix([audit for _, audit in self.before.values()])
        self.before = {pair: (cost, audit[len(certain):]) for pair, (cost, audit) in self.before.items()}
        return self.edits(certain)

    def finish(self) -> Iterator[tuple]:
        """The remaining edits."""
        return self.edits(min(found for (_, place), found in self.before.items() if place in (START, ASSISTANT))[1])

    def edits(self, audit: str) -> Iterator[tuple]:
        for edit in audit:
            if edit == "I":
                self.place = NEXT[self.place]
                yield None, None, None, edit, INSERT, ROLES[self.place], ""
                continue
            turn, role, text, fault = self.waiting.popleft()
            if edit == "D":
                yield turn, role, fault, edit, DELETE, None, None
                continue
            more = TRUNCATED if fault == "truncated" else 0
            self.place = role[:1] if edit == "K" else NEXT[self.place]
            yield (turn, role, fault, edit, (KEEP if edit == "K" else REROLE) + more,
                   role if edit == "K" else ROLES[self.place], text)


def with_faults(turns: DataFrame) -> DataFrame:
    """Turns with their first fault: blank, duplicate, truncated or null, each conversation in order in one partition.

    Texts move once. Both sorts spill to disk where a conversation is large.
    """
    end = F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    fault = (F.when(end == "", "blank").when(F.col("__again") > 1, "duplicate")
             .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text").repartition("conv_id")
            .withColumn("__again", again).withColumn("fault", fault)
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "__again").drop("__again"))


def rows_of(batches: Iterable[pd.DataFrame]) -> Iterator[tuple]:
    """Rows of all batches as tuples, with None for missing values."""
    for batch in batches:
        yield from batch.astype(object).where(batch.notna(), None).itertuples(index=False, name=None)


def in_frames(rows: Iterable[tuple], schema: str) -> Iterator[pd.DataFrame]:
    """Rows as frames of a bounded size; whole numbers stay whole next to missing ones."""
    fields = [field.split() for field in schema.split(", ")]

    def frame(some: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame({name: pd.array(column, "Int64") if kind == "long" else pd.Series(column, dtype=object)
                             for (name, kind), column in zip(fields, zip(*some))})

    some = []
    for row in rows:
        some.append(row)
        if len(some) == TOGETHER:
            yield frame(some)
            some = []
    if some:
        yield frame(some)


def repair(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation of turns (conv_id, turn, role, text) well-formed, one row per edit.

    Turns are taken in ascending order, null ones first; turns with equal numbers by role and text. Blank turns
    (null included) and repeats of an earlier role and text are deleted. role and text hold the repaired turn,
    null where it was deleted. The edits of a conversation stand together in order in one partition. A null
    role fits no place, rows with a null conv_id are one conversation, and an empty table gives no rows.
    """

    def edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found() -> Iterator[tuple]:
            for conv_id, own in groupby(rows_of(batches), key=lambda row: row[0]):
                one = Repair()
                while block := [row[1:] for _, row in zip(range(BLOCK), own)]:
                    for edit in one.feed(block):
                        yield conv_id, *edit
                for edit in one.finish():
                    yield conv_id, *edit

        return in_frames(found(), EDITS)

    return with_faults(turns).mapInPandas(edits, EDITS)


SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")


def summarize(edits: DataFrame) -> DataFrame:
    """Per conversation of repair's rows: what was wrong, the cost, the audit and a digest of the repaired turns.

    gaps counts the turn numbers missing between the first and the last, illegal the neighbours whose roles can't follow
    each other, and repaired_sha256 covers the lines `role:text`. It reads the rows where they are, in their order.
    """

    def conversation(conv_id: int | None, own: Iterable[tuple]) -> tuple:
        faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        digest, audit, cost, illegal = hashlib.sha256(), [], 0, 0
        first = last = role_last = None
        numbers = lines = 0
        for _, turn, role_before, fault, edit, price, role, text in own:
            audit.append(edit)
            cost += price
            if fault:
                faults[fault] += 1
            if edit != "I":
                initial = (role_before or "")[:1]
                illegal += role_last is not None and role_last + initial not in ("su", "ua", "au")
                role_last = initial
            if turn is not None and turn != last:
                first, last, numbers = turn if first is None else first, turn, numbers + 1
            if edit != "D":
                digest.update(("\n" if lines else "").encode() + f"{role}:{text}".encode())
                lines += 1
        gaps = last - first + 1 - numbers if numbers else 0
        return conv_id, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()

    def summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return in_frames((conversation(conv_id, own) for conv_id, own in groupby(rows_of(batches), key=lambda row: row[0])), SUMMARY)

    return edits.mapInPandas(summaries, SUMMARY)
