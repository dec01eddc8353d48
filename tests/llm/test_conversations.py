"""Conversation repair against an exhaustive search. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from moodwave.llm import conversations

WELL_FORMED = re.compile(r"(s?(ua)+)?\Z")
BEGINNING = re.compile(r"s?(ua)*u?\Z")
SCHEMA = "conv_id long, turn long, role string, text string, cost double"


def cheapest(turns):
    """Least (cost, audit) and its role initials, by trying edits in order of their cost."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(turns) and WELL_FORMED.match(roles):
            return cost, audit, roles
        if not BEGINNING.match(roles):
            continue
        for role in "ua":
            heapq.heappush(heap, (cost + 2, audit + "I", at, roles + role))
        if at < len(turns):
            _, role, _, fault = turns[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, roles))
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                heapq.heappush(heap, (cost + more, audit + "K", at + 1, roles + role[:1]))
                for new in "ua":
                    heapq.heappush(heap, (cost + 2 + more, audit + "R", at + 1, roles + new))


@pytest.mark.parametrize("block", [1, 2, 100])
def test_edits_are_the_cheapest(block):
    rnd = random.Random(block)
    for _ in range(400):
        turns = [(k, rnd.choice(["system", "user", "assistant", " ", "tool"]), str(k), rnd.choice([None, None, "blank", "duplicate", "truncated"]))
                 for k in range(rnd.randint(0, 6))]
        one, edits = conversations.Repair(), []
        for k in range(0, len(turns), block):
            edits += one.feed(turns[k:k + block])
        edits += one.finish()
        assert (sum(edit[4] for edit in edits), "".join(edit[3] for edit in edits), "".join((edit[5] or "")[:1] for edit in edits)) == cheapest(turns)


def test_long_conversations_wait_for_few_turns():
    rnd, one, most = random.Random(3), conversations.Repair(), 0
    for _ in range(30):
        list(one.feed([(0, rnd.choice(["user", "assistant"]), "x", rnd.choice([None, "truncated"])) for _ in range(100)]))
        most = max(most, len(one.waiting))
    assert most < 100


def test_faults_edits_and_summary(spark):
    rows = [(1, 0, "system", "Rules."), (1, 1, "user", "Hi?"), (1, 4, "assistant", "Yes \n"), (1, 4, "assistant", "Yes \n"),
            (2, None, None, None), (2, 1, "user", " \t"), (3, 5, "tool", "Done!"), (None, 1, "user", "Alone.")]
    turns = spark.createDataFrame([(*row, 0.5) for row in rows], SCHEMA)
    edits = conversations.repair(turns)
    faults = [(row["turn"], row["fault"], row["edit"]) for row in edits.collect() if row["conv_id"] == 1]
    assert faults == [(0, None, "K"), (1, None, "K"), (4, "truncated", "K"), (4, "duplicate", "D")]
    found = {row["conv_id"]: row for row in conversations.summarize(edits).collect()}
    one = found[1]
    assert (one["gaps"], one["duplicate"], one["truncated"], one["illegal"], one["cost"], one["audit"]) == (2, 1, 1, 1, 4, "KKKD")
    assert one["repaired_sha256"] == hashlib.sha256(b"system:Rules.\nuser:Hi?\nassistant:Yes \n").hexdigest()
    assert (found[2]["blank"], found[2]["gaps"], found[2]["audit"]) == (2, 0, "DD")
    assert (found[3]["cost"], found[3]["audit"]) == (3, "D")
    assert (found[None]["cost"], found[None]["audit"]) == (2, "KI")


def test_one_conversation_of_many_rows_and_an_empty_table(spark):
    turns = spark.range(30_000).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text")
    row = conversations.summarize(conversations.repair(turns)).first()
    assert (row["cost"], row["audit"]) == (0, "K" * 30_000)
    assert conversations.summarize(conversations.repair(turns.limit(0))).count() == 0
