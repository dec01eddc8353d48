"""Ranked search against a brute-force ranking. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from moodwave.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})


def brute_force(docs, items, most):
    counted = [(doc_id, Counter(TERM.findall((text or "").translate(LOWER)))) for doc_id, text in docs]
    n_docs, total = sum(1 for _, own in counted if own), sum(sum(own.values()) for _, own in counted)
    holding = Counter(term for _, own in counted for term in own)
    for item_id, text in items:
        scores = []
        for doc_id, own in counted:
            score = 0
            for term in TERM.findall((text or "").translate(LOWER)):
                if own[term]:
                    m = 100 - 75 + 75 * sum(own.values()) * n_docs // total
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
                    score += weight * (1_000_000_000 * own[term] // (1000 * own[term] + 8 * m))
            if score > 0:
                scores.append((-score, math.inf if doc_id is None else doc_id, doc_id))
        for rank, (score, _, doc_id) in enumerate(sorted(scores, key=lambda one: one[:2])[:most], 1):
            yield item_id, rank, doc_id, -score


@pytest.mark.parametrize("cells", [30, 1 << 22])
def test_ranking_equals_brute_force(spark, monkeypatch, cells):
    monkeypatch.setattr(search, "CELLS", cells)
    rnd = random.Random(5)
    words = ["Ab", "ab1", "é", "日本", "x_y", "x y", "Ünder", "under", "a", "b", "c", "İ", "end."]
    texts = [" ".join(rnd.choices(words, k=rnd.randint(1, 40))) for _ in range(120)]
    docs = [*enumerate(texts), (500, None), (501, ""), (502, "-- !"), (503, texts[0]), (504, texts[0]), (None, texts[0]), (505, "a " * 20_000)]
    items = [(k, " ".join(rnd.choices(words, k=5))) for k in range(12)] + [(20, None), (21, "..."), (22, "absent"), (23, "a a b")]
    got = search.search(spark.createDataFrame([(*row, 1.5) for row in docs], "doc_id long, text string, score double"),
                        spark.createDataFrame([*items, items[0]], "item_id long, text string"), 7)
    assert sorted(map(tuple, got.select("item_id", "rank", "doc_id", "score").collect())) == sorted(brute_force(docs, items, 7))


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search(docs.limit(0), items).count() == 0
    assert search.search(docs, items.limit(0)).count() == 0
