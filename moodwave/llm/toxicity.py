"""Toxicity scores from a factorization machine over hashed terms.

A document's terms are its distinct words and the leading letters of its longer
words, hashed into a fixed number of slots. The model adds a linear weight per
slot and, through the slots' factor vectors, a weight for every pair of slots, so
an insult next to a mention of a group can count more than the two apart.

The fit uses a bounded sample of labelled rows (Options.sample_rows, chosen by a hash of the id);
scoring runs over every whole text in Spark's tasks.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwave.llm import tables

WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class Options:
    """Settings of the model and its fit."""

    slots: int = 1 << 18
    factors: int = 4
    prefixes: tuple[int, ...] = (5, 6, 7, 8)
    sample_rows: int = 16_000
    least_deviation: float = 4.0
    pair_slots: int = 2048
    least_pair_deviation: float = 7.0
    epochs: int = 12
    rate: float = 0.3
    decay: float = 1e-4
    seed: int = 7


def word_slots(word: str, options: Options) -> list[int]:
    """Slots of one lower-cased word: itself, and its beginnings where it is longer than they are."""
    keys = [word, *(f"{word[:k]}-" for k in options.prefixes if len(word) > k)]
    return [zlib.crc32(key.encode()) % options.slots for key in keys]


def text_slots(text: str | None, options: Options) -> np.ndarray:
    """Distinct slots of a whole text; none for null or wordless texts."""
    found: set[int] = set()
    for word in set(WORD.findall((text or "").lower())):
        found.update(word_slots(word, options))
    return np.fromiter(found, np.int32, len(found))


@dataclass(frozen=True)
class FactorizationMachine:
    """Bias, and per telling slot a weight and a factor vector; every other slot weighs nothing."""

    options: Options
    bias: float
    terms: dict[int, np.ndarray]

    def probability(self, slots: list[int]) -> float:
        """Probability that a document with these distinct slots is toxic."""
        if not slots:
            return squash(self.bias)
        rows = np.stack([self.terms[slot] for slot in slots])
        return squash(self.bias + margin(rows[:, 0], rows[:, 1:]))

    def scorer(self) -> Callable[[str | None], float]:
        """A function of a whole text that remembers the telling slots of up to a million words."""
        known: dict[str, tuple[int, ...]] = {}

        def score(text: str | None) -> float:
            found: set[int] = set()
            for word in set(WORD.findall((text or "").lower())):
                slots = known.get(word)
                if slots is None:
                    if len(known) >= 1_000_000:
                        known.clear()
                    slots = known[word] = tuple(x for x in word_slots(word, self.options) if x in self.terms)
                if slots:
                    found.update(slots)
            return self.probability(sorted(found))

        return score


def margin(weights: np.ndarray, factors: np.ndarray) -> float:
    """Linear part plus all pairwise products, by the square-of-sums identity."""
    total = factors.sum(0)
    return float(weights.sum() + 0.5 * (total @ total - (factors * factors).sum()))


def squash(value: float) -> float:
    """Logistic function, safe for large values."""
    return float(1 / (1 + np.exp(-np.clip(value, -30, 30))))


def telling_pairs(rows: list[np.ndarray], missed: np.ndarray, spread: float, candidates: np.ndarray, options: Options) -> np.ndarray:
    """Those of the candidate slots that tell together with another one, though not alone.

    missed is what a model of single slots leaves of each row's label, spread the variance of a label. Over the rows that
    hold both slots of a telling pair it adds up to more than options.least_pair_deviation standard deviations.
    """
    place = np.full(options.slots, -1)
    place[candidates] = np.arange(len(candidates))
    both, left = (np.zeros((len(candidates), len(candidates)), np.float32) for _ in range(2))
    for start in range(0, len(rows), 1024):
        some = rows[start:start + 1024]
        held = np.zeros((len(some), len(candidates)), np.float32)
        for k, slots in enumerate(some):
            own = place[slots]
            held[k, own[own >= 0]] = 1
        both += held.T @ held
        left += held.T @ (held * missed[start:start + 1024, None].astype(np.float32))
    apart = np.abs(left) > options.least_pair_deviation * (np.sqrt(both * spread) + 0.5)
    np.fill_diagonal(apart, False)
    return candidates[apart.any(1)]


def fit(rows: list[np.ndarray], toxic: np.ndarray, options: Options) -> FactorizationMachine:
    """A model of the slots that tell; the thousands of neutral words would otherwise drown them.

    A slot tells alone if its share among toxic rows differs from its share among all by more than
    options.least_deviation standard deviations. Of the options.pair_slots commonest others, those are added that
    explain in pairs what the first ones leave open.
    """
    counts = [np.bincount(np.concatenate([np.empty(0, np.int32), *part]), minlength=options.slots)
              for part in (rows, [slots for slots, label in zip(rows, toxic) if label])]
    expected = counts[0] / max(1, len(rows))
    spread = np.sqrt(toxic.sum() * expected * (1 - expected)) + 0.5
    telling = np.abs(counts[1] - toxic.sum() * expected) > options.least_deviation * spread
    model = descend(rows, toxic, telling, options)
    if not len(rows):
        return model
    guessed = np.array([model.probability([slot for slot in slots.tolist() if telling[slot]]) for slots in rows])
    others = np.where(telling, 0, counts[0])
    common = np.argsort(-others, kind="stable")[:options.pair_slots]
    paired = telling_pairs(rows, toxic - guessed, float(toxic.var()), common[others[common] > 0], options)
    if not len(paired):
        return model
    telling[paired] = True
    return descend(rows, toxic, telling, options)


def descend(rows: list[np.ndarray], toxic: np.ndarray, telling: np.ndarray, options: Options) -> FactorizationMachine:
    """Least logistic loss over the telling slots, by stochastic gradient steps with a falling rate."""
    rng = np.random.default_rng(options.seed)
    rows = [slots[telling[slots]] for slots in rows]
    weights = np.zeros(options.slots)
    factors = rng.normal(0, 0.01, (options.slots, options.factors)) * telling[:, None]
    share = min(max(float(toxic.mean()) if len(toxic) else 0.0, 1e-3), 1 - 1e-3)
    bias = float(np.log(share / (1 - share)))
    for epoch in range(options.epochs):
        rate = options.rate / (1 + epoch)
        for k in rng.permutation(len(rows)):
            slots = rows[k]
            own = factors[slots]
            total = own.sum(0)
            error = squash(bias + margin(weights[slots], own)) - toxic[k]
            if abs(error) < 1e-3:
                continue
            step = rate * error / np.sqrt(len(slots) + 1)
            bias -= step
            weights[slots] -= step + rate * options.decay * weights[slots]
            factors[slots] -= step * (total - own) + rate * options.decay * own
    rows = np.column_stack([weights, factors])
    return FactorizationMachine(options, bias, {int(slot): rows[slot] for slot in np.flatnonzero(telling)})


def train(docs: DataFrame, labels: DataFrame, options: Options = Options()) -> FactorizationMachine:
    """Fit on at most options.sample_rows labelled documents, the same ones each time.

    docs needs doc_id and text, labels doc_id and toxic (0 or 1). Rows with a null label are left
    out; of repeated labels the larger counts. Without labelled rows every score is the prior's.
    """
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(options.sample_rows))

    @F.pandas_udf("binary")
    def slots(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: text_slots(text, options).tobytes())

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "toxic", slots("text").alias("slots")).toPandas().sort_values("doc_id", kind="stable"))
    return fit([np.frombuffer(x, np.int32) for x in rows["slots"]], rows["toxic"].to_numpy(float), options)


def score(text: Column, model: FactorizationMachine) -> Column:
    """Toxicity from 0 to 1 of a text column; null and empty texts get the prior."""

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        rate = model.scorer()
        for texts in batches:
            yield texts.map(rate).astype(float)

    return probability(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, learning only from labels outside the held-out fifth of ids."""
    docs = tables.documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs, tables.labels(spark, data_dir).where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
