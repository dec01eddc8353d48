"""Language identification by cross-parsing entropy.

For each language a suffix automaton holds labelled text. A new text is cut greedily into the
longest pieces that occur in that text; the language whose automaton needs the fewest pieces per
letter wins. Texts are compared after lower-casing, with every run of other characters as one space.

The automata are built from a bounded sample of labelled text (Options.letters per language); every
whole text is parsed. Texts run side by side through the automaton, one letter per step, and long
ones in stretches of Options.stretch letters, so a batch's memory does not follow its longest text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodwave.llm import tables

OTHER = re.compile(r"[\W\d_]+")
UNKNOWN = "und"
# Texts that run through the automata side by side.
PARSED_AT_ONCE = 1_000


@dataclass(frozen=True)
class Options:
    """Bounds of the learned text and of the parser's batches."""

    letters: int = 40_000
    documents: int = 200
    stretch: int = 1_024


def clean(text: str | None) -> str:
    """Lower-case words joined by single spaces; empty without a letter."""
    cleaned = OTHER.sub(" ", (text or "").lower()).strip()
    return cleaned if any(map(str.isalpha, cleaned)) else ""


def automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the suffix automaton of text: every path from state 0 spells a substring."""
    steps: list[dict[str, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for letter in text:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and letter not in steps[at]:
            steps[at][letter] = new
            at = link[at]
        if at >= 0:
            after = steps[at][letter]
            if length[after] == length[at] + 1:
                link[new] = after
            else:
                copy = len(steps)
                steps.append(dict(steps[after]))
                length.append(length[at] + 1)
                link.append(link[after])
                while at >= 0 and steps[at].get(letter) == after:
                    steps[at][letter] = copy
                    at = link[at]
                link[after] = link[new] = copy
        last = new
    return steps


@dataclass(frozen=True)
class Parser:
    """One language's automaton as a table: the next state by state and letter, negative where a piece ends.

    -1 - s means that the letter starts a new piece and leads to state s.
    """

    table: np.ndarray

    @staticmethod
    def of(text: str, alphabet: dict[str, int]) -> Parser:
        """Letters of no language's sample have code 0; each starts a piece that goes on with what follows."""
        steps = automaton(text)
        width = len(alphabet) + 1
        first = np.zeros(width, np.int32)
        for letter, state in steps[0].items():
            first[alphabet[letter]] = state
        table = np.repeat(-1 - first[None, :], len(steps), 0)
        for state, after in enumerate(steps):
            for letter, target in after.items():
                table[state, alphabet[letter]] = target
        return Parser(table)

    def pieces(self, letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pieces needed by each stretch of letters; lengths must not grow from one stretch to the next."""
        flat, width = self.table.ravel(), self.table.shape[1]
        state = np.zeros(len(starts), np.int64)
        count = (lengths > 0).astype(np.int64)
        running = len(starts)
        for step in range(int(lengths[0]) if len(lengths) else 0):
            while running and lengths[running - 1] <= step:
                running -= 1
            after = flat[state[:running] * width + letters[starts[:running] + step]]
            ends = after < 0
            if step:
                count[:running] += ends
            state[:running] = np.where(ends, -1 - after, after)
        return count


@dataclass(frozen=True)
class LanguageModel:
    """Parsers of all languages over one alphabet."""

    names: list[str]
    alphabet: dict[str, int]
    parsers: list[Parser]
    stretch: int

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """Language and score per text: the winner's lead over the runner-up, from 0 to 1."""
        cleaned = [clean(text) for text in texts]
        sizes = np.array([len(text) for text in cleaned], np.int64)
        codes = np.zeros(0x110000, np.uint16)
        for letter, code in self.alphabet.items():
            codes[ord(letter)] = code
        letters = codes[np.frombuffer("".join(cleaned).encode("utf-32-le"), np.uint32)]
        parts = -(-sizes // self.stretch)
        owner = np.repeat(np.arange(len(sizes)), parts)
        within = (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)) * self.stretch
        starts = (np.cumsum(sizes) - sizes)[owner] + within
        lengths = np.minimum(sizes[owner] - within, self.stretch)
        order = np.argsort(-lengths, kind="stable")
        needed = np.zeros((len(sizes), max(1, len(self.names))))
        for k, parser in enumerate(self.parsers):
            pieces = parser.pieces(letters, starts[order], lengths[order])
            needed[:, k] = np.bincount(owner[order], pieces, len(sizes))
        names = np.array([*self.names, UNKNOWN], object)
        told = (sizes > 0) & bool(self.names)
        best = np.where(told, needed.argmin(1), len(self.names))
        two = np.sort(needed, 1)[:, :2]
        lead = 1 - two[:, 0] / np.maximum(two[:, -1], 1) if len(self.names) > 1 else np.ones(len(sizes))
        return pd.DataFrame({"lang": names[best], "score": np.where(told, lead, 0.0)})


def train(docs: DataFrame, options: Options = Options()) -> LanguageModel:
    """Learn from text and non-null lang of docs (doc_id, text, lang).

    Takes up to options.documents different texts of each language, chosen by a hash, and of each a stretch from a hashed
    place in the whole text. The stretches share options.letters equally. Without such rows every text is UNKNOWN.
    """
    digest, known = F.xxhash64("text"), docs.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    order = Window.partitionBy("lang").orderBy("digest")
    chosen = (known.groupBy("lang", digest.alias("digest")).agg(F.min("doc_id").alias("doc_id"))
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= options.documents))
    chosen = chosen.withColumn("size", F.ceil(options.letters / F.count("*").over(Window.partitionBy("lang"))).cast("int"))
    start = 1 + F.pmod("digest", F.greatest(F.lit(1), F.length("text") - F.col("size") + 1)).cast("int")
    rows = (known.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("lang", "place", F.substring("text", start, F.col("size")).alias("text")).toPandas())
    learned: dict[str, str] = {}
    for lang, own in rows.sort_values(["place", "text"]).groupby("lang"):
        if joined := " ".join(filter(None, map(clean, own["text"]))):
            learned[str(lang)] = joined
    alphabet = {letter: code for code, letter in enumerate(sorted(set("".join(learned.values()))), 1)}
    parsers = [Parser.of(text, alphabet) for _, text in sorted(learned.items())]
    return LanguageModel(sorted(learned), alphabet, parsers, options.stretch)


def score(text: Column, model: LanguageModel) -> Column:
    """Struct of lang and score for a text column; null texts and texts without letters get UNKNOWN and 0."""

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        parts = [model.predict(texts[k:k + PARSED_AT_ONCE]) for k in range(0, len(texts), PARSED_AT_ONCE)]
        return pd.concat(parts, ignore_index=True) if parts else model.predict(texts)

    return predict(text)


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, learning only from documents outside the held-out quarter of ids."""
    docs = tables.documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), score(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))
