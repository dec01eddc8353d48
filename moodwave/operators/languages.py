"""Tells the language of a post from its text, learned from posts whose language the feed names.

Features are the text's groups of three letters, word edges included, without links, handles and hashtags. A naive Bayes
model needs their counts per language only: one pass over the posts, which every task sums up before anything
moves. The model has one row per language code, whatever the number of posts. Groups are hashed and counted for many
texts at once, as arrays: a group costs a few nanoseconds and never becomes a string of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 14
KNOWN = r"\A[a-z]{2}\z"
# A text is kept out of training if its checksum is a multiple of this.
HELD_OUT = 10
# Texts whose groups are held in memory at once.
TOGETHER = 1000


def is_known(lang: str = "lang") -> Column:
    """Whether the feed names the language by a plain two-letter code."""
    return F.coalesce(F.col(lang).rlike(KNOWN), F.lit(False))


def held_out(text: str = "text") -> Column:
    """Whether a text stays out of training: all posts with the same text do or none."""
    return F.crc32(text) % HELD_OUT == 0


def letters(text: str = "text") -> Column:
    """The text's letters in lower case, each run of other characters being one space, with a space at either end."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"https?://\S+|[@#]\S+", " ")
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(plain, r"[^\p{L}\p{M}]+", " ")), F.lit(" "))


def hashed_groups(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every three neighbouring characters within a text: the text's place in the list, and the group's feature.

    The feature is the 32-bit MurmurHash3 (seed 42) of the group's 3 to 12 UTF-8 bytes, as Spark's HashingTF takes it.
    """
    raw = np.frombuffer("".join(texts).encode() + bytes(12), np.uint8)
    # Where characters start, the end of the last one included.
    starts = np.flatnonzero(raw[:-11] & 0xC0 != 0x80)
    row = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    inside = np.flatnonzero(row[2:] == row[:-2])
    at, size = starts[inside], starts[inside + 3] - starts[inside]
    words = np.lib.stride_tricks.sliding_window_view(raw, 4)
    value = np.full(len(at), 42, np.uint32)
    for k in range(0, int(size.max(initial=0)), 4):
        left = np.clip(size - k, 0, 4)
        word = words[at + k].view("<u4")[:, 0] & np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)[left]
        word = word * np.uint32(0xCC9E2D51)
        value ^= (word << 15 | word >> 17) * np.uint32(0x1B873593)
        value = np.where(left == 4, (value << 13 | value >> 19) * np.uint32(5) + np.uint32(0xE6546B64), value)
    value ^= size.astype(np.uint32)
    value = (value ^ value >> 16) * np.uint32(0x85EBCA6B)
    value = (value ^ value >> 13) * np.uint32(0xC2B2AE35)
    return row[inside], (value ^ value >> 16) % np.uint32(NUM_FEATURES)


@dataclass(frozen=True)
class LanguageModel:
    """The possible answers, how likely each is, and how likely each feature is in it (logarithms); no answers without a known post."""

    codes: list[str]
    priors: np.ndarray
    weights: np.ndarray

    def tell(self, texts: list[str]) -> pd.DataFrame:
        """The likeliest code of each text given by its letters, and its probability."""
        row, feature = hashed_groups(texts)
        likely = np.stack([prior + np.bincount(row, own[feature], len(texts)) for prior, own in zip(self.priors, self.weights)], axis=1)
        best = likely.argmax(axis=1)
        return pd.DataFrame({"predicted": np.array(self.codes, object)[best],
                             "confidence": 1 / np.exp(likely - likely.max(axis=1, keepdims=True)).sum(axis=1)})

    def predict(self, posts: DataFrame) -> DataFrame:
        """posts (text and other columns) with predicted and confidence instead of their text. Equal texts get equal answers."""
        if not self.codes:
            return posts.drop("text").withColumns({"predicted": F.lit(None).cast("string"), "confidence": F.lit(None).cast("double")})

        @F.pandas_udf("predicted string, confidence double")
        def told(texts: pd.Series) -> pd.DataFrame:
            parts = [self.tell(texts[k:k + TOGETHER].tolist()) for k in range(0, len(texts), TOGETHER)]
            return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"predicted": [], "confidence": []})

        others = [name for name in posts.columns if name != "text"]
        return posts.select(*others, told(letters()).alias("_told")).select(*others, "_told.predicted", "_told.confidence")


def counted(posts: DataFrame) -> pd.DataFrame:
    """How often each feature occurs in the posts (lang, text) of each language (lang, feature, n); feature -1 counts the posts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["letters"]:
                own = sums.setdefault(lang, np.zeros(NUM_FEATURES + 1, np.int64))
                own[-1] += len(texts)
                for k in range(0, len(texts), TOGETHER):
                    own[:-1] += np.bincount(hashed_groups(texts[k:k + TOGETHER].tolist())[1], minlength=NUM_FEATURES)
        for lang, own in sums.items():
            seen = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "feature": np.where(seen < NUM_FEATURES, seen, -1), "n": own[seen]})

    rows = posts.select("lang", letters().alias("letters")).mapInPandas(count, "lang string, feature int, n long")
    return rows.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()


def train(posts: DataFrame) -> LanguageModel:
    """Learn from posts (lang, text) with a known language and a text that isn't held out; from held-out ones too where there are no others."""
    known = posts.where(is_known() & F.col("text").isNotNull()).select("lang", "text")
    counts = counted(known.where(~held_out()))
    if counts.empty:
        counts = counted(known)
    codes, code = np.unique(counts["lang"].to_numpy(str), return_inverse=True)
    table = np.zeros((len(codes), NUM_FEATURES + 1))
    table[code, counts["feature"]] = counts["n"]
    # Every count is taken to be one higher, so that nothing is impossible.
    seen, n_posts = table[:, :-1] + 1, table[:, -1] + 1
    return LanguageModel(codes.tolist(), np.log(n_posts / n_posts.sum()), np.log(seen / seen.sum(axis=1, keepdims=True)))
