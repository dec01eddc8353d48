"""Quality rules: repetition and length rules, then bands of word perplexity per language.

The language model is an interpolated Kneser-Ney model of word pairs, one per language. Its counts are distributed
sorted arrays of hashes, so it grows with the corpus; only a few totals per language reach the driver.
A pair counts once per document, and every pair is taken to occur in one document fewer than it does: a document
is judged by what the others say, and gibberish cannot vouch for itself. Marks that prose does without cost a
fixed amount: else a corpus full of junk marks would teach the model to expect them.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwave.llm import tables, word_pairs

MARK_COST = 20.0
SYMBOLS = b"#*$%&|<>"
NO_LANGUAGE = "und"
# Scripts written without spaces, whose characters count as words: Thai to Lao, Burmese, Khmer, kana, Chinese.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"


def characters(kinds: str, but: str) -> str:
    """Characters up to U+FFFF of these Unicode categories, outside the set `but`, for use inside a regular expression's brackets."""
    return re.escape("".join(c for c in map(chr, range(0x10000)) if unicodedata.category(c)[0] in kinds and not re.match(f"[{but}]", c)))


LETTERS = "_\U00010000-\U0001efff" + characters("LMN", UNSPACED)
WORD = re.compile(f"[{UNSPACED}]|[{LETTERS}]+")
MARK = re.compile(rf"[^\s{UNSPACED}{LETTERS}{characters('P', '#*%&@')}]")


@dataclass(frozen=True)
class Options:
    """Base rules, and how far a band reaches beyond the median, in distances of the outer tenth on that side."""

    least_words: int = 20
    most_repeated_percent: int = 30
    band: float = 3.0


def perplexities(docs: DataFrame) -> DataFrame:
    """Summed cost of each document's words and their number (doc_id, cost, words); none for documents without words."""
    rows = docs.where("doc_id is not null and length(text) > 0").select("doc_id", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    return word_pairs.costs(rows, WORD).groupBy("doc_id").agg(F.sum("cost").alias("cost"), F.sum("words").alias("words"))


def repetition(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a whole text; zeros for null."""
    whole = (text or "").encode()
    words = whole.split()
    joined = b"".join(words)
    letters = len(joined) - int((np.frombuffer(joined, np.uint8) & 0xC0 == 0x80).sum())
    lines = [line for line in whole.split(b"\n") if line.strip(b" \t\n\r\x0b\x0c")]
    symbols = len(joined) - len(joined.translate(None, SYMBOLS))
    return len(words), letters, symbols, len(lines) - len(set(lines)), repeated_words(words)


def repeated_words(words: list[bytes], window: int = 8) -> int:
    """Words inside windows of `window` words that occur at least twice."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.uint64, len(words))
    ids = (ids + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    places = len(words) - window + 1
    keys = np.zeros(places, np.uint64)
    for k in range(window):
        keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + ids[k:k + places]
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    twice = np.union1d(order[1:][same], order[:-1][same])
    np.add.at(edges, twice, 1)
    np.add.at(edges, twice + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def judge(docs: DataFrame, options: Options = Options()) -> DataFrame:
    """Per document of docs (doc_id, text, lang) the counts of the base rules, log_perplexity, base_failed and kept.

    log_perplexity is the mean cost of a word or junk mark. A document is kept if it passes the base rules and its log
    perplexity lies within its language's band. Documents with a null lang form a language of their own. Needs unique doc_id.
    """

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, marks long")
    def rules(texts: pd.Series) -> pd.DataFrame:
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "marks"]
        return pd.DataFrame([(*repetition(text), len(MARK.findall(text or ""))) for text in texts], columns=names)

    ruled = docs.select("doc_id", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), rules("text").alias("rule")).select("doc_id", "lang", "rule.*")
    units = F.coalesce("words", F.lit(0)) + F.col("marks")
    cost = F.coalesce("cost", F.lit(0.0)) + MARK_COST * F.col("marks")
    rows = tables.stored(ruled.join(perplexities(docs), "doc_id", "left")
                         .withColumn("log_perplexity", F.when(units > 0, cost / units)).drop("cost", "words", "marks"), "perplexity")
    failed = ((F.col("n_words") < options.least_words)
              | (100 * F.col("n_repeat_words") > options.most_repeated_percent * F.col("n_words")))
    rows = rows.withColumn("base_failed", failed)
    tails = F.percentile_approx("log_perplexity", F.array(*map(F.lit, (0.1, 0.5, 0.9))), 1000)
    bands = {row["lang"]: row["q"] for row in
             rows.where(~failed).groupBy("lang").agg(tails.alias("q")).collect() if row["q"]}
    within = F.lit(False)
    for name, (low, middle, high) in bands.items():
        below, above = (options.band * max(reach, 0.01) for reach in (middle - low, high - middle))
        within = within | ((F.col("lang") == name) & F.col("log_perplexity").between(middle - below, middle + above))
    return rows.withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(False))).drop("lang")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents."""
    return judge(tables.documents(spark, data_dir))
