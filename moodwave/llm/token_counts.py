"""Token counts of whole texts, huge ones by overlap resynchronisation.

A text longer than Options.window is encoded in overlapping windows with offsets. Two neighbours are spliced
where white space begins inside their overlap and neither encoding has a token across it: no token
ever crosses such a place, so both sides are final. Without one the window grows, at last to the
whole text. Memory follows the window, not the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moodwave.llm import tables
from moodwave.llm.vocabulary import encoder, tokenizer_file


@dataclass(frozen=True)
class Options:
    """Characters of a window and of its overlap with the next, and the tokens a document may have."""

    window: int = 65_536
    overlap: int = 1_024
    limit: int = 2_048


def resynchronised(tokenizer: Tokenizer, text: str, options: Options) -> Iterator[list[int]]:
    """Ids of text, window by window; joined, they equal the ids of the whole text."""
    start, window = 0, options.window
    while start < len(text):
        stop = start + window
        here = tokenizer.encode(text[start:stop], add_special_tokens=False)
        if stop >= len(text):
            yield here.ids
            return
        back = max(start + 1, stop - options.overlap * (window // options.window))
        ahead = tokenizer.encode(text[back:stop + options.overlap], add_special_tokens=False)
        splice = common_boundary(text, back, stop, [(a + start, b + start) for a, b in here.offsets],
                                 [(a + back, b + back) for a, b in ahead.offsets])
        if splice is None:
            window *= 2
            continue
        yield [token for token, (_, end) in zip(here.ids, here.offsets) if end + start <= splice]
        start, window = splice, options.window


def common_boundary(text: str, low: int, high: int, left: list[tuple[int, int]], right: list[tuple[int, int]]) -> int | None:
    """Last place in text[low:high] where white space follows other text and no token of left or right crosses."""
    crossed = {place for spans in (left, right) for a, b in spans if b > low and a < high
               for place in range(max(a + 1, low), min(b, high))}
    for place in range(high - 1, low, -1):
        if text[place] in " \n" and not text[place - 1].isspace() and place not in crossed:
            return place
    return None


def count_tokens(text: Column, path: str, options: Options = Options()) -> Column:
    """Number of tokens of a text column by the tokenizer file at path; 0 for null and empty texts."""

    def count(whole: str | None) -> int:
        own = encoder(path)
        if whole and len(whole) > options.window:
            return sum(map(len, resynchronised(own.tokenizer, whole, options)))
        return len(own.encode(whole)) // 4

    @F.pandas_udf("long")
    def counts(texts: pd.Series) -> pd.Series:
        return texts.map(count).astype("int64")

    return counts(text)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the limit."""
    options = Options()
    return (tables.documents(spark, data_dir)
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    count_tokens(F.col("text"), tokenizer_file("word_bpe_49k.json"), options).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > options.limit))
