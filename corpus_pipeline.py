"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as Parquet and read again as the
next stage's docs. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwave.llm import language, near_duplicates, packing, tables, toxicity
from moodwave.llm.vocabulary import tokenizer_file

# A text this long whose language clearly differs from the declared one is mislabelled.
SURE_LENGTH = 200
SURE_SCORE = 0.25


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps documents whose toxicity, learned from all hand labels, is below one half."""
    model = toxicity.train(docs, tables.labels(spark, data_dir))
    return docs.where(toxicity.score(F.col("text"), model) < 0.5)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without a recognisable language and long ones clearly in another language than declared."""
    found = language.score(F.col("text"), language.train(docs))
    kept = (found["lang"] != language.UNKNOWN) & ~(
        F.col("lang").isNotNull() & (found["lang"] != F.col("lang")) & (found["score"] >= SURE_SCORE)
        & (F.length("text") >= SURE_LENGTH))
    return docs.where(kept)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates: five-word shingles, similarity 0.8."""
    groups = near_duplicates.group_near_duplicates(docs, words=5, percent=80)
    return docs.join(groups.where("component_id = doc_id").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents into sequences of 4,096 tokens."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = tables.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, data_dir), f"stage-{name.replace(' ', '-')}")
    return docs
