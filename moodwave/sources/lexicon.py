"""Word lists: the raw line-per-entry files and the lexicon table built from them.

A word-list file is named `<kind>-words-<label>.dat` with kind `stop`, `pos`
or `neg`. The label is the language code, except that Portuguese files carry
the label `br`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_NAME_PATTERN = r"^(stop|pos|neg)-words-(.+)\.dat$"

# File label -> language code, where they differ.
LABEL_TO_LANG = {"br": "pt"}


def lang_of_label(label) -> F.Column:
    expr = F.col(label) if isinstance(label, str) else label
    for file_label, lang in LABEL_TO_LANG.items():
        expr = F.when(expr == file_label, F.lit(lang)).otherwise(expr)
    return expr


def lexicon_scan(word_lists: DataFrame) -> DataFrame:
    """(lang, kind, word), one row per distinct word of each list.

    The entry is kept as written except for one trailing carriage return: no
    trimming and no case folding, blank entries included.
    """
    name = F.col("file_name")
    kind = F.regexp_extract(name, FILE_NAME_PATTERN, 1)
    label = F.regexp_extract(name, FILE_NAME_PATTERN, 2)
    return (
        word_lists
        .where(name.rlike(FILE_NAME_PATTERN))
        .select(
            lang_of_label(label).alias("lang"),
            kind.alias("kind"),
            F.regexp_replace("entry", r"\r\z", "").alias("word"),
        )
        .distinct()
    )


def read_word_files(spark: SparkSession, path: str) -> DataFrame:
    """Read word-list files (a folder or glob, local or object storage) as (file_name, entry).

    The result feeds lexicon_scan like the stored word_lists table does. Lines end with a line feed; lexicon_scan drops the
    carriage return of Windows line ends.
    """
    return (
        spark.read.option("lineSep", "\n").text(path)
        .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("entry"))
    )
