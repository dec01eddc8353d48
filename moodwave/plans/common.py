"""Shared inputs of the end-to-end jobs: tables and the lexicon, loaded once."""

from __future__ import annotations

from collections import OrderedDict

from pyspark.sql import DataFrame, SparkSession

from moodwave.functions.lexicon import LexiconSets
from moodwave.session import table_path
from moodwave.sources import tables
from moodwave.sources.lexicon import lexicon_scan

# Loaded lexicons of this process, keyed by session, word-list path and the
# files' sizes and modification times, so a changed word list is reloaded.
_LOADED: OrderedDict = OrderedDict()
_KEEP = 8


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word lists as a (lang, kind, word) table."""
    return lexicon_scan(tables.word_lists(spark, data_dir))


def lexicon_sets(spark: SparkSession, data_dir: str) -> LexiconSets:
    """The word lists as in-plan hash sets, loaded once per
    session and version of the word-list files."""
    path = table_path(data_dir, "word_lists")
    key = (spark.sparkContext.applicationId, path, _fingerprint(spark, path))
    if key not in _LOADED:
        _LOADED[key] = LexiconSets.load(lexicon(spark, data_dir))
        while len(_LOADED) > _KEEP:
            _LOADED.popitem(last=False)
    return _LOADED[key]


def _fingerprint(spark: SparkSession, path: str) -> tuple:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    status = fs.getFileStatus(hpath)
    entries = fs.listStatus(hpath) if status.isDirectory() else [status]
    return tuple(sorted((e.getPath().getName(), e.getLen(), e.getModificationTime()) for e in entries))


# Reference SQL (DuckDB) of the lexicon over the word_lists view.
LEXICON_SCAN_SQL = r"""
SELECT DISTINCT
  CASE WHEN regexp_extract(file_name, '^(stop|pos|neg)-words-(.+)\.dat$', 2) = 'br' THEN 'pt'
       ELSE regexp_extract(file_name, '^(stop|pos|neg)-words-(.+)\.dat$', 2) END AS lang,
  regexp_extract(file_name, '^(stop|pos|neg)-words-(.+)\.dat$', 1) AS kind,
  regexp_replace(entry, '\r$', '') AS word
FROM word_lists
WHERE regexp_matches(file_name, '^(stop|pos|neg)-words-(.+)\.dat$')
"""
