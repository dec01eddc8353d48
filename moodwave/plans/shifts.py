"""Jobs that find and explain sudden swings of sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwave.config import DEFAULT, JobConfig
from moodwave.operators import posts as P
from moodwave.operators import shifts as S
from moodwave.plans.common import lexicon_sets
from moodwave.plans.summary import scored_posts
from moodwave.sources import tables


def sentiment_shifts(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per language and minute: how far the mean score departs from the half hour before, in standard errors."""
    return S.sentiment_shifts(scored_posts(spark, data_dir, cfg))


def sentiment_shift_words(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per language and minute: the words that moved the mean score away from the half hour before, and by how much."""
    sets = lexicon_sets(spark, data_dir)
    scored = P.scored_posts(tables.posts(spark, data_dir), sets, cfg, extra_cols=("text",))
    words = scored.select("created_at", "lang", F.explode(sets.meaningful_words("lang", "text")).alias("word"))
    hits = P.materialize(words, polarity=sets.polarity("lang", "word")).where("polarity <> 0")
    return S.shift_words(scored.select("created_at", "lang"), hits)
