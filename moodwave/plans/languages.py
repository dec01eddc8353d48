"""Jobs that tell the language of posts from their text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwave.operators import languages as L
from moodwave.operators import versions as V
from moodwave.session import new_run_dir, stored
from moodwave.sources import tables


def predicted_languages(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """The latest version of every post with text: post_id, lang, predicted, confidence, and whether its text was held out of training.

    Every version is told apart before versions are compared, so texts never move. The accuracy per language on known
    posts that were held out is written to folder/accuracy.
    """
    posts = tables.posts(spark, data_dir).select("post_id", "received_at", "lang", "text")
    told = L.train(posts).predict(posts.withColumns({"has_text": F.col("text").isNotNull(), "held_out": L.held_out()}))
    rows = stored(V.latest_versions(told).where("has_text").select("post_id", "lang", "predicted", "confidence", "held_out"), f"{folder}/languages")
    accuracy(rows).write.parquet(f"{folder}/accuracy")
    return rows


def accuracy(rows: DataFrame) -> DataFrame:
    """Per known language: posts that were held out of training, and the share whose language was told right."""
    right = F.count(F.when(F.col("predicted") == F.col("lang"), 1))
    return rows.where(L.is_known() & F.col("held_out")).groupBy("lang").agg(F.count("*").alias("n_posts"), (right / F.count("*")).alias("accuracy"))


def language_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every post as told from its text, so that untagged or oddly tagged posts can be routed too."""
    return predicted_languages(spark, data_dir, new_run_dir(spark, "languages")).drop("held_out")


def language_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the language told from the text is right, per language, on posts kept out of training."""
    return accuracy(predicted_languages(spark, data_dir, new_run_dir(spark, "languages")))
