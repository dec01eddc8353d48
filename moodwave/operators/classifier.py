"""A polarity classifier trained on hand-labelled posts (Spark ML).

Features are the post's lower-cased a-z words plus a language token, hashed
into a sparse vector; the model is a multinomial logistic regression. Token
preparation is a SQL stage of the pipeline, so the saved model applies as is
to batch tables and to streams.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwave.functions.text import WORD_PIECE

NUM_FEATURES = 1 << 14

# Null-safe, because Spark may evaluate a filter on the model's output before
# the caller's own null filters.
_TOKENS_SQL = (
    "SELECT *, concat(regexp_extract_all(lower(coalesce(text, '')), '" + WORD_PIECE + "', 0), "
    "array(concat('__lang_', coalesce(lang, '')))) AS _tokens FROM __THIS__"
)


def pipeline() -> Pipeline:
    return Pipeline(stages=[
        SQLTransformer(statement=_TOKENS_SQL),
        HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=NUM_FEATURES),
        LogisticRegression(featuresCol="_features", labelCol="_label", predictionCol="_prediction",
                           probabilityCol="_probability", rawPredictionCol="_raw",
                           family="multinomial", maxIter=20, regParam=0.001),
    ])


def train(labelled: DataFrame) -> PipelineModel:
    """Fit on (lang, text, consensus) rows; consensus in {-1, 0, 1}."""
    data = labelled.select("lang", "text", (F.col("consensus") + 1).cast("double").alias("_label"))
    return pipeline().fit(data)


def in_folds(posts: DataFrame, folds: int) -> DataFrame:
    """Adds fold, from 0 to folds - 1 by a hash of post_id, such that no fold holds all posts (unless there is just one)."""
    for seed in range(100):
        dealt = posts.withColumn("fold", F.pmod(F.xxhash64("post_id", F.lit(seed)), F.lit(folds)).cast("int"))
        if dealt.select("fold").distinct().count() != 1:
            break
    return dealt


def predict_held_out(labelled: DataFrame) -> DataFrame:
    """(post_id, lang, fold, consensus, predicted) of labelled posts with folds: each is predicted by a model fitted on the other folds."""
    parts = []
    for (fold,) in labelled.select("fold").distinct().orderBy("fold").collect():
        own = labelled.where(F.col("fold") == fold)
        predicted = predict(train(labelled.where(F.col("fold") != fold)), own).select("post_id", "predicted")
        parts.append(own.join(predicted, "post_id").select("post_id", "lang", "fold", "consensus", "predicted"))
    return reduce(DataFrame.unionByName, parts)


def predict(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """(post_id, lang, predicted, confidence) for every input row."""
    out = model.transform(posts.select("post_id", "lang", "text"))
    return out.select(
        "post_id", "lang",
        (F.col("_prediction") - 1).cast("int").alias("predicted"),
        F.array_max(vector_to_array("_probability")).cast("double").alias("confidence"),
    )
