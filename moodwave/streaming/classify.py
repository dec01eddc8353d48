"""Apply a saved polarity classifier to a post stream.

The model's token preparation is a SQL stage of the pipeline, so the loaded
model transforms a streaming DataFrame as it does a table; predictions go to a
Parquet file sink, whose commit log makes restarts exactly once.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodwave.config import DEFAULT, JobConfig
from moodwave.operators import classifier as C
from moodwave.functions import text as X
from moodwave.operators import posts as P

DEFAULT_TRIGGER = {"processingTime": "5 seconds"}


def start_predictions(posts: DataFrame, model_path: str, out_dir: str, checkpoint: str,
                      cfg: JobConfig = DEFAULT, trigger: dict | None = None) -> StreamingQuery:
    """Predict (post_id, lang, predicted, confidence) for every routed post of the stream."""
    predictions = C.predict(PipelineModel.load(model_path), P.routed_posts(posts, cfg))
    return (predictions.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)).start(out_dir))


def polarity_counts_stream(posts: DataFrame, model_path: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Keyword posts of a stream by predicted polarity, per closed window and language.

    The watermark comes first and every test of a post is read from a generated column, so all rows advance it.
    """
    text = F.col("text")
    tracked = P.is_routed("lang", cfg) & text.isNotNull() & X.mentions_keyword(text, cfg.keywords)
    rows = posts.withWatermark("created_at", cfg.watermark).select("created_at", "lang", "text")
    rows = PipelineModel.load(model_path).transform(P.materialize(rows, tracked=tracked)).where("tracked")

    def labelled(polarity: int) -> F.Column:
        return F.count(F.when(F.col("_prediction") - 1 == polarity, 1))

    return rows.groupBy(F.window("created_at", cfg.window, cfg.slide).alias("window"), "lang").agg(
        F.count("*").alias("n_posts"), labelled(-1).alias("n_negative"), labelled(0).alias("n_neutral"), labelled(1).alias("n_positive")
    ).select(F.col("window.end").alias("window_end"), "lang", "n_posts", "n_negative", "n_neutral", "n_positive")
