"""How many posts a live run leaves out of windows because they come after the watermark, measured on a real run.

The posts are fed to a stream in the order of their arrival, one micro-batch per span of arrival time. What it counted
is then subtracted from the counts over all posts, for the windows that the run has closed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwave.config import DEFAULT, JobConfig
from moodwave.functions.lexicon import LexiconSets
from moodwave.operators import posts as P
from moodwave.operators import windows as W
from moodwave.session import stored
from moodwave.streaming import summary as SS

# Micro-batches of a measured run.
BATCHES = 6


def placed_counts(posts: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """(window_end, lang, place, n): posts per sliding window and place, the number of windows that hold the post and end earlier."""
    slots = posts.select("lang", F.unix_micros("created_at").alias("time"), F.window("created_at", cfg.window, cfg.slide).alias("window"))
    place = F.floor((F.unix_micros("window.end") - F.col("time") - 1) / (cfg.slide_seconds * 1_000_000)).cast("int")
    return W.with_window_end(slots.groupBy("window", "lang", place.alias("place")).agg(F.count("*").alias("n")))


def replay(posts: DataFrame, folder: str, cfg: JobConfig = DEFAULT, batches: int = BATCHES) -> DataFrame:
    """placed_counts of the windows that a live run closes, with posts (created_at, received_at, lang) fed in equal spans of arrival time."""
    spark = posts.sparkSession
    first, last = posts.agg(F.min("received_at"), F.max("received_at")).first()
    if first is None:
        return placed_counts(posts, cfg)
    span = (last - first) / batches + dt.timedelta(microseconds=1)
    for k in range(batches):
        arrived = posts.where((F.col("received_at") >= F.lit(first + k * span)) & (F.col("received_at") < F.lit(first + (k + 1) * span)))
        arrived.write.mode("append").parquet(f"{folder}/arrived")
        stream = spark.readStream.schema(posts.schema).parquet(f"{folder}/arrived").withWatermark("created_at", cfg.watermark)
        SS.start(placed_counts(stream, cfg), f"{folder}/out", f"{folder}/checkpoint", cfg, {"availableNow": True}).awaitTermination()
    return SS.read_rows(spark, f"{folder}/out", ["window_end", "lang", "place", "n"])


def late_row_report(posts: DataFrame, sets: LexiconSets, folder: str, cfg: JobConfig = DEFAULT, batches: int = BATCHES) -> DataFrame:
    """Per language: scored posts, those left out of at least one window, those left out of all, and the places in windows lost.

    Only windows closed by the end of the run are compared. A post is late for its earliest window first and for its
    last one last, so these two tell how many posts miss some and all windows. Posts are scored once, before the run;
    those that don't count have no language there, but move the watermark like all others. Tables are written below folder.
    """
    counts = F.when(F.col("score") != 0, F.col("lang")).alias("lang")
    posts = stored(P.score_versions(posts, sets, cfg).select("created_at", "received_at", counts), f"{folder}/posts")
    counted = replay(posts, folder, cfg, batches).withColumn("n", -F.col("n"))
    closed = posts.agg((F.max("created_at") - F.expr(f"interval {cfg.watermark_seconds} seconds")).alias("closed"))
    due = placed_counts(posts.where("lang is not null"), cfg).join(F.broadcast(closed), F.col("window_end") <= F.col("closed")).drop("closed")
    every = due.withColumn("due", F.col("n")).unionByName(counted.where("lang is not null").withColumn("due", F.lit(0).cast("long")))
    last = cfg.windows_per_row - 1
    total = {"n_scored": F.when(F.col("place") == 0, F.col("due")), "n_late": F.when(F.col("place") == 0, F.col("n")),
             "n_dropped_entirely": F.when(F.col("place") == last, F.col("n")), "n_window_slots_dropped": F.col("n")}
    return every.groupBy("lang").agg(*(F.coalesce(F.sum(value), F.lit(0)).alias(name) for name, value in total.items()))
