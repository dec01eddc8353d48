"""Sliding and tumbling windows over scored posts, and the window summary.

Windows are [end - length, end) with end on the slide grid since the epoch,
so a row lies in length / slide windows. Each aggregation here is a hash
aggregate with a map-side partial step, so what crosses the network is one row
per group and task, never one per post; a hot language or hashtag is combined
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwave.config import DEFAULT, JobConfig


def sliding_counts(scored: DataFrame, cfg: JobConfig = DEFAULT, time_col: str = "created_at",
                   keys: tuple[str, ...] = (), group: tuple[str, ...] = ("score", "hashtag")) -> DataFrame:
    """(window, *keys, lang, *group, n): rows per group and sliding window.

    The `window` struct is kept so a streaming caller can aggregate it again in
    append mode; `with_window_end` turns it into the window_end column.

    On a batch input the rows are first counted per slide-long pane (a
    tumbling window: no expansion), and only the pane groups are expanded into
    the windows that contain them. A burst of posts sharing a pane, language
    and group is thus one row before the expansion instead of one per post per
    window. Streams use Spark's sliding window directly, which the state store
    and watermark understand.
    """
    by = [*keys, "lang", *group]
    if scored.isStreaming or cfg.window_seconds % cfg.slide_seconds:
        w = F.window(time_col, cfg.window, cfg.slide)
        return scored.groupBy(w.alias("window"), *by).agg(F.count("*").alias("n"))
    panes = scored.groupBy(pane_end(time_col, cfg).alias("_pane_end"), *by).agg(F.count("*").alias("_c"))
    counts = expand_panes(panes, cfg, by, ["_c"]).groupBy("window", *by).agg(F.sum("_c").alias("n"))
    return counts


def pane_end(time_col: str, cfg: JobConfig = DEFAULT) -> F.Column:
    """End of the slide-long tumbling pane holding the time."""
    return F.window(time_col, cfg.slide).getField("end")


def expand_panes(panes: DataFrame, cfg: JobConfig, by: list[str], carry: list[str]) -> DataFrame:
    """Each row of a `_pane_end` column, repeated once per sliding window containing
    the pane, as a `window` struct (start, end)."""
    offsets = F.explode(F.sequence(F.lit(0), F.lit((cfg.windows_per_row - 1) * cfg.slide_seconds),
                                   F.lit(cfg.slide_seconds)))
    end = F.timestamp_add("SECOND", F.col("_offset"), F.col("_pane_end"))
    window = F.struct(F.timestamp_add("SECOND", F.lit(-cfg.window_seconds), end).alias("start"), end.alias("end"))
    return panes.select("*", offsets.alias("_offset")).select(window.alias("window"), *by, *carry)


def summarize(counts: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per window and language: distinct groups, their score sum (each group
    once), posts, and the post-weighted score sum."""
    return counts.groupBy("window", *keys, "lang").agg(
        F.count("*").alias("n_groups"),
        F.sum("score").cast("bigint").alias("score_sum"),
        F.sum("n").cast("bigint").alias("n_posts"),
        F.sum(F.col("n") * F.col("score")).cast("bigint").alias("weighted_score_sum"),
    )


def with_window_end(df: DataFrame, name: str = "window_end") -> DataFrame:
    rest = [c for c in df.columns if c != "window"]
    return df.select(F.col("window.end").alias(name), *rest)


SUMMARY_COLUMNS = ["window_end", "lang", "n_groups", "score_sum", "n_posts", "weighted_score_sum"]
COUNT_COLUMNS = ["window_end", "lang", "score", "hashtag", "n"]


def sentiment_summary(scored: DataFrame, cfg: JobConfig = DEFAULT, time_col: str = "created_at") -> DataFrame:
    return with_window_end(summarize(sliding_counts(scored, cfg, time_col))).select(*SUMMARY_COLUMNS)


def sliding_count_rows(scored: DataFrame, cfg: JobConfig = DEFAULT, time_col: str = "created_at") -> DataFrame:
    return with_window_end(sliding_counts(scored, cfg, time_col)).select(*COUNT_COLUMNS)


def tumbling_batches(scored: DataFrame, cfg: JobConfig = DEFAULT, time_col: str = "received_at") -> DataFrame:
    """Per slide-long bucket of arrival time and language: posts and score sum."""
    w = F.window(time_col, cfg.slide)
    return (
        scored.groupBy(w.alias("window"), "lang")
        .agg(F.count("*").alias("n_posts"), F.sum("score").cast("bigint").alias("score_sum"))
        .select(F.col("window.end").alias("batch_end"), "lang", "n_posts", "score_sum")
    )


# Window ends per chunk when the slide grid is generated: a chunk is one row
# until it is spread over the cluster and expanded.
GRID_CHUNK = 720


def skip_empty_windows(summary: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per language, the window ends on the slide grid between its first and
    last summary row that have no summary row: the windows the job is silent for.

    The grid is built in two steps so that no task holds a whole language's
    span: the span is cut into chunks of GRID_CHUNK window ends (one row each),
    the chunks are hash-spread over the cluster, and each chunk is expanded
    where it lands. The work is proportional to the time span, not to the data.
    """
    step = cfg.slide_seconds
    span = summary.groupBy("lang").agg(
        F.unix_seconds(F.min("window_end")).alias("lo"), F.unix_seconds(F.max("window_end")).alias("hi"))
    chunks = span.select(
        "lang", "hi", F.explode(F.sequence("lo", "hi", F.lit(step * GRID_CHUNK))).alias("chunk_lo"))
    ends = chunks.repartition("lang", "chunk_lo").select(
        "lang", F.explode(F.sequence(
            "chunk_lo", F.least("hi", F.col("chunk_lo") + step * (GRID_CHUNK - 1)), F.lit(step))).alias("end_s"))
    grid = ends.select("lang", F.timestamp_seconds("end_s").alias("window_end"))
    return grid.join(summary.select("lang", "window_end"), ["lang", "window_end"], "left_anti")
