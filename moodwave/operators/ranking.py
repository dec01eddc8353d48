"""Rankings within windows and languages, and the text reports built on them.

Ranks use row_number over a (window_end, lang) partition. Filtering on
`rank <= literal` lets Spark apply a per-partition limit before the shuffle
(WindowGroupLimit), so a top-k never moves more than k rows per group and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodwave.config import DEFAULT, JobConfig
from moodwave.functions import text as X
from moodwave.operators.posts import label_of


def rank_by_count(counts: DataFrame) -> DataFrame:
    """sliding_counts rows ranked per (window_end, lang): n desc, score desc, hashtag asc."""
    w = Window.partitionBy("window_end", "lang").orderBy(F.desc("n"), F.desc("score"), F.asc("hashtag"))
    return counts.withColumn("rank", F.row_number().over(w))


def _k_of(lang, cfg: JobConfig) -> F.Column:
    expr = None
    for code, k in cfg.top_k.items():
        expr = F.when(lang == code, F.lit(k)) if expr is None else expr.when(lang == code, F.lit(k))
    return expr


def top_k(counts: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The first k groups of each window by count, k per language."""
    ranked = rank_by_count(counts).where(F.col("rank") <= max(cfg.top_k.values()))
    return ranked.where(F.col("rank") <= _k_of(F.col("lang"), cfg))


def window_top_k_report(counts: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """(window_end, lang, line_no, line): a header line, then one line per top group."""
    w = Window.partitionBy("window_end", "lang").orderBy(F.desc("n"), F.desc("score"), F.asc("hashtag"))
    total = F.count("*").over(Window.partitionBy("window_end", "lang"))
    ranked = counts.select("*", F.row_number().over(w).alias("rank"), total.alias("total"))
    top = ranked.where(F.col("rank") <= _k_of(F.col("lang"), cfg))
    minutes = cfg.window_seconds // 60 if cfg.window_seconds % 60 == 0 else cfg.window_seconds / 60
    title = None
    for code, name in cfg.report_titles.items():
        title = F.when(F.col("lang") == code, F.lit(name)) if title is None else title.when(F.col("lang") == code, F.lit(name))
    header = F.struct(F.lit(0).alias("line_no"),
                      F.format_string(f"%s in last {minutes} min. (%d total):", title, F.col("total")).alias("line"))
    body = F.struct(F.col("rank").cast("int").alias("line_no"),
                    F.format_string("Score: %d ( %d tweets) - Hashtag: %s", "score", "n", "hashtag").alias("line"))
    lines = F.when(F.col("rank") == 1, F.array(header, body)).otherwise(F.array(body))
    return top.select("window_end", "lang", F.inline(lines))


def doubled_projection(counts: DataFrame) -> DataFrame:
    return counts.select(
        "window_end", "lang", "hashtag",
        (F.col("score") * 2).cast("int").alias("score_doubled"),
        X.report_time("window_end").alias("report_time"),
        (F.col("n") * 2).cast("bigint").alias("n_doubled"),
    )


def summary_report_lines(summary: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """(label, window_end, line) with line '####<label>; <time>; <groups>;<sum>'."""
    label = label_of("lang", cfg)
    line = F.format_string("####%s; %s; %d;%d", label, X.report_time("window_end"), F.col("n_groups"), F.col("score_sum"))
    return summary.select(label.alias("label"), "window_end", line.alias("line"))


def window_result_lines(counts: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """(label, window_end, line) with line '(<n>,(<score>,<hashtag>))'."""
    line = F.format_string("(%d,(%d,%s))", F.col("n"), F.col("score"), F.col("hashtag"))
    return counts.select(label_of("lang", cfg).alias("label"), "window_end", line.alias("line"))


def top_by_count(df: DataFrame, partition: list[str], order: list, k: int) -> DataFrame:
    """Rows ranked 1..k within each partition by the given order."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
