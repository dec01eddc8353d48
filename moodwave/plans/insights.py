"""Feed and lexicon insight jobs: score and hashtag statistics, trending tags,
sketches for very large feeds, and a quality audit of the word lists.

All aggregations are hash aggregates with a map-side partial step. Per-language
top-k lists filter on `rank <= k` so Spark limits each group before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwave.config import DEFAULT, JobConfig
from moodwave.functions import hashtags as H
from moodwave.functions import text as X
from moodwave.functions.lexicon import MATCHABLE
from moodwave.operators import growth as G
from moodwave.operators import lexicon_join as LJ
from moodwave.operators import posts as P
from moodwave.operators import ranking as R
from moodwave.operators import windows as W
from moodwave.plans.common import LEXICON_SCAN_SQL, lexicon, lexicon_sets
from moodwave.plans.posts import ROUTED_WORDS_CTE
from moodwave.plans.summary import KEYWORD_SQL, scored_posts
from moodwave.session import new_run_dir
from moodwave.sources import tables
from moodwave.sources.lexicon import FILE_NAME_PATTERN, lang_of_label

# Allowed relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.02
# Rank accuracy of the quantile sketch: rank error at most N / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
HEAVY_HITTER_SHARE = 0.01


def keyword_posts(posts: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Routed posts whose text mentions a tracked keyword."""
    return P.routed_posts(posts, cfg).where(X.mentions_keyword("text", cfg.keywords))


def _keyword_scores(spark: SparkSession, data_dir: str, cfg: JobConfig) -> DataFrame:
    kp = keyword_posts(tables.posts(spark, data_dir), cfg).select("post_id", "lang", "text")
    scored = P.materialize(kp, cs=lexicon_sets(spark, data_dir).count_and_score("lang", "text"))
    return scored.select("lang", F.col("cs.score").alias("score"))


def author_sentiment(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per posting account over keyword posts in routed languages (neutral ones
    included): posts, score sum, mean score, share of negative posts, and the
    account's follower count as of its latest post that reports one.

    One hash aggregate keyed on author_id with a map-side partial step: an
    account writing a large share of the feed is combined per task before the
    shuffle. Every buffer is fixed-width, so it never falls back to sorting.
    """
    kp = keyword_posts(tables.posts(spark, data_dir), cfg).select(
        "post_id", "received_at", "author_id", F.col("author.followers").alias("followers"), "lang", "text")
    scored = P.materialize(kp, cs=lexicon_sets(spark, data_dir).count_and_score("lang", "text"))
    score = F.col("cs.score")
    return scored.groupBy("author_id").agg(
        F.max_by("followers", F.when(F.col("followers").isNotNull(), F.col("received_at"))).alias("followers"),
        F.count("*").alias("n_posts"),
        F.sum(score).cast("bigint").alias("score_sum"),
        (F.sum(score) / F.count("*")).cast("double").alias("mean_score"),
        (F.count(F.when(score < 0, 1)) / F.count("*")).cast("double").alias("negative_share"),
    )


def score_distribution(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Posts per (lang, score) among keyword posts, neutral ones included."""
    return _keyword_scores(spark, data_dir, cfg).groupBy("lang", "score").agg(F.count("*").alias("n"))


def approx_score_quantiles(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Median, 90th and 99th percentile score per language from a mergeable quantile sketch."""
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    agg = _keyword_scores(spark, data_dir, cfg).groupBy("lang").agg(
        F.percentile_approx("score", qs, QUANTILE_ACCURACY).alias("values"))
    return agg.select("lang", F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("value")))).select(
        "lang", F.col("q").cast("double").alias("q"), F.col("value").cast("int").alias("value"))


def hashtag_sentiment(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per (lang, dominant hashtag) over the whole feed: posts, score sum and mean score."""
    return scored_posts(spark, data_dir, cfg).groupBy("lang", "hashtag").agg(
        F.count("*").alias("n_posts"),
        F.sum("score").cast("bigint").alias("score_sum"),
        (F.sum("score") / F.count("*")).cast("double").alias("mean_score"),
    )


def language_mix(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Rows and keyword rows per raw language code, and whether routing keeps it."""
    posts = tables.posts(spark, data_dir)
    is_kw = F.col("text").isNotNull() & X.mentions_keyword("text", cfg.keywords)
    return posts.groupBy("lang").agg(
        F.count("*").alias("n_rows"),
        F.count(F.when(is_kw, 1)).alias("n_keyword"),
    ).withColumn("routed", F.coalesce(P.is_routed("lang", cfg), F.lit(False)))


def _keyword_hashtags(spark: SparkSession, data_dir: str, cfg: JobConfig) -> DataFrame:
    kp = keyword_posts(tables.posts(spark, data_dir), cfg).where(X.has_hashtag("text"))
    return kp.select("post_id", "created_at", "lang", "text").select(
        "created_at", "lang", H.extract_hashtags("text").alias("tags"))


def lexicon_growth(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Candidates for new positive and negative words: each unlisted word's leaning, from 0 (negative) to 1 (positive),
    by the listed words it appears with, directly or through other words."""
    sets = lexicon_sets(spark, data_dir)
    return G.leanings(G.word_sets(tables.posts(spark, data_dir), sets, cfg), sets, new_run_dir(spark, "lexicon-growth"))


def trending_hashtags(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT, k: int = 10) -> DataFrame:
    """Per sliding window and language, the k hashtags used by the most keyword posts."""
    tags = _keyword_hashtags(spark, data_dir, cfg).select(
        "created_at", "lang", F.explode(F.array_distinct("tags")).alias("hashtag"))
    counts = W.with_window_end(W.sliding_counts(tags, cfg, group=("hashtag",))).withColumnRenamed("n", "n_posts")
    top = R.top_by_count(counts, ["window_end", "lang"], [F.desc("n_posts"), F.asc("hashtag")], k)
    return top.select("window_end", "lang", F.col("rank").cast("int").alias("rank"), "hashtag", "n_posts")


def approx_distinct_hashtags(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Distinct hashtags per sliding window and language, from a HyperLogLog++ sketch.

    Tags are first made distinct per 5-second pane, then each pane's tags are
    expanded into the windows containing it; the sketch state per group is
    fixed-size, whatever the number of posts or tags.
    """
    tags = _keyword_hashtags(spark, data_dir, cfg).select(
        W.pane_end("created_at", cfg).alias("_pane_end"), "lang", F.explode("tags").alias("hashtag"))
    windows = W.expand_panes(tags.distinct(), cfg, ["lang"], ["hashtag"])
    agg = windows.groupBy("window", "lang").agg(
        F.approx_count_distinct("hashtag", DISTINCT_RSD).alias("approx_distinct"))
    return W.with_window_end(agg).select("window_end", "lang", "approx_distinct")


def hashtag_heavy_hitters(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT,
                          share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Hashtags holding at least `share` of their language's hashtag occurrences.

    Counts are exact: the partial aggregate keeps one counter per distinct tag
    and task and spills past memory, so exact counts cost no more shuffle than
    a sketch merge would, and meet any error bound. The per-language totals
    are one row per routed language, so joining them back is a broadcast of a
    configured, bounded size.
    """
    occ = _keyword_hashtags(spark, data_dir, cfg).select("lang", F.explode("tags").alias("hashtag"))
    counts = occ.groupBy("lang", "hashtag").agg(F.count("*").alias("c"))
    totals = counts.groupBy("lang").agg(F.sum("c").alias("total"))
    return (
        counts.join(F.broadcast(totals), "lang")
        .where(F.col("c") >= F.lit(share) * F.col("total"))
        .select("lang", "hashtag", F.col("c").cast("bigint").alias("est_count"))
    )


def _keyword_meaningful_words(spark: SparkSession, data_dir: str, cfg: JobConfig) -> DataFrame:
    sets = lexicon_sets(spark, data_dir)
    kp = keyword_posts(tables.posts(spark, data_dir), cfg).select("post_id", "lang", "text")
    return kp.select("lang", F.explode(sets.meaningful_words("lang", "text")).alias("word")), sets


def lexicon_word_hits(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """How often each effective polarity word scores in keyword posts, zero hits included."""
    words, _ = _keyword_meaningful_words(spark, data_dir, cfg)
    hits = words.groupBy("lang", "word").agg(F.count("*").alias("hits"))
    effective = LJ.word_classes(lexicon(spark, data_dir)).where(~F.col("is_stop") & (F.col("polarity") != 0))
    return effective.join(hits, ["lang", "word"], "left").select(
        "lang", "word", F.col("polarity").cast("int").alias("polarity"),
        F.coalesce(F.col("hits"), F.lit(0)).cast("bigint").alias("hits"))


def unknown_word_frequency(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT, k: int = 50) -> DataFrame:
    """Per language, the k most frequent meaningful words that no polarity list covers."""
    words, sets = _keyword_meaningful_words(spark, data_dir, cfg)
    unknown = words.where(sets.polarity("lang", "word") == 0)
    counts = unknown.groupBy("lang", "word").agg(F.count("*").alias("n"))
    top = R.top_by_count(counts, ["lang"], [F.desc("n"), F.asc("word")], k)
    return top.select("lang", F.col("rank").cast("int").alias("rank"), "word", "n")


def lexicon_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language and list kind: lines, distinct entries, entries that can never
    match, entries shadowed by a stronger list, and effective entries."""
    wl = tables.word_lists(spark, data_dir).where(F.col("file_name").rlike(FILE_NAME_PATTERN))
    lines = wl.groupBy(
        lang_of_label(F.regexp_extract("file_name", FILE_NAME_PATTERN, 2)).alias("lang"),
        F.regexp_extract("file_name", FILE_NAME_PATTERN, 1).alias("kind"),
    ).agg(F.count("*").alias("n_lines"))
    lex = lexicon(spark, data_dir)
    flags = lex.groupBy("lang", "word").agg(
        F.max(F.col("kind") == "stop").alias("is_stop"), F.max(F.col("kind") == "pos").alias("is_pos"))
    kind = F.col("kind")
    matchable = F.col("word").rlike(MATCHABLE)
    shadowed = matchable & (((kind != "stop") & F.col("is_stop")) | ((kind == "neg") & F.col("is_pos")))
    per_list = lex.join(flags, ["lang", "word"]).groupBy("lang", "kind").agg(
        F.count("*").alias("n_distinct"),
        F.count(F.when(~matchable, 1)).alias("n_unmatchable"),
        F.count(F.when(shadowed, 1)).alias("n_shadowed"),
    )
    return per_list.join(lines, ["lang", "kind"], "left").select(
        "lang", "kind", F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        "n_distinct", "n_unmatchable", "n_shadowed",
        (F.col("n_distinct") - F.col("n_unmatchable") - F.col("n_shadowed")).alias("n_effective"))


# Reference SQL (DuckDB) for the insight jobs whose result is exact.

_KEYWORD_TAGS_CTE = f"""
kp AS (
  SELECT row_number() OVER () AS rid, created_at, lang,
         [x FOR x IN string_split(text, ' ') IF starts_with(x, '#')] AS tags
  FROM posts
  WHERE text IS NOT NULL AND lang IN ('en', 'it', 'pt') AND {KEYWORD_SQL}
)"""

TRENDING_HASHTAGS_SQL = f"""
WITH {_KEYWORD_TAGS_CTE},
d AS (SELECT DISTINCT rid, created_at, lang, unnest(tags) AS hashtag FROM kp),
w AS (
  SELECT make_timestamp(CAST((floor(epoch_us(created_at) / 5000000) + j) * 5000000 AS BIGINT)) AS window_end,
         lang, hashtag
  FROM d, range(1, 13) r(j)
),
c AS (SELECT window_end, lang, hashtag, count(*) AS n_posts FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_end, lang ORDER BY n_posts DESC, hashtag ASC) AS rank FROM c)
SELECT window_end, lang, CAST(rank AS INTEGER) AS rank, hashtag, n_posts FROM r WHERE rank <= 10
"""

UNKNOWN_WORD_FREQUENCY_SQL = "WITH " + ROUTED_WORDS_CTE + f""",
kw AS (SELECT * FROM routed WHERE {KEYWORD_SQL}),
w AS (SELECT lang, pos, neg, unnest(words) AS word FROM kw),
c AS (SELECT lang, word, count(*) AS n FROM w
      WHERE NOT list_contains(pos, word) AND NOT list_contains(neg, word) GROUP BY lang, word),
r AS (SELECT *, row_number() OVER (PARTITION BY lang ORDER BY n DESC, word ASC) AS rank FROM c)
SELECT lang, CAST(rank AS INTEGER) AS rank, word, n FROM r WHERE rank <= 50
"""

LEXICON_WORD_HITS_SQL = "WITH " + ROUTED_WORDS_CTE + f""",
kw AS (SELECT * FROM routed WHERE {KEYWORD_SQL}),
hits AS (SELECT lang, word, count(*) AS hits FROM (SELECT lang, unnest(words) AS word FROM kw) GROUP BY ALL),
eff AS (
  SELECT lang, word, CAST(max(CASE kind WHEN 'pos' THEN 1 WHEN 'neg' THEN -1 END) AS INTEGER) AS polarity
  FROM lex
  WHERE regexp_full_match(word, '[a-z]+') AND kind IN ('pos', 'neg')
    AND word NOT IN (SELECT s.word FROM lex s WHERE s.lang = lex.lang AND s.kind = 'stop')
  GROUP BY lang, word
)
SELECT eff.lang, eff.word, eff.polarity, CAST(coalesce(hits.hits, 0) AS BIGINT) AS hits
FROM eff LEFT JOIN hits USING (lang, word)
"""

AUTHOR_SENTIMENT_SQL = "WITH " + ROUTED_WORDS_CTE.replace(
    "SELECT p.post_id, p.created_at, p.lang, p.text,",
    "SELECT p.post_id, p.created_at, p.received_at, p.author_id, p.author.followers AS followers, p.lang, p.text,"
) + f"""
SELECT author_id, arg_max(followers, received_at) FILTER (WHERE followers IS NOT NULL) AS followers,
       count(*) AS n_posts, CAST(sum(score) AS BIGINT) AS score_sum, sum(score) / count(*) AS mean_score,
       count(*) FILTER (WHERE score < 0) / count(*) AS negative_share
FROM scored WHERE {KEYWORD_SQL} GROUP BY author_id
"""

LEXICON_AUDIT_SQL = f"""
WITH lex AS ({LEXICON_SCAN_SQL}),
lines AS (
  SELECT CASE WHEN regexp_extract(file_name, '^(stop|pos|neg)-words-(.+)\\.dat$', 2) = 'br' THEN 'pt'
              ELSE regexp_extract(file_name, '^(stop|pos|neg)-words-(.+)\\.dat$', 2) END AS lang,
         regexp_extract(file_name, '^(stop|pos|neg)-words-(.+)\\.dat$', 1) AS kind, count(*) AS n_lines
  FROM word_lists WHERE regexp_matches(file_name, '^(stop|pos|neg)-words-(.+)\\.dat$') GROUP BY ALL
),
flags AS (
  SELECT l.*, regexp_full_match(l.word, '[a-z]+') AS matchable,
         EXISTS (SELECT 1 FROM lex s WHERE s.lang = l.lang AND s.word = l.word AND s.kind = 'stop') AS is_stop,
         EXISTS (SELECT 1 FROM lex s WHERE s.lang = l.lang AND s.word = l.word AND s.kind = 'pos') AS is_pos
  FROM lex l
),
agg AS (
  SELECT lang, kind, count(*) AS n_distinct,
         count(*) FILTER (WHERE NOT matchable) AS n_unmatchable,
         count(*) FILTER (WHERE matchable AND ((kind <> 'stop' AND is_stop) OR (kind = 'neg' AND is_pos))) AS n_shadowed
  FROM flags GROUP BY lang, kind
)
SELECT agg.lang, agg.kind, CAST(coalesce(lines.n_lines, 0) AS BIGINT) AS n_lines, n_distinct, n_unmatchable,
       n_shadowed, n_distinct - n_unmatchable - n_shadowed AS n_effective
FROM agg LEFT JOIN lines USING (lang, kind)
"""
