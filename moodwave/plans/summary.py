"""The sentiment summary and the window jobs around it, replayed over stored posts.

For posts mentioning a tracked keyword in a routed language: score each post
against its language's word lists, tag it with its dominant hashtag, count
posts per (score, hashtag) over 60-second windows sliding every 5 seconds, and
report per window and language the number of distinct groups and the sum of
their scores (each group counted once), plus post counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwave.config import DEFAULT, JobConfig
from moodwave.functions import text as X
from moodwave.functions.lexicon import LexiconSets
from moodwave.operators import posts as P
from moodwave.operators import ranking as R
from moodwave.operators import versions as V
from moodwave.operators import windows as W
from moodwave.plans.common import LEXICON_SCAN_SQL, lexicon_sets
from moodwave.session import new_run_dir, stored
from moodwave.sinks import text as TS
from moodwave.sources import tables
from moodwave.sources.lexicon import lexicon_scan, read_word_files


def scored_posts(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Keyword posts in routed languages, scored and tagged; non-neutral tagged posts only."""
    return P.scored_posts(tables.posts(spark, data_dir), lexicon_sets(spark, data_dir), cfg)


def sliding_counts(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Scored posts per language, score and hashtag over 60 s windows sliding every 5 s."""
    return W.sliding_count_rows(scored_posts(spark, data_dir, cfg), cfg)


def sentiment_summary(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per language and sliding window: distinct score-hashtag groups, their score sum, posts."""
    return W.sentiment_summary(scored_posts(spark, data_dir, cfg), cfg)


def sentiment_summary_from_files(spark: SparkSession, data_dir: str, word_files: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The summary with the word lists in the folder word_files, so that users can bring their own.

    A file named <stop|pos|neg>-words-<label>.dat has one word per line. The files are read on every run.
    """
    sets = LexiconSets.load(lexicon_scan(read_word_files(spark, word_files)))
    return W.sentiment_summary(P.scored_posts(tables.posts(spark, data_dir), sets, cfg), cfg)


def window_group_count(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Distinct score-hashtag groups per language and sliding window."""
    return sentiment_summary(spark, data_dir, cfg).select("window_end", "lang", "n_groups")


def window_score_sum(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Score sum over the distinct score-hashtag groups per language and sliding window."""
    return sentiment_summary(spark, data_dir, cfg).select("window_end", "lang", "score_sum")


def sentiment_summary_arrival(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The summary with rows windowed by arrival time (received_at), as the live job measured it."""
    scored = P.scored_posts(tables.posts(spark, data_dir), lexicon_sets(spark, data_dir), cfg, time_col="received_at")
    return W.sentiment_summary(scored, cfg, time_col="received_at")


def summary_per_keyword(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """One summary series per tracked keyword and language, from a single pass.

    Each post is tagged with the keywords it mentions and exploded once per
    keyword, so a post in several series counts in each; scoring runs once.
    """
    posts = tables.posts(spark, data_dir)
    hits = F.array_compact(F.array(*[F.when(X.mentions_keyword("text", [k]), F.lit(k)) for k in cfg.keywords]))
    tagged = posts.where(F.col("text").isNotNull()).withColumn("keyword", F.explode(hits))
    scored = P.scored_posts(tagged, lexicon_sets(spark, data_dir), cfg, extra_cols=("keyword",))
    summary = W.summarize(W.sliding_counts(scored, cfg, keys=("keyword",)), keys=("keyword",))
    return W.with_window_end(summary).select("keyword", *W.SUMMARY_COLUMNS)


def summary_deduplicated(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The summary over the latest version of each post instead of every delivery.

    Every version is scored first, so that texts stay out of the shuffle. A latest version that does not count still
    replaces older ones that would.
    """
    versions = P.score_versions(tables.posts(spark, data_dir), lexicon_sets(spark, data_dir), cfg)
    return W.sentiment_summary(V.latest_versions(versions).where(F.col("score") != 0), cfg)


def tumbling_batches(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Scored posts and score sums per 5-second arrival bucket and language."""
    scored = P.scored_posts(tables.posts(spark, data_dir), lexicon_sets(spark, data_dir), cfg, time_col="received_at")
    return W.tumbling_batches(scored, cfg, time_col="received_at")


def skip_empty_windows(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per language, the window ends inside its active span with no summary row."""
    summary = stored(sentiment_summary(spark, data_dir, cfg), new_run_dir(spark, "summary"))
    return W.skip_empty_windows(summary, cfg)


def rank_by_count(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Each window's groups ranked by post count, then score, then hashtag."""
    return R.rank_by_count(sliding_counts(spark, data_dir, cfg)).withColumn("rank", F.col("rank").cast("int"))


def top_k(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The first k groups of each window by post count (k per language)."""
    return R.top_k(sliding_counts(spark, data_dir, cfg), cfg).withColumn("rank", F.col("rank").cast("int"))


def window_top_k_report(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per window and language: a header line, then one line per top group."""
    return R.window_top_k_report(sliding_counts(spark, data_dir, cfg), cfg)


def doubled_projection(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Each window group with its report time, doubled count and doubled score."""
    return R.doubled_projection(sliding_counts(spark, data_dir, cfg))


def summary_report_lines(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Report lines of the summary, also written as text with one folder per label."""
    run = new_run_dir(spark, "report")
    lines = R.summary_report_lines(stored(sentiment_summary(spark, data_dir, cfg), f"{run}/summary"), cfg)
    TS.write_lines_by_label(lines, f"{run}/lines")
    return lines


def window_results_text(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Every window's count rows saved as text, one folder per label and window end, read back."""
    out = new_run_dir(spark, "window-results")
    TS.write_partitioned_lines(R.window_result_lines(sliding_counts(spark, data_dir, cfg), cfg),
                               out, ["label", "window_end"], encoded=True)
    return TS.read_partitioned_lines(spark, out, {"label": "string", "window_end": "timestamp"}, encoded=True)


# Reference SQL (DuckDB) for these jobs, over the tables registered as views
# under their names. Each posts row gets a row id, its tokens are unnested with
# positions, and words, score and dominant hashtag are computed relationally.

KEYWORD_SQL = "regexp_matches(text, '(?i)(^|[^a-z0-9_])covid([^a-z0-9_]|$)')"


def _post_scores_sql(time_col: str = "created_at", keyword: bool = True) -> str:
    """Per routed posts row (optionally keyword posts only): rid, post_id, time, lang,
    n_words, score and dominant hashtag."""
    kw = f"AND {KEYWORD_SQL}" if keyword else ""
    return f"""
WITH lex AS ({LEXICON_SCAN_SQL}),
p AS (
  SELECT row_number() OVER () AS rid, post_id, {time_col} AS t, lang, text
  FROM posts
  WHERE text IS NOT NULL AND lang IN ('en', 'it', 'pt') {kw}
),
tok AS (
  SELECT rid, lang, t.tok, t.pos
  FROM p, LATERAL (SELECT unnest(string_split(p.text, ' ')) AS tok,
                          generate_subscripts(string_split(p.text, ' '), 1) AS pos) t
),
words AS (
  SELECT tok.rid, tok.lang, lower(tok.tok) AS word
  FROM tok
  WHERE regexp_full_match(lower(tok.tok), '[a-z]+')
    AND lower(tok.tok) NOT IN (SELECT word FROM lex WHERE lex.lang = tok.lang AND kind = 'stop')
),
scores AS (
  SELECT rid, count(*) AS n_words,
         sum(CASE WHEN word IN (SELECT word FROM lex l WHERE l.lang = words.lang AND kind = 'pos') THEN 1
                  WHEN word IN (SELECT word FROM lex l WHERE l.lang = words.lang AND kind = 'neg') THEN -1
                  ELSE 0 END) AS score
  FROM words GROUP BY rid
),
tags AS (
  SELECT rid, tok AS hashtag, count(*) AS n, min(pos) AS first_pos
  FROM tok WHERE starts_with(tok, '#') GROUP BY rid, tok
),
dom AS (
  SELECT rid, arg_min(hashtag, first_pos) AS hashtag
  FROM (SELECT *, max(n) OVER (PARTITION BY rid) AS top FROM tags) WHERE n = top
  GROUP BY rid
)
SELECT p.rid, p.post_id, p.t, p.lang, coalesce(s.n_words, 0) AS n_words,
       CAST(coalesce(s.score, 0) AS INTEGER) AS score, d.hashtag
FROM p LEFT JOIN scores s USING (rid) LEFT JOIN dom d USING (rid)
"""


def _scored_sql(time_col: str = "created_at") -> str:
    return f"""
SELECT post_id, t AS {time_col}, lang, score, hashtag
FROM ({_post_scores_sql(time_col)})
WHERE n_words > 0 AND score <> 0 AND hashtag IS NOT NULL
"""


def _summary_sql(time_col: str = "created_at") -> str:
    return f"""
WITH sp AS ({_scored_sql(time_col)}),
win AS (
  SELECT make_timestamp(CAST((floor(epoch_us({time_col}) / 5000000) + j) * 5000000 AS BIGINT)) AS window_end,
         lang, score, hashtag
  FROM sp, range(1, 13) r(j)
),
counts AS (
  SELECT window_end, lang, score, hashtag, count(*) AS n FROM win GROUP BY ALL
)
SELECT window_end, lang, count(*) AS n_groups, CAST(sum(score) AS BIGINT) AS score_sum,
       CAST(sum(n) AS BIGINT) AS n_posts, CAST(sum(n * score) AS BIGINT) AS weighted_score_sum
FROM counts GROUP BY window_end, lang
"""


SCORED_POSTS_SQL = _scored_sql()

SENTIMENT_SUMMARY_SQL = _summary_sql()

SENTIMENT_SUMMARY_ARRIVAL_SQL = _summary_sql("received_at")

SLIDING_COUNTS_SQL = f"""
WITH sp AS ({SCORED_POSTS_SQL})
SELECT make_timestamp(CAST((floor(epoch_us(created_at) / 5000000) + j) * 5000000 AS BIGINT)) AS window_end,
       lang, score, hashtag, count(*) AS n
FROM sp, range(1, 13) r(j)
GROUP BY ALL
"""

TUMBLING_BATCHES_SQL = f"""
WITH sp AS ({_scored_sql("received_at")})
SELECT make_timestamp(CAST((floor(epoch_us(received_at) / 5000000) + 1) * 5000000 AS BIGINT)) AS batch_end,
       lang, count(*) AS n_posts, CAST(sum(score) AS BIGINT) AS score_sum
FROM sp GROUP BY ALL
"""

HASHTAG_SENTIMENT_SQL = f"""
WITH sp AS ({SCORED_POSTS_SQL})
SELECT lang, hashtag, count(*) AS n_posts, CAST(sum(score) AS BIGINT) AS score_sum,
       sum(score) / count(*) AS mean_score
FROM sp GROUP BY lang, hashtag
"""

SCORE_DISTRIBUTION_SQL = f"""
SELECT lang, score, count(*) AS n FROM ({_post_scores_sql()}) GROUP BY lang, score
"""

KEYWORD_FILTER_SQL = f"""
SELECT post_id, created_at, lang, text FROM posts WHERE text IS NOT NULL AND {KEYWORD_SQL}
"""

LANGUAGE_ROUTE_SQL = """
SELECT post_id, created_at, lang, text, CASE lang WHEN 'pt' THEN 'br' ELSE lang END AS label
FROM posts WHERE lang IN ('en', 'it', 'pt')
"""

LANGUAGE_MIX_SQL = f"""
SELECT lang, count(*) AS n_rows, count(*) FILTER (WHERE text IS NOT NULL AND {KEYWORD_SQL}) AS n_keyword,
       coalesce(lang IN ('en', 'it', 'pt'), false) AS routed
FROM posts GROUP BY lang
"""

WINDOW_GROUP_COUNT_SQL = f"SELECT window_end, lang, n_groups FROM ({SENTIMENT_SUMMARY_SQL})"

WINDOW_SCORE_SUM_SQL = f"SELECT window_end, lang, score_sum FROM ({SENTIMENT_SUMMARY_SQL})"

SUMMARY_PER_KEYWORD_SQL = f"""
SELECT 'COVID' AS keyword, window_end, lang, n_groups, score_sum, n_posts, weighted_score_sum
FROM ({SENTIMENT_SUMMARY_SQL})
"""

RANK_BY_COUNT_SQL = f"""
SELECT window_end, lang, score, hashtag, n,
       CAST(row_number() OVER (PARTITION BY window_end, lang ORDER BY n DESC, score DESC, hashtag ASC) AS INTEGER)
         AS rank
FROM ({SLIDING_COUNTS_SQL})
"""

TOP_K_SQL = f"""
SELECT * FROM ({RANK_BY_COUNT_SQL}) WHERE rank <= CASE lang WHEN 'en' THEN 100 ELSE 10 END
"""

WINDOW_TOP_K_REPORT_SQL = f"""
WITH r AS (SELECT *, count(*) OVER (PARTITION BY window_end, lang) AS total FROM ({RANK_BY_COUNT_SQL}))
SELECT window_end, lang, 0 AS line_no,
       printf('%s in last 1 min. (%d total):',
              CASE lang WHEN 'en' THEN 'English' WHEN 'it' THEN 'Italian sentiment'
                        ELSE 'Brazilian sentiment' END, total) AS line
FROM r WHERE rank = 1
UNION ALL
SELECT window_end, lang, rank AS line_no, printf('Score: %d ( %d tweets) - Hashtag: %s', score, n, hashtag) AS line
FROM r WHERE rank <= CASE lang WHEN 'en' THEN 100 ELSE 10 END
"""

DOUBLED_PROJECTION_SQL = f"""
SELECT window_end, lang, hashtag, CAST(2 * score AS INTEGER) AS score_doubled,
       strftime(window_end, '%y-%m-%d %I:%M:%S') AS report_time, CAST(2 * n AS BIGINT) AS n_doubled
FROM ({SLIDING_COUNTS_SQL})
"""

SUMMARY_REPORT_LINES_SQL = f"""
SELECT CASE lang WHEN 'pt' THEN 'br' ELSE lang END AS label, window_end,
       printf('####%s; %s; %d;%d', CASE lang WHEN 'pt' THEN 'br' ELSE lang END,
              strftime(window_end, '%y-%m-%d %I:%M:%S'), n_groups, score_sum) AS line
FROM ({SENTIMENT_SUMMARY_SQL})
"""

WINDOW_RESULTS_TEXT_SQL = f"""
SELECT CASE lang WHEN 'pt' THEN 'br' ELSE lang END AS label, window_end,
       printf('(%d,(%d,%s))', n, score, hashtag) AS line
FROM ({SLIDING_COUNTS_SQL})
"""

SKIP_EMPTY_WINDOWS_SQL = f"""
WITH s AS ({SENTIMENT_SUMMARY_SQL}),
span AS (SELECT lang, min(window_end) AS lo, max(window_end) AS hi FROM s GROUP BY lang),
grid AS (SELECT lang, unnest(generate_series(lo, hi, INTERVAL 5 SECOND)) AS window_end FROM span)
SELECT lang, window_end FROM grid
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.lang = grid.lang AND s.window_end = grid.window_end)
"""
