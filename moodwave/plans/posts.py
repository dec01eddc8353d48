"""Per-post jobs: the cleaning, scoring and tagging steps of the pipeline, each
run over the whole posts table.

These are narrow projections and filters; the only shuffles are in the
distinct-word and table-join jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwave.config import DEFAULT, JobConfig
from moodwave.functions import hashtags as H
from moodwave.functions import text as X
from moodwave.operators import lexicon_join as LJ
from moodwave.operators import posts as P
from moodwave.plans.common import LEXICON_SCAN_SQL, lexicon, lexicon_sets
from moodwave.sources import tables


def _with_text(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return tables.posts(spark, data_dir).where(F.col("text").isNotNull()).select(*cols)


def keyword_filter(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Posts whose text mentions a tracked keyword as a whole word, ASCII case ignored."""
    return P.keyword_filter(tables.posts(spark, data_dir), cfg.keywords).select(
        "post_id", "created_at", "lang", "text")


def language_route(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Posts in a routed language, with the language's output label."""
    return P.language_route(tables.posts(spark, data_dir), cfg).select(
        "post_id", "created_at", "lang", "text", "label")


def project_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: its text and its space-separated tokens."""
    return _with_text(spark, data_dir, "post_id", "lang", "text").select(
        "post_id", "lang", "text", X.tokens("text").alias("tokens"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: the text cut at every space, empty pieces kept."""
    return _with_text(spark, data_dir, "post_id", "text").select("post_id", X.tokens("text").alias("tokens"))


def lowercase_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: every space-separated token, lower-cased."""
    return _with_text(spark, data_dir, "post_id", "text").select(
        "post_id", X.lowercase_tokens("text").alias("tokens"))


def alphabetic_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: the raw tokens made only of the letters a to z (case not folded)."""
    return _with_text(spark, data_dir, "post_id", "text").select(
        "post_id", X.alphabetic_tokens("text").alias("tokens"))


def extract_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: the lower-cased tokens made only of the letters a to z."""
    return _with_text(spark, data_dir, "post_id", "text").select("post_id", X.extract_words("text").alias("words"))


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: the raw tokens starting with '#', as written, in order."""
    return _with_text(spark, data_dir, "post_id", "text").select(
        "post_id", H.extract_hashtags("text").alias("hashtags"))


def hashtag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post and distinct hashtag: occurrences and the position of the first one."""
    df = P.with_hashtags(_with_text(spark, data_dir, "post_id", "text"))
    return df.select("post_id", F.inline(H.hashtag_histogram(F.col("tags"))))


def dominant_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: its most frequent hashtag, ties to the first seen; null without hashtags."""
    return P.dominant_hashtag(_with_text(spark, data_dir, "post_id", "text"))


def has_hashtag_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts carrying at least one hashtag, with their dominant hashtag."""
    return P.has_hashtag_filter(tables.posts(spark, data_dir))


def strip_newlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: the text with every line feed removed."""
    return tables.posts(spark, data_dir).select("post_id", X.strip_newlines("text").alias("text"))


def text_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: the first line, cut to 144 characters, followed by '...'."""
    return tables.posts(spark, data_dir).select("post_id", X.text_preview("text").alias("preview"))


def format_report_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: created_at as the report time stamp (yy-MM-dd hh:mm:ss, 12-hour clock)."""
    return tables.posts(spark, data_dir).select(
        "post_id", "created_at", X.report_time("created_at").alias("report_time"))


def meaningful_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per routed post: its lower-cased a-z words minus its language's stop words."""
    return P.meaningful_words(tables.posts(spark, data_dir), lexicon_sets(spark, data_dir))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same rows as meaningful_words: stop words removed per occurrence."""
    return meaningful_words(spark, data_dir)


def nonempty_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed posts that keep at least one meaningful word, with those words."""
    return P.nonempty_filter(tables.posts(spark, data_dir), lexicon_sets(spark, data_dir))


def score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per routed post: the sum of word polarities over its meaningful words."""
    return P.score_posts(tables.posts(spark, data_dir), lexicon_sets(spark, data_dir))


def nonneutral_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed posts whose lexicon score is not zero."""
    return P.nonneutral_filter(tables.posts(spark, data_dir), lexicon_sets(spark, data_dir))


def score_hashtag_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per routed post: time, language, lexicon score and dominant hashtag."""
    return P.score_hashtag_projection(tables.posts(spark, data_dir), lexicon_sets(spark, data_dir))


def scored_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per routed post: a display line '[ score ] preview...' and the score's sign."""
    scored = P.materialize(
        P.routed_posts(tables.posts(spark, data_dir)).select("post_id", "lang", "text"),
        cs=lexicon_sets(spark, data_dir).count_and_score("lang", "text"))
    score = F.col("cs.score")
    return scored.select(
        "post_id", score.alias("score"), F.signum(score).cast("int").alias("polarity"),
        X.scored_preview(score, "text").alias("line"))


def word_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct meaningful word per language with its polarity (+1, -1 or 0)."""
    return P.word_polarity(tables.posts(spark, data_dir), lexicon_sets(spark, data_dir))


def remove_stop_words_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """meaningful_words computed by joining the words with the stop lists as a table."""
    routed = P.routed_posts(tables.posts(spark, data_dir)).select("post_id", "lang", "text")
    return LJ.remove_stop_words(routed, lexicon(spark, data_dir))


def score_posts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """score_posts computed by joining the words with the polarity lists as a table."""
    routed = P.routed_posts(tables.posts(spark, data_dir)).select("post_id", "lang", "text")
    return LJ.score_posts(routed, lexicon(spark, data_dir))


def lexicon_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word lists as (lang, kind, word); reference SQL: plans.common.LEXICON_SCAN_SQL."""
    return lexicon(spark, data_dir)


# Reference SQL (DuckDB) for the per-post jobs, over the tables registered as
# views under their names. Token lists use DuckDB's list functions; per-language
# word lists are joined as lists.

ROUTED_WORDS_CTE = r"""
lex AS (""" + LEXICON_SCAN_SQL + r"""),
lists AS (
  SELECT lang,
         coalesce(list(word) FILTER (WHERE kind = 'stop'), []) AS stops,
         coalesce(list(word) FILTER (WHERE kind = 'pos'), []) AS pos,
         coalesce(list(word) FILTER (WHERE kind = 'neg'), []) AS neg
  FROM lex GROUP BY lang
),
routed AS (
  SELECT p.post_id, p.created_at, p.lang, p.text,
         list_filter([lower(t) FOR t IN string_split(p.text, ' ') IF regexp_full_match(lower(t), '[a-z]+')],
                     lambda w: NOT list_contains(coalesce(l.stops, []), w)) AS words,
         coalesce(l.pos, []) AS pos, coalesce(l.neg, []) AS neg
  FROM posts p LEFT JOIN lists l ON p.lang = l.lang
  WHERE p.text IS NOT NULL AND p.lang IN ('en', 'it', 'pt')
),
scored AS (
  SELECT *, CAST(coalesce(list_sum(list_transform(words, lambda w:
              CASE WHEN list_contains(pos, w) THEN 1 WHEN list_contains(neg, w) THEN -1 ELSE 0 END)), 0)
              AS INTEGER) AS score
  FROM routed
)"""

TOKENIZE_SQL = "SELECT post_id, string_split(text, ' ') AS tokens FROM posts WHERE text IS NOT NULL"

PROJECT_TEXT_SQL = ("SELECT post_id, lang, text, string_split(text, ' ') AS tokens "
                    "FROM posts WHERE text IS NOT NULL")

LOWERCASE_TOKENS_SQL = ("SELECT post_id, [lower(t) FOR t IN string_split(text, ' ')] AS tokens "
                        "FROM posts WHERE text IS NOT NULL")

ALPHABETIC_TOKENS_SQL = ("SELECT post_id, [t FOR t IN string_split(text, ' ') IF regexp_full_match(t, '[a-z]+')] "
                         "AS tokens FROM posts WHERE text IS NOT NULL")

EXTRACT_WORDS_SQL = ("SELECT post_id, [lower(t) FOR t IN string_split(text, ' ') "
                     "IF regexp_full_match(lower(t), '[a-z]+')] AS words FROM posts WHERE text IS NOT NULL")

EXTRACT_HASHTAGS_SQL = ("SELECT post_id, [t FOR t IN string_split(text, ' ') IF starts_with(t, '#')] AS hashtags "
                        "FROM posts WHERE text IS NOT NULL")

STRIP_NEWLINES_SQL = "SELECT post_id, replace(text, chr(10), '') AS text FROM posts"

TEXT_PREVIEW_SQL = "SELECT post_id, left(split_part(text, chr(10), 1), 144) || '...' AS preview FROM posts"

FORMAT_REPORT_TIME_SQL = ("SELECT post_id, created_at, strftime(created_at, '%y-%m-%d %I:%M:%S') AS report_time "
                          "FROM posts")

MEANINGFUL_WORDS_SQL = "WITH " + ROUTED_WORDS_CTE + "\nSELECT post_id, lang, words FROM routed"

NONEMPTY_FILTER_SQL = "WITH " + ROUTED_WORDS_CTE + "\nSELECT post_id, lang, words FROM routed WHERE len(words) > 0"

SCORE_POSTS_SQL = "WITH " + ROUTED_WORDS_CTE + "\nSELECT post_id, lang, score FROM scored"

NONNEUTRAL_FILTER_SQL = "WITH " + ROUTED_WORDS_CTE + "\nSELECT post_id, lang, score FROM scored WHERE score <> 0"

SCORED_PREVIEW_SQL = "WITH " + ROUTED_WORDS_CTE + r"""
SELECT post_id, score, CAST(sign(score) AS INTEGER) AS polarity,
       printf('[ %2d ] ', score) || left(split_part(text, chr(10), 1), 144) || '...' AS line
FROM scored"""

WORD_POLARITY_SQL = "WITH " + ROUTED_WORDS_CTE + r"""
SELECT DISTINCT lang, w AS word,
       CAST(CASE WHEN list_contains(pos, w) THEN 1 WHEN list_contains(neg, w) THEN -1 ELSE 0 END AS INTEGER) AS polarity
FROM (SELECT lang, pos, neg, unnest(words) AS w FROM routed)"""

HASHTAG_FREQUENCY_SQL = r"""
WITH p AS (SELECT row_number() OVER () AS rid, post_id, text FROM posts WHERE text IS NOT NULL),
tok AS (
  SELECT rid, post_id, t.tok, t.pos
  FROM p, LATERAL (SELECT unnest([x FOR x IN string_split(p.text, ' ') IF starts_with(x, '#')]) AS tok,
                          generate_subscripts([x FOR x IN string_split(p.text, ' ') IF starts_with(x, '#')], 1) AS pos) t
)
SELECT post_id, tok AS hashtag, CAST(count(*) AS INTEGER) AS n, CAST(min(pos) - 1 AS INTEGER) AS first_pos
FROM tok GROUP BY rid, post_id, tok
"""

DOMINANT_HASHTAG_SQL = r"""
WITH f AS (""" + HASHTAG_FREQUENCY_SQL.replace(
    "SELECT post_id, tok AS hashtag", "SELECT rid, post_id, tok AS hashtag") + r"""),
p AS (SELECT row_number() OVER () AS rid, post_id FROM posts WHERE text IS NOT NULL),
dom AS (
  SELECT rid, arg_min(hashtag, first_pos) AS hashtag
  FROM (SELECT *, max(n) OVER (PARTITION BY rid) AS top FROM f) WHERE n = top GROUP BY rid
)
SELECT p.post_id, dom.hashtag FROM p LEFT JOIN dom USING (rid)
"""

HAS_HASHTAG_FILTER_SQL = r"""
SELECT post_id, lang, hashtag FROM (""" + DOMINANT_HASHTAG_SQL.replace(
    "SELECT p.post_id, dom.hashtag FROM p LEFT JOIN dom USING (rid)",
    "SELECT p.post_id, p.lang, dom.hashtag FROM p LEFT JOIN dom USING (rid)").replace(
    "p AS (SELECT row_number() OVER () AS rid, post_id FROM posts",
    "p AS (SELECT row_number() OVER () AS rid, post_id, lang FROM posts") + r""") WHERE hashtag IS NOT NULL
"""

SCORE_HASHTAG_PROJECTION_SQL = "WITH " + ROUTED_WORDS_CTE + r""",
tagged AS (
  SELECT row_number() OVER () AS rid, post_id, created_at, lang, score,
         [x FOR x IN string_split(text, ' ') IF starts_with(x, '#')] AS tags
  FROM scored
),
f AS (
  SELECT rid, tag, count(*) AS n, min(pos) AS first_pos
  FROM (SELECT rid, unnest(tags) AS tag, generate_subscripts(tags, 1) AS pos FROM tagged) GROUP BY rid, tag
),
dom AS (
  SELECT rid, arg_min(tag, first_pos) AS hashtag
  FROM (SELECT *, max(n) OVER (PARTITION BY rid) AS top FROM f) WHERE n = top GROUP BY rid
)
SELECT post_id, created_at, lang, score, dom.hashtag FROM tagged LEFT JOIN dom USING (rid)"""
