"""Per-post transforms: routing, filtering, cleaning, scoring and tagging.

All are narrow (no shuffle) projections and filters over a posts DataFrame,
usable on batch and streaming input alike. Scoring ships the lexicon inside
the plan as hash sets (see moodwave.functions.lexicon).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwave.config import DEFAULT, JobConfig
from moodwave.functions import hashtags as H
from moodwave.functions import text as X
from moodwave.functions.lexicon import LexiconSets


def label_of(lang: str | Column, cfg: JobConfig = DEFAULT) -> Column:
    """Output label of a routed language (pt is reported as br)."""
    lang = X.col(lang)
    expr = None
    for code, label in cfg.labels.items():
        expr = F.when(lang == code, F.lit(label)) if expr is None else expr.when(lang == code, F.lit(label))
    return expr


def is_routed(lang: str | Column, cfg: JobConfig = DEFAULT) -> Column:
    return X.col(lang).isin(*cfg.languages)


def keyword_filter(posts: DataFrame, keywords=DEFAULT.keywords) -> DataFrame:
    """Posts whose text mentions a keyword as a whole word, ASCII case ignored."""
    return posts.where(F.col("text").isNotNull() & X.mentions_keyword("text", keywords))


def language_route(posts: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Posts in a routed language (exact, case-sensitive code) with their output label."""
    return posts.where(is_routed("lang", cfg)).withColumn("label", label_of("lang", cfg))


def routed_posts(posts: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Posts with text in a routed language: the input of every scoring transform."""
    return posts.where(is_routed("lang", cfg) & F.col("text").isNotNull())


def materialize(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns computed exactly once.

    A one-row generator stops the optimizer from copying an expensive
    expression into a later filter, which would evaluate it twice. On a stream
    it also keeps such filters above the watermark.
    """
    struct = F.struct(*[e.alias(name) for name, e in exprs.items()])
    return df.select("*", F.inline(F.array(struct)))


def meaningful_words(posts: DataFrame, sets: LexiconSets) -> DataFrame:
    """(post_id, lang, words): lower-cased a-z words minus the language's stop words."""
    return routed_posts(posts).select(
        "post_id", "lang", sets.meaningful_words("lang", "text").alias("words"))


def nonempty_filter(posts: DataFrame, sets: LexiconSets) -> DataFrame:
    words = materialize(routed_posts(posts).select("post_id", "lang", "text"),
                        words=sets.meaningful_words("lang", "text"))
    return words.where(F.size("words") > 0).select("post_id", "lang", "words")


def score_posts(posts: DataFrame, sets: LexiconSets) -> DataFrame:
    """(post_id, lang, score): sum of word polarities over the meaningful words."""
    routed = routed_posts(posts).select("post_id", "lang", "text")
    return materialize(routed, cs=sets.count_and_score("lang", "text")).select(
        "post_id", "lang", F.col("cs.score").alias("score"))


def nonneutral_filter(posts: DataFrame, sets: LexiconSets) -> DataFrame:
    return score_posts(posts, sets).where(F.col("score") != 0)


def with_hashtags(df: DataFrame, **more: Column) -> DataFrame:
    """Add the post's raw hashtag list as column `tags`, computed once."""
    return materialize(df, tags=H.extract_hashtags("text"), **more)


def dominant_hashtag(posts: DataFrame) -> DataFrame:
    """(post_id, hashtag) for every post with text; null when it has no hashtag."""
    df = with_hashtags(posts.where(F.col("text").isNotNull()).select("post_id", "text"))
    return df.select("post_id", H.dominant_of(F.col("tags")).alias("hashtag"))


def score_hashtag_projection(posts: DataFrame, sets: LexiconSets) -> DataFrame:
    routed = routed_posts(posts).select("post_id", "created_at", "lang", "text")
    df = with_hashtags(routed, cs=sets.count_and_score("lang", "text"))
    return df.select("post_id", "created_at", "lang", F.col("cs.score").alias("score"),
                     H.dominant_of(F.col("tags")).alias("hashtag"))


def has_hashtag_filter(posts: DataFrame) -> DataFrame:
    df = with_hashtags(posts.where(F.col("text").isNotNull() & X.has_hashtag("text")).select("post_id", "lang", "text"))
    return df.select("post_id", "lang", H.dominant_of(F.col("tags")).alias("hashtag"))


def word_polarity(posts: DataFrame, sets: LexiconSets) -> DataFrame:
    """Distinct (lang, word) among meaningful words, with the word's polarity."""
    words = meaningful_words(posts, sets).select("lang", F.explode("words").alias("word")).distinct()
    return words.select("lang", "word", sets.polarity("lang", "word").alias("polarity"))


def is_candidate(cfg: JobConfig) -> Column:
    """The tests of a post that need no word list: routed language, a keyword and a hashtag."""
    text = F.col("text")
    return is_routed("lang", cfg) & text.isNotNull() & X.has_hashtag(text) & X.mentions_keyword(text, cfg.keywords)


def score_candidates(sets: LexiconSets, cfg: JobConfig) -> Column:
    """Word count and score of candidates; zeros for other posts."""
    empty = F.struct(F.lit(0).alias("n_meaningful"), F.lit(0).alias("score"))
    return F.when(is_candidate(cfg), sets.count_and_score("lang", "text")).otherwise(empty)


def score_versions(posts: DataFrame, sets: LexiconSets, cfg: JobConfig = DEFAULT, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """(post_id, created_at, received_at, lang, score, hashtag) of every row; score 0 where scored_posts would drop it."""
    df = posts.select("post_id", "created_at", "received_at", "lang", "text", *extra_cols)
    return with_hashtags(df, cs=score_candidates(sets, cfg)).select(
        "post_id", "created_at", "received_at", "lang", F.col("cs.score").alias("score"), H.dominant_of(F.col("tags")).alias("hashtag"),
        *extra_cols)


def with_score(posts: DataFrame, sets: LexiconSets, cfg: JobConfig = DEFAULT) -> DataFrame:
    """posts with their score instead of their text: null without text or in a language that isn't routed.

    Jobs that need one version of each post score all of them first, so that texts stay out of the shuffle.
    """
    scored = materialize(posts, cs=F.when(is_routed("lang", cfg) & F.col("text").isNotNull(), sets.count_and_score("lang", "text")))
    return scored.withColumn("score", F.col("cs.score")).drop("cs", "text")


def scored_posts(posts: DataFrame, sets: LexiconSets, cfg: JobConfig = DEFAULT,
                 time_col: str = "created_at", extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """Posts -> non-neutral, hashtag-tagged observations (post_id, <time>, lang, score, hashtag).

    Keeps a post when its text mentions a keyword, its language is routed, it
    has a meaningful word, a non-zero score and a hashtag.

    In batch, the cheap tests run first as plain filters (the language test
    reaches the Parquet scan) and scoring runs only on survivors. On a stream
    every test runs inside the one-row generator instead, so no filter can be
    pushed below the event-time watermark and every input row advances it.
    """
    cols = ["post_id", *([time_col] if time_col != "created_at" else []), "created_at", "lang", "text", *extra_cols]
    df = posts.select(*dict.fromkeys(cols))
    if df.isStreaming:
        df = with_hashtags(df, cs=score_candidates(sets, cfg))
    else:
        df = with_hashtags(df.where(is_candidate(cfg)), cs=sets.count_and_score("lang", "text"))
    kept = df.where((F.col("cs.n_meaningful") > 0) & (F.col("cs.score") != 0))
    return kept.select(
        "post_id", *dict.fromkeys([time_col, "created_at"]), "lang",
        F.col("cs.score").alias("score"),
        H.dominant_of(F.col("tags")).alias("hashtag"),
        *extra_cols,
    )
