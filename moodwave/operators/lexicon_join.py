"""Stop-word removal and scoring against word lists held as a distributed table.

For lexicons too large to ship inside the plan. Each post row is exploded into
(position, word), joined with a per-word class table on (lang, word), and
regrouped by post, language and a hash of the text. The hash only tells versions
of one post apart; texts themselves never move. Copies of a row fall into one
group, which counts them and is repeated as often at the end.

Shuffles: the join uses the lexicon's size to choose broadcast (no shuffle; words
are then counted per post before they move) or a sort-merge join (the exploded
words are shuffled on (lang, word); adaptive execution splits a hot word's
partition). The regroup shuffles once on the post.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwave.functions import text as X


def word_classes(lexicon: DataFrame) -> DataFrame:
    """(lang, word, is_stop, polarity): one row per distinct word of a language.

    polarity is 1 for a positive word (also when negative), -1 for a negative
    one, 0 otherwise. Only a-z words can ever match, so others are dropped.
    """
    kind = F.col("kind")
    return (
        lexicon.where(F.col("word").rlike(r"\A[a-z]+\z"))
        .groupBy("lang", "word")
        .agg(
            F.max(kind == "stop").alias("is_stop"),
            F.coalesce(F.max(F.when(kind == "pos", 1).when(kind == "neg", -1)), F.lit(0)).alias("polarity"),
        )
    )


def _classified(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row per word with its class; a post without words gives one row with a null word."""
    words = posts.select("post_id", "lang", F.xxhash64("text").alias("version"), F.posexplode_outer(X.extract_words("text")).alias("pos", "word"))
    return words.join(word_classes(lexicon), ["lang", "word"], "left")


def _regrouped(words: DataFrame, value: F.Column) -> DataFrame:
    """The value over each post's words, with the number of the post's copies, once per copy."""
    # Every copy has one first word, or one row without a word.
    copies = F.count(F.when(F.coalesce("pos", F.lit(0)) == 0, 1)).alias("copies")
    groups = words.groupBy("post_id", "lang", "version").agg(copies, value)
    return groups.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))


def _counted() -> F.Column:
    return F.col("word").isNotNull() & ~F.coalesce(F.col("is_stop"), F.lit(False))


def remove_stop_words(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(post_id, lang, words) for routed posts, stop words removed; empty lists kept."""
    kept = F.sort_array(F.collect_set(F.when(_counted(), F.struct("pos", "word")))).alias("kept")
    return _regrouped(_classified(posts, lexicon), kept).select("post_id", "lang", F.transform("kept", lambda k: k["word"]).alias("words"))


def score_posts(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(post_id, lang, score) for routed posts; 0 when nothing matches."""
    total = F.sum(F.when(_counted(), F.coalesce("polarity", F.lit(0))).otherwise(0)).alias("total")
    return _regrouped(_classified(posts, lexicon), total).select(
        "post_id", "lang", (F.col("total") / F.col("copies")).cast("int").alias("score"))
