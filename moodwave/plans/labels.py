"""Jobs over hand polarity labels: consensus, annotator agreement, how well the
lexicon agrees with people, word weights learnt from labels, and a trained
polarity classifier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwave.config import DEFAULT, JobConfig
from moodwave.operators import classifier as C
from moodwave.operators import labels as L
from moodwave.operators import posts as P
from moodwave.operators import versions as V
from moodwave.plans.common import lexicon_sets
from moodwave.session import new_run_dir, stored
from moodwave.sources import tables
from moodwave.streaming import tables as ST


def label_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled post: annotators voting, the strict-majority polarity, and its share of the votes."""
    return L.consensus(L.latest_votes(tables.post_labels(spark, data_dir)))


def annotator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per annotator: posts voted on, votes equal to the consensus, and the agreement rate."""
    votes = L.latest_votes(tables.post_labels(spark, data_dir))
    return L.annotator_agreement(votes, L.consensus(votes))


def post_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-state posts table: the posts stream merged batch by batch, latest arrival winning."""
    run = new_run_dir(spark, "latest-posts")
    ST.start_latest_versions(tables.stream_table(spark, data_dir, "posts"), f"{run}/table", f"{run}/checkpoint",
                             {"availableNow": True}).awaitTermination()
    return ST.read_latest_versions(spark, f"{run}/table")


def labelled_posts(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Latest version of routed posts that carry a hand consensus label: (post_id, lang, text, consensus)."""
    cons = label_consensus(spark, data_dir).where(F.col("consensus").isNotNull()).select("post_id", "consensus")
    # Labels cover a few percent of posts: keep only labelled posts before the
    # latest-version aggregate, so it never sorts the whole feed.
    labelled = tables.posts(spark, data_dir).select("post_id", "received_at", "lang", "text").join(
        cons.select("post_id"), "post_id", "left_semi")
    latest = P.routed_posts(V.latest_versions(labelled), cfg)
    return latest.join(cons, "post_id").select("post_id", "lang", "text", "consensus")


def lexicon_label_agreement(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Confusion counts of lexicon score sign against the hand consensus, per language."""
    sets = lexicon_sets(spark, data_dir)
    scored = P.materialize(labelled_posts(spark, data_dir, cfg), cs=sets.count_and_score("lang", "text"))
    return scored.groupBy(
        "lang", "consensus", F.signum("cs.score").cast("int").alias("predicted")
    ).agg(F.count("*").alias("n"))


def word_polarity_from_labels(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT,
                              min_count: int = 5) -> DataFrame:
    """Per (lang, word): occurrences in positive and negative labelled posts and the
    Laplace-smoothed log-likelihood ratio ln((n_pos+1)/(P+V)) - ln((n_neg+1)/(M+V)).

    P, M and V are per-language totals (one row per language), joined back as a
    broadcast of bounded size.
    """
    sets = lexicon_sets(spark, data_dir)
    train = labelled_posts(spark, data_dir, cfg).where(F.col("consensus") != 0)
    words = train.select("lang", "consensus", F.explode(sets.meaningful_words("lang", "text")).alias("word"))
    per_word = words.groupBy("lang", "word").agg(
        F.count(F.when(F.col("consensus") == 1, 1)).alias("n_pos"),
        F.count(F.when(F.col("consensus") == -1, 1)).alias("n_neg"),
    )
    totals = per_word.groupBy("lang").agg(
        F.sum("n_pos").alias("P"), F.sum("n_neg").alias("M"), F.count("*").alias("V"))
    weight = (F.log((F.col("n_pos") + 1) / (F.col("P") + F.col("V")))
              - F.log((F.col("n_neg") + 1) / (F.col("M") + F.col("V"))))
    return (
        per_word.where(F.col("n_pos") + F.col("n_neg") >= min_count)
        .join(F.broadcast(totals), "lang")
        .select("lang", "word", "n_pos", "n_neg", weight.cast("double").alias("weight"))
    )


def train_polarity_model(spark: SparkSession, data_dir: str, model_path: str, cfg: JobConfig = DEFAULT):
    """Train the polarity classifier on the labelled posts and save it at model_path."""
    model = C.train(labelled_posts(spark, data_dir, cfg))
    model.write().save(model_path)
    return model


def polarity_classifier(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Train on labelled posts, save the model under the shared folder, and predict
    every routed post (latest version) as -1, 0 or 1 with the model's probability."""
    model = train_polarity_model(spark, data_dir, new_run_dir(spark, "polarity-model"), cfg)
    latest = P.routed_posts(V.latest_versions(tables.posts(spark, data_dir).select(
        "post_id", "received_at", "lang", "text")), cfg)
    return C.predict(model, latest)


FOLDS = 5


def held_out_predictions(spark: SparkSession, data_dir: str, folder: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Each labelled post's consensus, the sign of its lexicon score, and the polarity predicted by a model that never saw its fold.

    Written to folder/predictions. With fewer posts than folds nothing is learned and predicted is null.
    """
    sets = lexicon_sets(spark, data_dir)
    scored = P.materialize(labelled_posts(spark, data_dir, cfg), cs=sets.count_and_score("lang", "text"))
    posts = stored(C.in_folds(scored.withColumn("lexicon", F.signum("cs.score").cast("int")).drop("cs"), FOLDS), f"{folder}/labelled")
    if posts.count() < FOLDS:
        return stored(posts.drop("text").withColumn("predicted", F.lit(None).cast("int")), f"{folder}/predictions")
    return stored(C.predict_held_out(posts).join(posts.select("post_id", "lexicon"), "post_id"), f"{folder}/predictions")


def classifier_evaluation(spark: SparkSession, data_dir: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per language: how often the commonest label, the word lists and the learned classifier agree with people.

    The classifier is judged by five-fold cross-validation, its predictions are kept in the shared folder.
    """
    posts = held_out_predictions(spark, data_dir, new_run_dir(spark, "evaluation"), cfg)
    n, consensus = F.count("*"), F.col("consensus")
    most = F.greatest(*[F.count(F.when(consensus == polarity, 1)) for polarity in (-1, 0, 1)])
    learned = F.when(F.count("predicted") > 0, F.count(F.when(F.col("predicted") == consensus, 1)) / n)
    return posts.groupBy("lang").agg(n.alias("n_posts"), (most / n).alias("majority_accuracy"),
                                     (F.count(F.when(F.col("lexicon") == consensus, 1)) / n).alias("lexicon_accuracy"),
                                     learned.alias("learned_accuracy"))


# Reference SQL (DuckDB) of label_consensus over the post_labels view.
LABEL_CONSENSUS_SQL = """
WITH v AS (
  SELECT post_id, annotator_id, polarity AS vote FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id, annotator_id
                                 ORDER BY labeled_at DESC, polarity DESC) AS rn
    FROM post_labels WHERE polarity IS NOT NULL)
  WHERE rn = 1
),
c AS (SELECT post_id, vote, count(*) AS k FROM v GROUP BY ALL),
agg AS (
  SELECT p.post_id, coalesce(sum(c.k), 0) AS n_votes, max(c.k) AS top
  FROM (SELECT DISTINCT post_id FROM post_labels) p LEFT JOIN c USING (post_id)
  GROUP BY p.post_id
),
win AS (
  SELECT c.post_id, min(c.vote) AS vote, count(*) AS n_winners
  FROM c JOIN agg ON c.post_id = agg.post_id AND c.k = agg.top GROUP BY c.post_id
)
SELECT agg.post_id, CAST(agg.n_votes AS BIGINT) AS n_votes,
       CASE WHEN win.n_winners = 1 THEN CAST(win.vote AS INTEGER) END AS consensus,
       CASE WHEN win.n_winners = 1 THEN agg.top / agg.n_votes END AS agreement
FROM agg LEFT JOIN win USING (post_id)
"""

ANNOTATOR_AGREEMENT_SQL = f"""
WITH v AS (
  SELECT post_id, annotator_id, polarity AS vote FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id, annotator_id
                                 ORDER BY labeled_at DESC, polarity DESC) AS rn
    FROM post_labels WHERE polarity IS NOT NULL)
  WHERE rn = 1
),
c AS ({LABEL_CONSENSUS_SQL})
SELECT v.annotator_id, count(*) AS n_votes,
       count(*) FILTER (WHERE c.consensus IS NOT NULL AND c.consensus = v.vote) AS n_agree,
       count(*) FILTER (WHERE c.consensus IS NOT NULL AND c.consensus = v.vote) / count(*) AS rate
FROM v LEFT JOIN c USING (post_id) GROUP BY v.annotator_id
"""
