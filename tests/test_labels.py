"""Consensus, agreement and the label-trained jobs (made-up annotations)."""

import datetime as dt

from pyspark.sql import functions as F

from moodwave.operators import labels as L
from moodwave.plans import labels as LP
from moodwave.sources import tables

D = dt.datetime(2026, 3, 20)


def _labels(spark, rows):
    return spark.createDataFrame(
        [(p, a, v, D + dt.timedelta(hours=h)) for p, a, v, h in rows], tables.POST_LABELS)


def test_latest_vote_majority_and_ties(spark):
    rows = [
        (1, 10, 1, 0), (1, 10, -1, 5), (1, 11, -1, 1), (1, 12, 1, 1),  # 10 changed to -1: -1 wins 2:1
        (2, 10, 1, 0), (2, 11, -1, 0),  # tie: no consensus
        (3, 10, None, 0),  # only skipped
        (4, 10, 0, 0), (4, 10, 0, 0), (4, 11, 1, 3), (4, 11, -1, 3),  # repeat counts once; tie in time -> highest
    ]
    got = {r["post_id"]: tuple(r)[1:] for r in L.consensus(L.latest_votes(_labels(spark, rows))).collect()}
    assert got[1] == (3, -1, 2 / 3)
    assert got[2] == (2, None, None)
    assert got[3] == (0, None, None)
    assert got[4] == (2, None, None)


def test_annotator_agreement(spark):
    rows = [(1, 10, 1, 0), (1, 11, 1, 0), (1, 12, -1, 0), (2, 10, 0, 0), (2, 12, 1, 0)]
    votes = L.latest_votes(_labels(spark, rows))
    got = {r["annotator_id"]: tuple(r)[1:] for r in L.annotator_agreement(votes, L.consensus(votes)).collect()}
    assert got == {10: (2, 1, 0.5), 11: (1, 1, 1.0), 12: (2, 0, 0.0)}


def test_classifier_beats_majority_on_training_posts(spark, sf001):
    predicted = LP.polarity_classifier(spark, sf001)
    train = LP.labelled_posts(spark, sf001)
    joined = train.join(predicted.select("post_id", "predicted", "confidence"), "post_id")
    n = train.count()
    assert joined.count() == n
    accuracy = joined.where(F.col("predicted") == F.col("consensus")).count() / n
    majority = train.groupBy("consensus").count().agg(F.max("count")).first()[0] / n
    assert accuracy >= majority
    assert predicted.where((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0
    assert predicted.groupBy("post_id").count().where("count > 1").count() == 0


def test_word_weights_are_log_likelihood_ratios(spark, sf001):
    import math
    rows = LP.word_polarity_from_labels(spark, sf001).collect()
    for r in rows:
        assert r["n_pos"] + r["n_neg"] >= 5
        assert math.isfinite(r["weight"])
        if r["n_pos"] == 0:
            assert r["weight"] < 0 or r["n_neg"] == 0


def test_saved_model_applies_to_a_stream(spark, sf001, tmp_path):
    from moodwave.operators import classifier as C
    from moodwave.operators import posts as P
    from moodwave.streaming import classify

    model_path = str(tmp_path / "model")
    model = LP.train_polarity_model(spark, sf001, model_path)
    stream = spark.readStream.schema(tables.POSTS).parquet(sf001 + "/post[s].parquet")
    out = str(tmp_path / "predictions")
    classify.start_predictions(stream, model_path, out, str(tmp_path / "ckpt"),
                               trigger={"availableNow": True}).awaitTermination()
    got = spark.read.parquet(out)
    want = C.predict(model, P.routed_posts(tables.posts(spark, sf001)))
    assert got.count() == want.count() > 0
    assert got.select("post_id", "predicted").exceptAll(want.select("post_id", "predicted")).count() == 0


def test_every_labelled_post_is_predicted_once_by_a_model_that_never_saw_it(spark, sf001, monkeypatch):
    from moodwave.operators import classifier as C
    from moodwave.session import new_run_dir

    seen, train = [], C.train
    monkeypatch.setattr(C, "train", lambda posts: seen.append({row["post_id"] for row in posts.collect()}) or train(posts))
    rows = LP.held_out_predictions(spark, sf001, new_run_dir(spark, "evaluation")).collect()
    assert sorted(row["post_id"] for row in rows) == sorted(row["post_id"] for row in LP.labelled_posts(spark, sf001).collect())
    for fold, learned in enumerate(seen):
        assert learned == {row["post_id"] for row in rows if row["fold"] != fold}
    monkeypatch.undo()
    sign = {(row["lang"], row["consensus"], row["predicted"]): row["n"] for row in LP.lexicon_label_agreement(spark, sf001).collect()}
    for row in LP.classifier_evaluation(spark, sf001).collect():
        own = [one for one in rows if one["lang"] == row["lang"]]
        assert row["n_posts"] == len(own)
        assert row["learned_accuracy"] == sum(one["predicted"] == one["consensus"] for one in own) / len(own)
        assert row["lexicon_accuracy"] == sum(n for (lang, a, b), n in sign.items() if lang == row["lang"] and a == b) / len(own)
        assert row["majority_accuracy"] == max(sum(one["consensus"] == k for one in own) for k in (-1, 0, 1)) / len(own)


def test_few_labelled_posts_teach_nothing(spark, tmp_path, odd):
    """Four made-up labels on stored posts: the learned accuracy is null, the others are not."""
    import shutil

    for name in ("posts", "word_lists"):
        shutil.copy(f"{odd}/{name}.parquet", tmp_path)
    ids = [row["post_id"] for row in LP.labelled_posts(spark, odd).limit(4).collect()]
    _labels(spark, [(post_id, 1, k % 2, 0) for k, post_id in enumerate(ids)]).write.parquet(str(tmp_path / "post_labels.parquet"))
    rows = LP.classifier_evaluation(spark, str(tmp_path)).collect()
    assert sum(row["n_posts"] for row in rows) == 4
    assert all(row["learned_accuracy"] is None and row["lexicon_accuracy"] is not None for row in rows)
