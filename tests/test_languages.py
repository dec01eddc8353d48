"""Languages told from texts: accuracy on posts kept out of training, and texts without words. Short texts are made up for the tests."""

import zlib

from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from moodwave.operators import languages as L
from moodwave.plans import languages
from moodwave.sources import tables


def test_languages_of_stored_posts(spark, sf001):
    rows = languages.language_recovery(spark, sf001)
    known = rows.where(L.is_known())
    assert known.where("predicted = lang").count() >= 0.95 * known.count()
    codes = {row["lang"] for row in known.select("lang").distinct().collect()}
    assert {row["predicted"] for row in rows.select("predicted").distinct().collect()} <= codes
    assert rows.where("confidence is null or confidence < 0 or confidence > 1").count() == 0
    posts = tables.posts(spark, sf001)
    assert rows.count() == rows.select("post_id").distinct().count()
    assert rows.join(posts.where("text is not null"), "post_id", "left_anti").count() == 0
    told = languages.language_accuracy(spark, sf001).agg((F.sum(F.col("accuracy") * F.col("n_posts")) / F.sum("n_posts")).alias("all")).first()["all"]
    assert told >= 0.95


def test_texts_without_words_and_posts_without_a_known_language(spark):
    rows = [("en", "the wind and the sea"), ("it", "il vento e il mare"), ("it", "la casa e il mare")] * 5
    model = L.train(spark.createDataFrame(rows, "lang string, text string"))
    asked = spark.createDataFrame([(1, ""), (2, "#tag @me https://x.example 12"), (3, "the sea"), (4, None), (5, "the sea"), (6, "il mare " * 9_000)], "id long, text string")
    got = {row["id"]: (row["predicted"], row["confidence"]) for row in model.predict(asked).collect()}
    assert got[1] == got[2] and got[1][0] == "it"
    assert got[3] == got[5] and got[3][0] == "en" and got[6][0] == "it"
    nothing = L.train(spark.createDataFrame([("EN", "the wind"), (None, "x"), ("und", "y"), ("en", None)], "lang string, text string"))
    assert {tuple(row)[1:] for row in nothing.predict(asked).collect()} == {(None, None)}


def test_a_language_whose_only_text_is_held_out_leaves_the_other_answers_alone(spark):
    kept = next(text for text in (f"la casa {'e il mare ' * k}" for k in range(1, 1000)) if zlib.crc32(text.encode()) % L.HELD_OUT == 0)
    rows = [row for k in range(20) for row in (("en", f"the wind and the sea {'so ' * k}"), ("pt", f"o vento e o mar {'não ' * k}"))]
    model = L.train(spark.createDataFrame([*rows, ("it", kept)], "lang string, text string"))
    asked = spark.createDataFrame([(1, "the sea and the wind"), (2, "não o mar e não o vento")], "id long, text string")
    assert {row["id"]: row["predicted"] for row in model.predict(asked).collect()} == {1: "en", 2: "pt"}


def test_features_are_hashed_groups_of_three_characters(spark):
    texts = [" the sea ", "  ", " não é ", " \u6d77\u98a8\u3068\u6ce2 ", " \U0001d4d0\U0001d4d1\U0001d4d2\U0001d4d3a ", "", " a "]
    row, feature = L.hashed_groups(texts)
    hashing = HashingTF(numFeatures=L.NUM_FEATURES)
    assert list(zip(row.tolist(), feature.tolist())) == [(k, hashing.indexOf(text[i:i + 3])) for k, text in enumerate(texts) for i in range(len(text) - 2)]
    assert [len(part) for part in L.hashed_groups([])] == [0, 0]
