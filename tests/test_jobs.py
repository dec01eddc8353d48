"""Jobs without reference SQL, checked against brute-force versions on the stored tables."""

import math

from pyspark.sql import functions as F

from moodwave.operators import posts as P
from moodwave.operators.versions import latest_versions
from moodwave.plans import feed, labels, summary
from moodwave.plans.common import lexicon_sets
from moodwave.sources import tables


def test_json_schema_of_odd_documents(spark, tmp_path):
    """Made-up documents: odd member names, types that differ, nulls, other JSON values and broken text."""
    payloads = ['{"VOID": 1, "a b": {"x`: VOID": [1, 2]}}', ' {"VOID": 2, "mixed": 1, "none": null}', '{"mixed": "one", "list": []}', '{}', '[1]', '7', '{"cut": ', '', None]
    feed_df = spark.createDataFrame([(k, None, "c", payload) for k, payload in enumerate(payloads)], "msg_id long, arrived_at timestamp, channel string, payload string")
    schema = feed.document_schema(feed_df)
    assert {field.name: field.dataType.simpleString() for field in schema} == {
        "VOID": "bigint", "a b": "struct<x`: VOID:array<bigint>>", "list": "array<string>", "mixed": "string", "none": "string"}
    assert feed.document_schema(feed_df.limit(0)).fields == []
    feed_df.write.parquet(str(tmp_path / "feed_messages.parquet"))
    rows = {row["msg_id"]: row for row in feed.json_infer_scan(spark, str(tmp_path)).collect()}
    assert len(rows) == len(payloads) and rows[0]["a b"][0] == [1, 2] and rows[1]["mixed"] == "1" and rows[2]["mixed"] == "one"
    assert rows[6]["_corrupt_record"] == '{"cut": ' and rows[0]["_corrupt_record"] is None


def test_json_infer_scan_keeps_every_message(spark, odd):
    inferred = feed.json_infer_scan(spark, odd)
    messages = tables.feed_messages(spark, odd)
    assert inferred.count() == messages.count()
    assert {"msg_id", "id_str", "created_at", "text", "user", "delete", "limit", "_corrupt_record"} <= set(inferred.columns)
    expected = messages.select("msg_id", F.get_json_object("payload", "$.id_str").alias("id_str"))
    got = inferred.select("msg_id", "id_str").where(F.col("_corrupt_record").isNull())
    assert got.exceptAll(expected).count() == 0


def test_post_latest_version_equals_latest_arrival(spark, odd):
    got = labels.post_latest_version(spark, odd)
    want = latest_versions(tables.posts(spark, odd))
    assert got.count() == want.count() == tables.posts(spark, odd).select("post_id").distinct().count()
    assert got.select("post_id", "received_at").exceptAll(want.select("post_id", "received_at")).count() == 0


def test_summary_deduplicated_never_counts_more(spark, odd):
    dedup = summary.summary_deduplicated(spark, odd).withColumnRenamed("n_posts", "dedup")
    full = summary.sentiment_summary(spark, odd)
    joined = dedup.join(full, ["window_end", "lang"], "left")
    assert joined.where(F.col("n_posts").isNull() | (F.col("dedup") > F.col("n_posts"))).count() == 0


def test_summary_deduplicated_equals_scoring_the_latest_versions(spark, odd):
    posts, sets = tables.posts(spark, odd), lexicon_sets(spark, odd)
    # Made up for the test: a later version of some posts that no longer mentions a keyword.
    last = posts.agg(F.max("received_at")).first()[0]
    revoked = posts.where("post_id % 7 = 0").withColumns({"text": F.lit("nothing here"), "received_at": F.lit(last) + F.expr("interval 1 day")})
    posts = posts.dropDuplicates(["post_id", "received_at"]).unionByName(revoked.dropDuplicates(["post_id"]))
    want = P.scored_posts(latest_versions(posts), sets).select("post_id", "created_at", "lang", "score", "hashtag")
    got = latest_versions(P.score_versions(posts, sets)).where("score <> 0").select(*want.columns)
    assert want.count() > 0 and want.where("post_id % 7 = 0").count() == 0
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_lexicon_label_agreement_brute_force(spark, sf001):
    got = {(r["lang"], r["consensus"], r["predicted"]): r["n"]
           for r in labels.lexicon_label_agreement(spark, sf001).collect()}
    cons = {r["post_id"]: r["consensus"] for r in labels.label_consensus(spark, sf001).collect()
            if r["consensus"] is not None}
    latest = latest_versions(tables.posts(spark, sf001))
    scores = P.score_posts(latest, lexicon_sets(spark, sf001)).collect()
    want = {}
    for r in scores:
        if r["post_id"] in cons:
            key = (r["lang"], cons[r["post_id"]], (r["score"] > 0) - (r["score"] < 0))
            want[key] = want.get(key, 0) + 1
    assert got == want


def test_word_weights_brute_force(spark, sf001):
    sets = lexicon_sets(spark, sf001)
    train = labels.labelled_posts(spark, sf001).where(F.col("consensus") != 0)
    rows = train.select("lang", "consensus", sets.meaningful_words("lang", "text").alias("words")).collect()
    counts, totals, vocab = {}, {}, {}
    for r in rows:
        for w in r["words"]:
            c = counts.setdefault((r["lang"], w), [0, 0])
            c[0 if r["consensus"] == 1 else 1] += 1
            t = totals.setdefault(r["lang"], [0, 0])
            t[0 if r["consensus"] == 1 else 1] += 1
            vocab.setdefault(r["lang"], set()).add(w)
    got = {(r["lang"], r["word"]): r for r in labels.word_polarity_from_labels(spark, sf001).collect()}
    want = {k for k, (p, m) in counts.items() if p + m >= 5}
    assert set(got) == want
    for (lang, w), r in got.items():
        p, m = counts[(lang, w)]
        pt, mt = totals[lang]
        v = len(vocab[lang])
        assert (r["n_pos"], r["n_neg"]) == (p, m)
        assert math.isclose(r["weight"], math.log((p + 1) / (pt + v)) - math.log((m + 1) / (mt + v)), rel_tol=1e-9)
