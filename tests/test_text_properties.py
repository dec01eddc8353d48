"""Text expressions against a plain-Python model on many generated texts (made up for the test)."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from moodwave.functions import hashtags as H
from moodwave.functions import text as X

PIECES = ["good", "Good", "GOOD", "bad", "covid", "COVID-19", "#covid", "covid19", "postcovid", "(covid)",
          "covid's", "_covid", "#A", "#a", "#A,", "#", "##", "é", "café", "naïve", "x1", "!", "well-made",
          "don't", "😀", "👍🏽", "\n", "\t", "\r", " ", "  ", "#b\n", "\n#c", "a", "zz", "Ñ", "ß", "dziękuję"]


def _texts(n=3000, seed=7):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        k = rnd.randint(0, 12)
        out.append("".join(rnd.choice(PIECES) + rnd.choice([" ", "", " ", "  "]) for _ in range(k)))
    return out


def _dominant(tags):
    if not tags:
        return None
    counts = Counter(tags)
    best = max(counts.values())
    return next(t for t in tags if counts[t] == best)


def _keyword(text):
    return re.search(r"(?<![A-Za-z0-9_])[Cc][Oo][Vv][Ii][Dd](?![A-Za-z0-9_])", text) is not None


def test_text_functions_match_python_model(spark):
    texts = _texts()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    tags = H.extract_hashtags("text")
    rows = df.select(
        "i", X.tokens("text").alias("tokens"), X.extract_words("text").alias("words"),
        X.alphabetic_tokens("text").alias("alpha"), tags.alias("tags"),
        X.mentions_keyword("text", ["COVID"]).alias("kw"), X.has_hashtag("text").alias("has"),
        X.text_preview("text").alias("preview"),
    ).select("*", H.dominant_of(F.col("tags")).alias("dom")).collect()
    for r in rows:
        text = texts[r["i"]]
        tokens = text.split(" ")
        assert r["tokens"] == tokens
        assert r["words"] == [t.lower() for t in tokens if re.fullmatch(r"[a-z]+", t.lower())]
        assert r["alpha"] == [t for t in tokens if re.fullmatch(r"[a-z]+", t)]
        expected_tags = [t for t in tokens if t.startswith("#")]
        assert r["tags"] == expected_tags
        assert r["has"] == bool(expected_tags)
        assert r["dom"] == _dominant(expected_tags)
        assert r["kw"] == _keyword(text)
        assert r["preview"] == text.split("\n")[0][:144] + "..."
