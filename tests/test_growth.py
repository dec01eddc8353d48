"""Leanings of unlisted words against the dense linear equations. The posts are made up for the test."""

import random
from collections import defaultdict

import numpy as np
import pytest

from moodwave.functions.lexicon import LexiconSets
from moodwave.operators import growth as G
from moodwave.session import new_run_dir
from moodwave.sources.lexicon import lexicon_scan
from tests.fixtures import posts_df, word_lists_df

POLARITY = {"en": {"good": 1, "great": 1, "love": 1, "mixed": 1, "bad": -1, "sick": -1}, "it": {"buono": 1, "felice": 1, "male": -1}}
STOP = {"en": {"the", "is", "like", "not"}, "it": {"il", "non"}}


def solved(posts):
    """n_posts and leaning per unlisted word, by one equation per word."""
    held = defaultdict(list)
    for _, _, lang, text in posts:
        if text and lang in POLARITY:
            own = {(lang, word) for word in text.lower().split() if word.isalpha() and word not in STOP[lang]}
            for word in own:
                held[word].append(own)
    at = {word: k for k, word in enumerate(held)}
    left, right = np.eye(len(at)), np.zeros(len(at))
    for word, k in at.items():
        polarity = POLARITY[word[0]].get(word[1], 0)
        right[k] = 0.075 if not polarity else polarity == 1
        if not polarity:
            for own in held[word]:
                for other in own:
                    left[k, at[other]] -= 0.85 / len(held[word]) / len(own)
    values = np.linalg.solve(left, right)
    return {word: (len(held[word]), values[k]) for word, k in at.items() if not POLARITY[word[0]].get(word[1])}


@pytest.fixture(scope="module")
def sets(spark):
    return LexiconSets.load(lexicon_scan(word_lists_df(spark)))


@pytest.mark.parametrize("seed", [1, 2])
def test_leanings_solve_the_equations(spark, sets, seed):
    """Hot words, chains to a listed word, words linked to none, copies, stop words, null texts and other languages."""
    rnd = random.Random(seed)
    words = [f"w{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(80)]
    texts = [" ".join(rnd.choice(words[:rnd.choice([3, 80])]) for _ in range(rnd.randrange(1, 7))) + rnd.choice(["", "", " good", " bad", " the Sick"])
             for _ in range(200)]
    texts += ["good chaina", *(f"chain{chr(97 + k)} chain{chr(98 + k)}" for k in range(20)), "alone apart", "apart alone", "good", "the", "", None]
    posts = [(k, k, "it" if k % 5 == 0 else "en", text) for k, text in enumerate(texts + texts[:30])] + [(5000, 1, "de", "gut good"), (5001, 1, None, "good")]
    frame = posts_df(spark, posts)
    got = G.leanings(G.word_sets(frame.unionByName(frame), sets), sets, new_run_dir(spark, "growth")).collect()
    want = solved(posts)
    assert {(row["lang"], row["word"]): row["n_posts"] for row in got} == {word: n for word, (n, _) in want.items()}
    assert {(row["lang"], row["word"]): row["leaning"] for row in got} == pytest.approx({word: value for word, (_, value) in want.items()}, rel=1e-3)
    assert want["en", "alone"][1] == pytest.approx(0.5)


def test_no_posts(spark, sets):
    assert G.leanings(G.word_sets(posts_df(spark, []), sets), sets, new_run_dir(spark, "growth")).count() == 0
