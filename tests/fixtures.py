"""Small hand-built inputs with known results. All text and word lists are made up for the tests."""

from __future__ import annotations

import datetime as dt

from moodwave.sources import tables

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)

# (kind, label) -> entries; the pt lists carry the br label like real files.
WORD_FILES = {
    ("stop", "en"): ["the", "is", "like", "not"],
    ("pos", "en"): ["good", "great", "love", "like", "mixed", "well-made"],
    ("neg", "en"): ["bad", "sick", "mixed"],
    ("stop", "it"): ["il", "non"],
    ("pos", "it"): ["buono", "felice", "abilità"],
    ("neg", "it"): ["male"],
    ("stop", "br"): ["o", "muito"],
    ("pos", "br"): ["bom", "feliz", "muito"],
    ("neg", "br"): ["ruim"],
}

# post_id, seconds after T0, lang, text, expected score (None: not scored), expected hashtag, kept
POSTS = [
    (1, 0, "en", "Good good day #A", 2, "#A", True),
    (2, 1, "en", "great love #A", 2, "#A", True),
    (3, 2, "en", "the BAD news #b #A #A", -1, "#A", True),
    (4, 3, "en", "good bad #A", 0, "#A", False),
    (5, 4, "en", "good day", 1, None, False),
    (6, 4, "en", "good! well-made #A", 0, "#A", False),
    (7, 4, "en", "like the #A", 0, "#A", False),
    (8, 5, "en", "not good #b #A", 1, "#b", True),
    (9, 6, "en", "mixed #a", 1, "#a", True),
    (10, 7, "en", "good\n #A", 0, "#A", False),
    (11, 8, "en", "good day\n#A", 1, None, False),
    (12, 9, "en", "sick  #A,", -1, "#A,", True),
    (13, 9, "en", "good #", 1, "#", True),
    (14, 10, "it", "buono abilità #A", 1, "#A", True),
    (15, 60, "pt", "muito ruim #A", -1, "#A", True),
    (16, 11, "de", "good #A", None, None, False),
    (17, 12, None, "good #A", None, None, False),
    (18, 13, "en", None, None, None, False),
    (19, 14, "en", "", 0, None, False),
]

# Expected summary for 60 s windows sliding 5 s: lang, window ends (seconds), n_groups, score_sum, n_posts, weighted.
SUMMARY = [
    ("en", [5], 2, 1, 3, 3),
    ("en", range(10, 61, 5), 6, 3, 7, 5),
    ("en", [65], 4, 2, 4, 2),
    ("it", range(15, 71, 5), 1, 1, 1, 1),
    ("pt", range(65, 121, 5), 1, -1, 1, -1),
]


def word_lists_df(spark, files=WORD_FILES):
    rows = [(f"{kind}-words-{label}.dat", i + 1, e) for (kind, label), entries in files.items()
            for i, e in enumerate(entries)]
    return spark.createDataFrame(rows, tables.WORD_LISTS)


def posts_df(spark, posts=POSTS):
    rows = [(pid, T0 + dt.timedelta(seconds=t), T0 + dt.timedelta(seconds=t), lang, text, 1, None, None, None, None, None)
            for pid, t, lang, text, *_ in posts]
    return spark.createDataFrame(rows, tables.POSTS)
