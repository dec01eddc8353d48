"""Column expressions over post text.

All of these are built-in Spark expressions, evaluated in the JVM; none needs
a Python worker. Tokens are pieces of the text cut at the U+0020 space only:
newlines and tabs stay inside tokens, and empty pieces are kept.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A piece of the lower-cased text that is made of a-z only and is delimited by
# spaces or the ends of the text: exactly the tokens that survive lower-casing
# and the letters-only test.
WORD_PIECE = r"(?<![^ ])[a-z]+(?![^ ])"

# The report's time stamp: two-digit year, 12-hour clock, no AM/PM marker.
REPORT_TIME_PATTERN = "yy-MM-dd hh:mm:ss"

PREVIEW_CHARS = 144


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: str | Column) -> Column:
    """The text cut at every space; empty pieces kept."""
    return F.split(col(text), " ", -1)


def lowercase_tokens(text: str | Column) -> Column:
    return F.transform(tokens(text), lambda t: F.lower(t))


def alphabetic_tokens(text: str | Column) -> Column:
    """Raw tokens made of one or more of a-z, case not folded."""
    return F.regexp_extract_all(col(text), F.lit(WORD_PIECE), 0)


def extract_words(text: str | Column) -> Column:
    """Lower-cased tokens made of one or more of a-z, in order, repeats kept.

    Lower-casing the whole text and then taking space-delimited a-z pieces is
    the same as lower-casing each token and testing it, because lower-casing
    never creates or removes a space.
    """
    return F.regexp_extract_all(F.lower(col(text)), F.lit(WORD_PIECE), 0)


def keyword_pattern(keywords: Sequence[str]) -> str:
    """Java regex: any keyword, ASCII case ignored, not glued to [A-Za-z0-9_]."""
    alts = "|".join(re.escape(k) for k in keywords)
    return rf"(?i)(?<![a-z0-9_])(?:{alts})(?![a-z0-9_])"


def mentions_keyword(text: str | Column, keywords: Sequence[str]) -> Column:
    """Whether the text mentions any keyword; an empty keyword list tracks everything."""
    if not keywords:
        return col(text).isNotNull()
    return col(text).rlike(keyword_pattern(keywords))


def has_hashtag(text: str | Column) -> Column:
    """Cheap test that some space-separated piece starts with '#'."""
    t = col(text)
    return t.startswith("#") | t.contains(" #")


def strip_newlines(text: str | Column) -> Column:
    return F.regexp_replace(col(text), "\n", "")


def text_preview(text: str | Column, length: int = PREVIEW_CHARS) -> Column:
    """First line, cut to `length` code points, then '...' (always)."""
    first_line = F.substring_index(col(text), "\n", 1)
    return F.concat(F.substring(first_line, 1, length), F.lit("..."))


def padded_score(score: str | Column) -> Column:
    """Score right-aligned in a field at least two characters wide."""
    return F.format_string("%2d", col(score))


def scored_preview(score: str | Column, text: str | Column) -> Column:
    return F.concat(F.lit("[ "), padded_score(score), F.lit(" ] "), text_preview(text))


def report_time(ts: str | Column) -> Column:
    return F.date_format(col(ts), REPORT_TIME_PATTERN)
