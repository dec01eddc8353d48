"""Lexicon lookups as native expressions.

The word lists do not grow with the feed. All their matchable entries are loaded once and shipped
inside the plan as hash sets (Spark turns a long `isin` into an `InSet`), so scoring is a narrow,
shuffle-free projection. Callers who keep their lists as a distributed table can join it instead, with
`moodwave.operators.lexicon_join`.

Only entries made of a-z can ever equal a word, so the sets hold only those.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwave.functions.text import WORD_PIECE

MATCHABLE = r"\A[a-z]+\z"


@dataclass(frozen=True)
class LexiconSets:
    """Per-language stop, positive and negative sets of matchable words."""

    stop: dict[str, frozenset[str]] = field(default_factory=dict)
    pos: dict[str, frozenset[str]] = field(default_factory=dict)
    neg: dict[str, frozenset[str]] = field(default_factory=dict)
    _cache: dict = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def load(cls, lexicon: DataFrame) -> "LexiconSets":
        """Load all matchable entries of a (lang, kind, word) lexicon."""
        rows = lexicon.where(F.col("word").rlike(MATCHABLE)).select("lang", "kind", "word").distinct().collect()
        sets: dict[str, dict[str, set[str]]] = {"stop": {}, "pos": {}, "neg": {}}
        for lang, kind, word in rows:
            if kind in sets:
                sets[kind].setdefault(lang, set()).add(word)
        return cls(**{k: {lang: frozenset(ws) for lang, ws in v.items()} for k, v in sets.items()})

    @property
    def languages(self) -> list[str]:
        return sorted(set(self.stop) | set(self.pos) | set(self.neg))

    # The expressions are written as SQL text: the sets go to the JVM as one
    # string instead of one call per word. Set members are a-z only, so they
    # are valid SQL string literals as they are.

    def _in(self, kind: str, code: str, w: str) -> str | None:
        words = getattr(self, kind).get(code)
        if not words:
            return None
        return f"{w} IN (" + ", ".join(f"'{x}'" for x in sorted(words)) + ")"

    def _polarity_in(self, code: str, w: str) -> str:
        is_pos, is_neg = self._in("pos", code, w), self._in("neg", code, w)
        arms = ([f"WHEN {is_pos} THEN 1"] if is_pos else []) + ([f"WHEN {is_neg} THEN -1"] if is_neg else [])
        return f"CASE {' '.join(arms)} ELSE 0 END" if arms else "0"

    def _per_language(self, lang: str, make, default: str) -> str:
        arms = []
        for code in self.languages:
            branch = make(code)
            if branch is not None:
                arms.append(f"WHEN {lang} = '{_sql_str(code)}' THEN {branch}")
        return f"CASE {' '.join(arms)} ELSE {default} END" if arms else default

    def _expr(self, key: tuple, build) -> Column:
        """The parsed expression for key, parsed once: the SQL text can be long."""
        if key not in self._cache:
            self._cache[key] = F.expr(build())
        return self._cache[key]

    def polarity(self, lang: str, word: str) -> Column:
        """+1 if the word is positive, else -1 if negative, else 0 (stop words not considered).

        lang and word are column names.
        """
        lang, word = _ident(lang), _ident(word)
        return self._expr(("polarity", lang, word), lambda: (
            f"CAST({self._per_language(lang, lambda c: self._polarity_in(c, word), '0')} AS INT)"))

    def meaningful_words(self, lang: str, text: str) -> Column:
        """The text's words minus the language's stop words, order and repeats kept.

        lang and text are column names.
        """
        lang, words = _ident(lang), _words_sql(_ident(text))

        def make(code: str) -> str | None:
            is_stop = self._in("stop", code, "w")
            return f"filter({words}, w -> NOT ({is_stop}))" if is_stop else None

        return self._expr(("meaningful_words", lang, words), lambda: self._per_language(lang, make, words))

    def count_and_score(self, lang: str, text: str) -> Column:
        """One pass over the text's words: struct(n_meaningful int, score int).

        Stop words are skipped; every other word counts once and adds its
        polarity. This gives both the empty-sentence test and the score
        without building the intermediate word list. lang and text are
        column names.
        """
        lang_sql, words = _ident(lang), _words_sql(_ident(text))
        zero = "named_struct('n_meaningful', 0, 'score', 0)"

        def make(code: str) -> str:
            nxt = (f"named_struct('n_meaningful', acc.n_meaningful + 1, "
                   f"'score', acc.score + {self._polarity_in(code, 'w')})")
            is_stop = self._in("stop", code, "w")
            body = f"CASE WHEN {is_stop} THEN acc ELSE {nxt} END" if is_stop else nxt
            return f"aggregate({words}, {zero}, (acc, w) -> {body})"

        generic = f"named_struct('n_meaningful', size({words}), 'score', 0)"
        return self._expr(("count_and_score", lang_sql, words),
                          lambda: self._per_language(lang_sql, make, generic))


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_str(value: str) -> str:
    return value.replace("\\", "\\\\").replace("'", "\\'")


def _words_sql(text: str) -> str:
    """SQL form of moodwave.functions.text.extract_words."""
    return f"regexp_extract_all(lower({text}), '{WORD_PIECE}', 0)"
