"""Whole-text encoding with a tokenizer file, each distinct word encoded once per Python worker.

Both kinds of files used here (byte-level pieces with a leading space, words with an end mark) cut
a text before every run of white space, and no token crosses such a cut. So a text's ids
are its words' ids in a row, and natural text repeats its words.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import regex
from tokenizers import Tokenizer

# White space as the tokenizers library sees it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
UNIT = re.compile(rf"[{SPACE}]*+[^{SPACE}]++|[{SPACE}]++")
# White space next to white space, or at either end.
RUN = re.compile(rf"[{SPACE}][{SPACE}]|\A[{SPACE}]|[{SPACE}]\Z")
# Words on which Python's and the library's Unicode rules certainly agree, the second kind without a split inside.
PLAIN = re.compile(r"[ \n]?[!-~À-ÖØ-öø-ÿ]+")
SIMPLE = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,!?]*)")
# How byte-level tokenizers split a text that names no pattern of its own.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
KNOWN_WORDS = 800_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in shown]
    letters = {byte: chr(byte) for byte in shown} | {byte: chr(256 + k) for k, byte in enumerate(hidden)}
    return [letters[byte] for byte in range(256)]


class Words(dict):
    """Ids of words, each found once; lead stands before every word."""

    def __init__(self, find: Callable[[str], bytes], lead: str = ""):
        super().__init__()
        self.find, self.lead = find, lead

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        ids = self[word] = self.find(word if word[:1] == "\n" else self.lead + word)
        return ids


class Encoder:
    """Encodes whole texts to ids, each a little-endian unsigned 32-bit integer."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        settings = json.loads(self.tokenizer.to_str())
        self.special = regex.compile("|".join(regex.escape(token["content"]) for token in settings["added_tokens"]) or r"(?!)")
        self.lower = "Lowercase" in json.dumps(settings["normalizer"])
        steps = settings["pre_tokenizer"].get("pretokenizers", [settings["pre_tokenizer"]])
        patterns = [step["pattern"]["Regex"] for step in steps if step["type"] == "Split"]
        self.split = regex.compile(patterns[0] if patterns else BYTE_LEVEL)
        self.letters = str.maketrans(dict(enumerate(byte_letters())))
        self.pieces = Words(self.piece)
        self.after_space = Words(self.unit, " ")
        self.units = Words(self.unit)

    def piece(self, text: str) -> bytes:
        """Ids of a piece that the tokenizer does not split before merging."""
        mapped = text if text.isascii() and text.isalpha() else text.encode().decode("latin-1").translate(self.letters)
        return array("I", [token.id for token in self.model.tokenize(mapped)]).tobytes()

    def unit(self, text: str) -> bytes:
        """Ids of one word with the white space before it; by the library's full path wherever its own rules could matter."""
        if self.lower:
            text = text.lstrip(" \n")
        if found := SIMPLE.fullmatch(text):
            word, marks = found.groups()
            return self.pieces[word.lower() if self.lower else word] + (self.pieces[marks] if marks else b"")
        if not PLAIN.fullmatch(text) or self.special.search(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.piece, self.split.findall(text.lower() if self.lower else text)))

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; none for null."""
        if not text:
            return b""
        if RUN.search(text):
            return b"".join(map(self.units.__getitem__, UNIT.findall(text)))
        first, *words = text.replace("\n", " \n").split(" ")
        return self.units[first] + b"".join(map(self.after_space.__getitem__, words))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """This Python process's encoder for a tokenizer file; its word tables hold at most KNOWN_WORDS words each."""
    return Encoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in folder, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
