"""Byte-pair encoding and decoding of texts that arrive in blocks, in constant memory.

The encoder emits tokens once no later text can change them:

* a word is final when the white space after it has begun;
* within a long run without white space, a split is final once it lies further back than any
  split alternative or special token reaches;
* within one long piece, the merge list bounds how far ahead a token can be decided. A token
  is at most `longest` bytes, so every later token attaches to one of the last `longest` positions;
  where the encodings that end there share a boundary, all before it is final.

The decoder turns bytes into text with an incremental UTF-8 machine that holds at most three bytes.
"""

from __future__ import annotations

import codecs
import hashlib
from array import array
from collections.abc import Iterable, Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwave.llm import tables
from moodwave.llm.vocabulary import SPACE, Encoder, encoder, tokenizer_file

BLOCK = 65_536
# A run without white space that is longer than this goes through the merge transducer.
LONG = 4_096
LAST_WORD_END = regex.compile(rf"(?r)(?<=[^{SPACE}])(?=[{SPACE}])")
# How a piece of one kind of characters goes on.
RUNS = [regex.compile(pattern) for pattern in (r"\p{L}+", r"\p{N}+", r"[^\s\p{L}\p{N}]+", r"\s+(?!\S)")]


class MergeTransducer:
    """Encodes one piece, fed letter by letter in the vocabulary's byte alphabet."""

    def __init__(self, own: Encoder):
        self.model = own.model
        self.ids = own.tokenizer.get_vocab(with_added_tokens=False)
        self.longest = max(map(len, self.ids))
        self.text = ""
        self.before = ""
        # last[k]: where the last token of the encoding of text[:k] starts.
        self.last = [0]
        self.pairs: dict[tuple[str, str], bool] = {}

    def adjoin(self, left: str, right: str) -> bool:
        """Whether two tokens can stand side by side: merging their joined text gives them back."""
        if (left, right) not in self.pairs:
            self.pairs[left, right] = [token.value for token in self.model.tokenize(left + right)] == [left, right]
        return self.pairs[left, right]

    def feed(self, text: str) -> list[int]:
        """Ids that have become final."""
        for letter in text:
            self.text += letter
            end = len(self.text)
            for start in range(max(0, end - self.longest), end):
                token = self.text[start:end]
                before = self.text[self.last[start]:start] or self.before
                if token in self.ids and (not before or self.adjoin(before, token)):
                    self.last.append(start)
                    break
        shared = set(self.boundaries(len(self.text)))
        for end in range(max(0, len(self.text) - self.longest), len(self.text)):
            shared &= set(self.boundaries(end))
        return self.emit(max(shared, default=0))

    def boundaries(self, end: int) -> list[int]:
        """Token boundaries of the encoding of text[:end], its end included."""
        found = [end]
        while end:
            end = self.last[end]
            found.append(end)
        return found

    def emit(self, end: int) -> list[int]:
        places = self.boundaries(end)[::-1]
        ids = [self.ids[self.text[a:b]] for a, b in zip(places, places[1:])]
        if ids:
            self.before = self.text[places[-2]:end]
        self.text = self.text[end:]
        self.last = [max(0, start - end) for start in self.last[end:]]
        return ids

    def finish(self) -> list[int]:
        """The remaining ids."""
        return self.emit(len(self.text))


class StreamEncoder:
    """Encodes a text fed in blocks; the ids of all calls together are those of the whole text."""

    def __init__(self, own: Encoder):
        self.own = own
        self.tail = ""
        self.reach = max([3, *(len(token.content) for token in own.tokenizer.get_added_tokens_decoder().values())])
        self.merging: tuple[regex.Pattern, MergeTransducer] | None = None

    def feed(self, text: str) -> bytes:
        """Ids that have become final, four bytes each."""
        self.tail += text
        done = b""
        if end := LAST_WORD_END.search(self.tail):
            rest, self.tail = self.tail[end.start():], self.tail[:end.start()]
            done, self.tail = self.finish(), rest
        return done + self.long_run() if len(self.tail) > LONG else done

    def long_run(self) -> bytes:
        """Final ids of a long tail that no white space ends."""
        done = b""
        while special := self.own.special.search(self.tail):
            rest, self.tail = self.tail[special.end():], self.tail[:special.start()]
            done += self.finish() + self.own.encode(special.group())
            self.tail = rest
        while len(self.tail) > self.reach:
            final = len(self.tail) - self.reach
            if self.merging:
                run, merge = self.merging
                found = run.match(self.tail)
                end = min(found.end(), final) if found else 0
                done += array("I", merge.feed(self.tail[:end].encode().decode("latin-1").translate(self.own.letters))).tobytes()
                if end == final:
                    self.tail = self.tail[end:]
                    break
                done += array("I", merge.finish()).tobytes()
                self.merging = None
            else:
                end = self.own.split.match(self.tail).end()
                if end > final:
                    if end <= LONG:
                        break
                    self.merging = next(run for run in RUNS if run.match(self.tail, 1)), MergeTransducer(self.own)
                    end = 1
                    self.merging[1].feed(self.tail[:1].encode().decode("latin-1").translate(self.own.letters))
                else:
                    done += self.own.piece(self.tail[:end])
            self.tail = self.tail[end:]
        return done

    def finish(self) -> bytes:
        """Ids of what is left when the text ends."""
        done = b""
        if self.merging:
            run, merge = self.merging
            # A special token ends the run, even where it consists of the same kind of characters.
            special = self.own.special.search(self.tail)
            found = run.match(self.tail, 0, special.start() if special else len(self.tail))
            end = found.end() if found else 0
            ids = merge.feed(self.tail[:end].encode().decode("latin-1").translate(self.own.letters)) + merge.finish()
            done, self.tail, self.merging = array("I", ids).tobytes(), self.tail[end:], None
        done += self.own.encode(self.tail)
        self.tail = ""
        return done


def encode_blocks(own: Encoder, blocks: Iterable[str]) -> Iterator[array]:
    """Ids of a text that arrives in blocks, as they become final."""
    stream = StreamEncoder(own)
    for block in blocks:
        yield array("I", stream.feed(block))
    yield array("I", stream.finish())


def token_bytes(own: Encoder) -> dict[int, bytes]:
    """The bytes of each id; a special token's are its text's."""
    byte_of = {letter: byte for byte, letter in own.letters.items()}
    table = {}
    for token, number in own.tokenizer.get_vocab(with_added_tokens=True).items():
        known = all(letter in byte_of for letter in token)
        table[number] = bytes(byte_of[letter] for letter in token) if known else token.encode()
    return table


def decode_blocks(table: dict[int, bytes], ids: Iterable[array]) -> Iterator[str]:
    """Text of ids that arrive in blocks; bytes that are no UTF-8 become U+FFFD."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for block in ids:
        yield machine.decode(b"".join(map(table.__getitem__, block)))
    yield machine.decode(b"", final=True)


def round_trip(text: Column, path: str) -> Column:
    """Struct of n_tokens, ids_sha256 (decimal ids joined by commas) and decoded_sha256 of a text column; null counts as empty."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = encoder(path)
        table = token_bytes(own)
        decimal = {number: str(number) for number in table}

        def digest(whole: str | None) -> tuple[int, str, str]:
            tokens, ids, decoded = 0, hashlib.sha256(), hashlib.sha256()

            def watched() -> Iterator[array]:
                nonlocal tokens
                for block in encode_blocks(own, (whole[k:k + BLOCK] for k in range(0, len(whole), BLOCK))):
                    if block:
                        ids.update(("," if tokens else "").encode() + ",".join(map(decimal.__getitem__, block)).encode())
                        tokens += len(block)
                        yield block

            whole = whole or ""
            for part in decode_blocks(table, watched()):
                decoded.update(part.encode())
            return tokens, ids.hexdigest(), decoded.hexdigest()

        for texts in batches:
            yield pd.DataFrame([digest(whole) for whole in texts], columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)


def document_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to byte-level tokens and decoded again, as digests."""
    return (tables.documents(spark, data_dir)
            .select("doc_id", round_trip(F.col("text"), tokenizer_file("byte_bpe_50k.json")).alias("x")).select("doc_id", "x.*"))
