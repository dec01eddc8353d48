"""Files of token ids: exact round trips and keyed access. All texts are made up for the tests."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from moodwave.llm import token_files
from moodwave.llm.vocabulary import tokenizer_file
from moodwave.session import new_run_dir

PATH_NAME = "word_bpe_49k.json"


def expected(texts):
    """(doc_id, start, n_tokens, ids_crc32) in order, by the library itself."""
    own, at = Tokenizer.from_file(tokenizer_file(PATH_NAME)), 0
    for doc_id, text in texts:
        ids = np.array(own.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        yield doc_id, at, len(ids), zlib.crc32(ids.tobytes())
        at += len(ids)


@pytest.mark.parametrize("file_ids", [40, 1 << 22])
def test_documents_come_back_by_key(spark, monkeypatch, file_ids):
    monkeypatch.setattr(token_files, "FILE_IDS", file_ids)
    texts = [(None, "no id"), (-5, "a negative id"), *((k, f"text number {k} " * (k % 7)) for k in range(3, 200)), (500, None), (501, ""), (502, "x<|endoftext|>y "),
             (503, "long " * 5_000), (900, "same id"), (900, "same id"), (1 << 62, "last")]
    docs = spark.createDataFrame([(key, text, "clash") for key, text in reversed(texts)], "doc_id long, text string, ids string")
    folder = new_run_dir(spark, "ids")
    token_files.write_files(docs, tokenizer_file(PATH_NAME), folder)
    got = sorted(map(tuple, token_files.located(token_files.read_files(spark, folder)).collect()), key=lambda row: row[1])
    assert got == list(expected(texts))


def test_an_empty_table_gives_no_documents(spark):
    folder = new_run_dir(spark, "ids")
    token_files.write_files(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file(PATH_NAME), folder)
    assert token_files.located(token_files.read_files(spark, folder)).count() == 0


def test_index_is_minimal_and_turns_other_keys_away():
    keys = sorted(set(np.random.default_rng(1).integers(-1 << 62, 1 << 62, 5_000).tolist()))
    documents = [np.array([k % 60_000, 1], "<u2") for k in range(len(keys))]
    own = token_files.TokenFile.opened(token_files.TokenFile.packed(3, keys, documents) + b"\n")
    slots = own.index.slots(np.array(keys, np.int64).view(np.uint64))
    assert sorted(slots) == list(range(len(keys)))
    assert own.find(np.array(keys)).tolist() == list(range(len(keys)))
    assert own.document(17).tolist() == [17, 1]
    others = np.array(keys) + 1
    assert (own.find(others[~np.isin(others, keys)]) == -1).all()
