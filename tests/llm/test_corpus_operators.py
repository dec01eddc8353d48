"""Corpus operators against brute-force versions, exact round trips and labelled texts.

All texts and labels here are made up for the tests.
"""

import hashlib
import math
import os
import random
import time
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from moodwave.llm import (fingerprints, language, main_text, near_duplicates, packing, perplexity, shards, shingles,
                          token_counts, toxicity, transducer, word_pairs)
from moodwave.llm.vocabulary import encoder, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, shard string, score double"
ODD = [None, "", " \n\t", "one", "Two words", "a  b\n\n c \xa0 d ", "x<|endoftext|> y", "日本語 テスト", "it's 12345 ½ \x1c!", "q" * 9000,
       "same text here and there", "same text here and there"]


def prose(seed: int, words: int, letters: str = "etaoinshr") -> str:
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice(letters) for _ in range(rnd.randint(2, 7))) for _ in range(words))


def table(spark, texts, langs=None):
    rows = [(k, text, (langs or [None] * len(texts))[k], "clash", 0.5) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def edited(text: str, seed: int, changes: int) -> str:
    rnd, words = random.Random(seed), text.split()
    for _ in range(changes):
        words[rnd.randrange(len(words))] = f"new{rnd.random()}"
    return " ".join(words)


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, words, percent):
    texts = list(ODD)
    for base in range(12):
        text = prose(base, (8, 9, 12, 25, 60, 200)[base % 6])
        texts += [text, text, *(edited(text, seed, seed % 5) for seed in range(12)), text + " tail", text.upper()]
    passage = prose(99, 50)
    texts += [f"{passage} {prose(100 + k, 6 + k)}" for k in range(30)]
    sets = []
    for text in texts:
        found = (text or "").encode().lower().split()
        size = min(words, len(found))
        sets.append({tuple(found[k:k + size]) for k in range(len(found) - size + 1)} if found else set())
    parent = list(range(len(sets)))

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    got = near_duplicates.group_near_duplicates(table(spark, texts), words, percent).collect()
    assert {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in got} == {
        k: (len(one), root(k)) for k, one in enumerate(sets)}


def test_near_links_match_all_pairs_and_blocks(spark, monkeypatch):
    base = prose(5, 80)
    sets = [shingles.shingle_set(edited(base, seed, seed % 6), 3) for seed in range(60)]
    expected = {(a, b) for a in range(60) for b in range(a) if (lambda s, u: 100 * s >= 90 * u)(*shingles.jaccard(sets[a], sets[b]))}

    def groups(links):
        group = list(range(60))
        for a, b in links:
            group = [group[b] if g == group[a] else g for g in group]
        return {tuple(k for k in range(60) if group[k] == g) for g in set(group)}

    assert groups(near_duplicates.near_links(sets, 90)) == groups(expected)
    monkeypatch.setattr(near_duplicates, "REGION", 7)
    members = near_duplicates.units(spark.createDataFrame([(1, k) for k in range(60)], "pivot long, doc_id long"))
    packed = spark.createDataFrame([(k, bytearray(near_duplicates.packed(one))) for k, one in enumerate(sets)], "doc_id long, shingles binary")
    links = near_duplicates.join_units(members.join(packed, "doc_id"), 90).collect()
    assert groups([(row["a"], row["b"]) for row in links]) == groups(expected)


@pytest.mark.parametrize("bits", [1 << 6, 1 << 27])
def test_sifting_keeps_every_wanted_document(spark, monkeypatch, bits):
    monkeypatch.setattr(near_duplicates, "SIEVE_BITS", bits)
    docs = spark.range(-2_000, 20_000).withColumnRenamed("id", "doc_id")
    wanted = docs.where("doc_id % 37 = 0")
    left = near_duplicates.sifted(docs, wanted)
    assert wanted.exceptAll(left).count() == 0
    assert left.count() == docs.count() if bits == 1 << 6 else left.count() < 2 * 22_000 / 37 + 2_000


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_and_windows_equal_the_library(name):
    own, library = encoder(tokenizer_file(name)), Tokenizer.from_file(tokenizer_file(name))
    for text in [text for text in ODD if text] + [prose(1, 300, "abcdé.,'s1 ")]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids
        windows = token_counts.resynchronised(own.tokenizer, text, token_counts.Options(window=100, overlap=20))
        assert [token for part in windows for token in part] == ids


def test_token_counts_of_a_table(spark):
    path = tokenizer_file("word_bpe_49k.json")
    texts = [*ODD, prose(2, 400)]
    library = Tokenizer.from_file(path)
    got = table(spark, texts).select(token_counts.count_tokens("text", path, token_counts.Options(window=500, overlap=50)).alias("n")).collect()
    assert [row["n"] for row in got] == [len(library.encode(text or "", add_special_tokens=False).ids) for text in texts]


@pytest.mark.parametrize("block", [700, 5_000, transducer.BLOCK])
def test_special_tokens_end_long_runs(block):
    own, library = encoder(tokenizer_file("byte_bpe_50k.json")), Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    special, rnd = "<|endoftext|>", random.Random(block)
    texts = ["." * 65_540 + special, "<|" * 5_000 + special + "aa<"]
    texts += ["".join(rnd.choice([".", "<|", "a", "é", "1", " ", "\n", "日", special, special[:7], special[3:]]) * rnd.choice([1, 2, 900, 4_100])
                      for _ in range(rnd.randint(1, 6))) for _ in range(25)]
    for text in texts:
        ids = [token for part in transducer.encode_blocks(own, (text[k:k + block] for k in range(0, len(text), block))) for token in part]
        assert ids == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("block", [700, 5_000, 100_000])
def test_streamed_encoding_and_decoding(block):
    own = encoder(tokenizer_file("byte_bpe_50k.json"))
    texts = [prose(3, 1, "etaoin") * 1500, "the" * 2000 + "!" * 5000 + "'s" + "é" * 4500, " " * 5000 + "x" + "\n" * 4200 + " y",
             "ab<|endoftext|>" * 600, "-" * 5000 + "<|endoftext|>" + "=" * 4300, *[text for text in ODD if text]]
    for text in texts:
        ids = own.tokenizer.encode(text, add_special_tokens=False).ids
        blocks = [text[k:k + block] for k in range(0, len(text), block)]
        got = list(transducer.encode_blocks(own, blocks))
        assert [token for part in got for token in part] == ids
        decoded = "".join(transducer.decode_blocks(transducer.token_bytes(own), got))
        assert decoded == own.tokenizer.decode(ids, skip_special_tokens=False) == text
    assert "".join(transducer.decode_blocks({0: b"\xe2\x82", 1: b"\xac", 2: b"\xff"}, [[0], [1], [2, 0]])) == "€��"


def test_packing_keeps_every_token_gapless_in_few_sequences(spark):
    path = tokenizer_file("word_bpe_49k.json")
    texts = [*ODD, *(prose(k, 5 + 7 * (k % 40)) for k in range(150))]
    rows = packing.pack(table(spark, texts), path, 512).collect()
    own = encoder(path)
    sequences, documents = {}, {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
        documents.setdefault(row["doc_id"], {})[row["piece"]] = row
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 512
    for k, text in enumerate(texts):
        ids = own.encode(text) + (1).to_bytes(4, "little")
        for piece, start in enumerate(range(0, len(ids) // 4, 512)):
            row = documents[k][piece]
            assert (row["start"], row["ids_crc32"]) == (start, zlib.crc32(ids[4 * start:4 * (start + 512)]))
    total = sum(row["length"] for row in rows)
    assert len(sequences) <= 1.02 * -(-total // 512) + 1


def test_shards_are_even_and_mostly_stay(spark):
    docs = table(spark, [str(k) for k in range(3_000)]).select("doc_id", "text", "shard")
    before = {row["doc_id"]: row for row in shards.shard(docs, 10).collect()}
    slots = {}
    for row in before.values():
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert len(slots) == 10 and all(sorted(own) == list(range(300)) for own in slots.values())
    after = {row["doc_id"]: row["shard"] for row in shards.shard(docs, 11).collect()}
    assert sum(after[k] != row["shard"] for k, row in before.items()) < 0.4 * len(before)


def test_fingerprints_estimate_weighted_jaccard(spark):
    texts = [*(text or "" for text in ODD), *(prose(k, 150, "abc") for k in range(20))]
    pairs = [(k, text, text[:len(text) - len(text) // 3] + texts[k - 1][:len(text) // 3]) for k, text in enumerate(texts)]
    prints = [fingerprints.fingerprint_texts(spark.createDataFrame([(pair[0], pair[n]) for pair in pairs], "id long, text string"), ["id"])
              .withColumnRenamed("fingerprint", f"print{n}") for n in (1, 2)]
    near = {row["id"]: row["near"] for row in prints[0].join(prints[1], "id").select("id", fingerprints.likeness("print1", "print2").alias("near")).collect()}
    errors = []
    for k, *both in pairs:
        one, other = ({word: text.encode().split().count(word) for word in text.encode().split()} for text in both)
        if one and other:
            shared = sum(min(one.get(word, 0), other.get(word, 0)) for word in {*one, *other})
            errors.append(near[k] - shared / (sum(one.values()) + sum(other.values()) - shared))
    assert abs(np.mean(errors)) < 0.05 and np.abs(errors).max() < 0.3


def test_quality_counts_and_bands(spark):
    line = "the men saw a ship at sea. "
    texts = [*ODD, *(prose(k, 120) for k in range(60)), " ".join(f"{word}$$$" for word in prose(70, 120).split()),
             "\n".join([line * 3] * 9), f"{line}\n{line}\n\nx # y"]
    rows = sorted(perplexity.judge(table(spark, texts)).collect(), key=lambda row: row["doc_id"])
    assert all(row["kept"] for row in rows[len(ODD):-3])
    assert not rows[-3]["base_failed"] and not rows[-3]["kept"]
    assert rows[-2]["base_failed"] and rows[-2]["n_dup_lines"] == 8 and rows[-2]["n_repeat_words"] == rows[-2]["n_words"]
    assert (rows[-1]["n_words"], rows[-1]["n_symbols"], rows[-1]["n_dup_lines"]) == (17, 1, 1)
    assert not any(row["kept"] for row in rows[:5])


def test_quality_sees_word_choice_and_word_order_in_any_script(spark):
    # Made-up language: each of 60 Cyrillic words is followed by one of six others.
    rnd, words = random.Random(3), list(dict.fromkeys(prose(1, 90, "абвгдеиклмнопрст").split()))[:60]
    follows = {word: rnd.sample(words, 6) for word in words}

    def speech(length):
        said = [rnd.choice(words)]
        while len(said) < length:
            said.append(rnd.choice(follows[said[-1]]))
        return said

    mixed = speech(150)
    rnd.shuffle(mixed)
    junk = " ".join(f"{word} \U0001f600\ufffd" for word in speech(150))
    texts = [*(" ".join(speech(150)) for _ in range(60)), " ".join(mixed), prose(2, 150, "абвгдеиклмнопрст"), junk]
    rows = sorted(perplexity.judge(table(spark, texts)).collect(), key=lambda row: row["doc_id"])
    assert not any(row["base_failed"] for row in rows)
    assert min(row["log_perplexity"] for row in rows[60:]) > 1.3 * max(row["log_perplexity"] for row in rows[:60])
    assert [row["kept"] for row in rows] == [True] * 60 + [False] * 3


def plain_pair_costs(texts: list[list[str]]) -> list[float]:
    """Costs of each text's words under interpolated Kneser-Ney over word pairs, from dictionaries."""
    pairs = [Counter(pairwise(["", *words])) for words in texts]
    others = {pair: n - 1 for pair, n in Counter(pair for own in pairs for pair in own).items()}

    def discounts(counts):
        n = [max(1, sum(count == k for count in counts)) for k in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1])
        return [0, *(max(0.1 * k, min(0.9 * k, k - (k + 1) * y * n[k] / n[k - 1])) for k in (1, 2, 3))]

    cuts, before = discounts(others.values()), dict.fromkeys((word for words in texts for word in words), 0)
    total, left = Counter(), Counter()
    for (first, second), n in others.items():
        before[second] += n > 0
        total[first] += n + 1
        left[first] += n - cuts[min(n, 3)]
    word_cuts, every = discounts(before.values()), max(1, sum(before.values()))
    word_left = {word: n - word_cuts[min(n, 3)] for word, n in before.items()}
    spare = (every - sum(word_left.values())) / len(before)

    def cost(first, second):
        n = others[first, second]
        return -math.log((n - cuts[min(n, 3)] + (total[first] - left[first]) * (word_left[second] + spare) / every) / total[first])

    return [sum(n * cost(*pair) for pair, n in own.items()) for own in pairs]


def test_word_pair_costs_equal_plain_kneser_ney(spark, monkeypatch):
    """Two languages in many small blocks; words repeat, each language's name is a word of the other, and one text has no words."""
    monkeypatch.setattr(word_pairs, "BLOCK_WORDS", 300)
    rnd, words = random.Random(4), [*dict.fromkeys(prose(3, 60).split()), "aa", "bb"]
    texts = [" ".join(rnd.choices(words, range(1, len(words) + 1), k=rnd.randint(1, 90))) for _ in range(80)] + ["the the the the", "..."]
    langs = ["aa" if k % 3 else "bb" for k in range(len(texts))]
    got = {row["doc_id"]: row for row in word_pairs.costs(table(spark, texts, langs), perplexity.WORD).collect()}
    assert len(got) == len(texts) - 1
    for lang in ("aa", "bb"):
        own = [k for k in got if langs[k] == lang]
        assert [got[k]["words"] for k in own] == [len(perplexity.WORD.findall(texts[k])) for k in own]
        assert [got[k]["cost"] for k in own] == pytest.approx(plain_pair_costs([perplexity.WORD.findall(texts[k]) for k in own]), rel=1e-9)


def test_what_moves_to_count_word_pairs_is_smaller_than_the_texts(spark):
    texts = [prose(k, 2_000) for k in range(100)]
    docs = table(spark, texts, ["aa"] * len(texts))
    kept = word_pairs.blocks(docs, perplexity.WORD)
    moved = word_pairs.pair_ranges(kept, word_pairs.LEAST_RANGE_BITS)
    size = moved.selectExpr("sum(length(hashes) + length(counts))").first()[0]
    assert 0 < size < sum(map(len, texts))


def test_toxicity_learns_insults_and_null_texts_score_the_prior(spark):
    texts = [prose(k, 60) + (" vilefool grubworm" if k % 5 == 0 else "") for k in range(300)] + ODD
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(200)] + [(5, 1), (201, None)], "doc_id long, toxic int")
    docs = table(spark, texts)
    model = toxicity.train(docs, labels)
    scores = [row["x"] for row in docs.select(toxicity.score(docs["text"], model).alias("x")).collect()]
    assert [score >= 0.5 for score in scores[200:300]] == [k % 5 == 0 for k in range(200, 300)]
    assert all(0 <= score < 0.5 for score in scores[300:])


def test_language_of_held_out_texts(spark):
    letters = {"aa": "etaoinshr", "bb": "zukwiepfg", "cc": "lmndoarñi"}
    langs = [list(letters)[k % 3] for k in range(90)]
    docs = table(spark, [prose(k, 40, letters[lang]) for k, lang in enumerate(langs)] + ODD, langs + [None] * len(ODD))
    model = language.train(docs.where("doc_id % 4 <> 2"))
    found = docs.select("doc_id", language.score(docs["text"], model).alias("x")).collect()
    assert [row["x"]["lang"] for row in found[:90]] == langs
    assert [row["x"]["lang"] for row in found[90:93]] == ["und"] * 3
    empty = language.train(docs.limit(0))
    assert {row["x"]["lang"] for row in docs.select(language.score(docs["text"], empty).alias("x")).collect()} == {"und"}


def test_cross_parsing_counts_longest_pieces():
    parser = language.Parser.of("abcab", {"a": 1, "b": 2, "c": 3})
    letters = np.array([1, 2, 3, 1, 2, 2, 3, 0, 1], np.uint16)  # abcab | bc | ?a
    assert parser.pieces(letters, np.array([0]), np.array([9])).tolist() == [3]


def test_main_text_of_layouts():
    model = main_text.TreeModel.of(main_text.training_pages())
    page = ("<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=x>Home</a></li></ul></nav><div class='cookie'>We use cookies</div>"
            "<article><h1>Title &amp; more</h1><p>First <b>par</b>agraph  with\nwords that go on for a good while to say something.<p>Second<br>part.</p>"
            "</article><section class=comments><p>I liked this one a lot, thank you.</p></section><aside><p>About us</p></aside><footer>(c)</footer><script>x<y</script>")
    assert main_text.extract(page, model) == (
        "Title & more First paragraph with words that go on for a good while to say something. Second part.")
    assert [main_text.extract(odd, model) for odd in (None, "", "<p>", "<<<>>>&#x;")][:3] == ["", "", ""]


@pytest.mark.parametrize("begin", ["<body>", "<body><div>", "<div>", "<img src=x>", ""])
def test_main_text_without_a_closing_head_tag(begin):
    model = main_text.TreeModel.of(main_text.training_pages())
    text = "Words that go on for a good while to say something about the matter at hand. " * 4
    head = "<!doctype html><html><head><meta charset=utf-8><title>T</title><noscript><img src=y></noscript><style>p{}</style>"
    assert main_text.extract(f"{head}{begin}<article><h1>Title</h1><p>{text}</article>", model) == f"Title {text}".strip()


def test_empty_tables(spark):
    docs = table(spark, ODD).limit(0)
    path = tokenizer_file("word_bpe_49k.json")
    for result in (near_duplicates.group_near_duplicates(docs), packing.pack(docs, path), shards.shard(docs),
                   fingerprints.fingerprint_texts(docs.select("doc_id", "text"), ["doc_id"]), perplexity.judge(docs)):
        assert result.count() == 0
    assert os.path.exists(path)


def test_languages_are_learned_from_whole_texts(spark):
    """Every text opens with the same notice; what tells the languages apart comes later, and copies don't crowd out other texts."""
    notice = prose(0, 300, "xyz")
    texts = [f"{notice} {prose(seed, 400, letters)}" for letters in ("abcde", "klmno") for seed in range(1, 21)]
    texts += [f"{notice} {notice}"] * 300
    langs = ["aa"] * 20 + ["kk"] * 320
    model = language.train(table(spark, texts, langs), language.Options(letters=20_000, documents=40))
    asked = table(spark, [prose(50, 60, "abcde"), prose(51, 60, "klmno"), None, "...", ""])
    got = [row["lang"] for row in asked.orderBy("doc_id").select(language.score("text", model)["lang"].alias("lang")).collect()]
    assert got == ["aa", "kk", "und", "und", "und"]


def test_pages_with_very_many_open_elements():
    """Made-up pages that never close what they open are read in linear time."""
    model = main_text.TreeModel.of(main_text.training_pages())
    for tag in ("div", "b"):
        page = "<body><article>" + f"<{tag}>word </i>" * 100_000
        started = time.monotonic()
        main_text.extract(page, model)
        assert time.monotonic() - started < 60
