"""Terms that tell only together (made-up words)."""

import numpy as np

from moodwave.llm import toxicity


def _texts(rng, count):
    """Texts of random words; those with both or neither of two words are labelled."""
    for _ in range(count):
        first, second = (rng.random(2) < 0.5).tolist()
        words = [f"w{k}" for k in rng.integers(0, 300, 12)] + ["alpha"] * first + ["beta"] * second
        yield " ".join(words), float(first == second)


def test_a_pair_tells_where_neither_word_does():
    rng, options = np.random.default_rng(1), toxicity.Options()
    texts, labels = zip(*_texts(rng, 3000))
    model = toxicity.fit([toxicity.text_slots(text, options) for text in texts], np.array(labels), options)
    score = model.scorer()
    assert np.mean([(score(text) >= 0.5) == label for text, label in _texts(rng, 500)]) > 0.95


def test_labels_without_a_pattern_teach_nothing():
    rng, options = np.random.default_rng(2), toxicity.Options()
    texts = [text for text, _ in _texts(rng, 2000)]
    model = toxicity.fit([toxicity.text_slots(text, options) for text in texts], (rng.random(2000) < 0.2).astype(float), options)
    assert len(model.terms) <= 2


def test_no_rows_give_the_prior():
    model = toxicity.fit([], np.empty(0), toxicity.Options())
    assert model.scorer()("anything") < 0.5 and model.terms == {}
