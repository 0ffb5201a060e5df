"""The language model against sums over all state paths, and its training."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import product

import numpy as np

from basketry.llm import hmm


def _small_model(states, symbols):
    rng = np.random.default_rng(2)
    scaled = lambda a, axis: (a / a.sum(axis, keepdims=True)).astype(np.float32)
    return hmm.HiddenMarkovModel(scaled(rng.random(states), 0), scaled(rng.random((states, states)), 1),
                                 scaled(rng.random((symbols, states)), 0))


def test_likelihood_sums_over_all_paths():
    model = _small_model(3, 5)
    texts = [np.array(t, np.uint16) for t in ([0], [4, 1, 0], [2, 2, 3, 1, 0], [1, 0])]
    found = hmm.log_likelihoods(model, texts)
    for text, got in zip(texts, found):
        total = 0.0
        for path in product(range(3), repeat=len(text)):
            chance = model.start[path[0]]
            for a, b in zip(path, path[1:]):
                chance *= model.moves[a, b]
            total += chance * math.prod(float(model.emits[s, k]) for s, k in zip(text, path))
        assert abs(got - math.log10(total)) < 1e-4


def _plain_counts(model, text):
    """Forward-backward over one whole text, word by word."""
    forward, backward = [model.start * model.emits[text[0]]], [np.ones(len(model.start))]
    for word in text[1:]:
        forward.append(forward[-1] / forward[-1].sum() @ model.moves * model.emits[word])
    for word in text[:0:-1]:
        later = model.moves @ (model.emits[word] * backward[-1])
        backward.append(later / later.sum())
    backward.reverse()
    moves, emits = np.zeros(model.moves.shape), np.zeros(model.emits.shape)
    for t, word in enumerate(text):
        here = forward[t] * backward[t]
        emits[word] += here / here.sum()
        if t + 1 < len(text):
            pair = forward[t][:, None] * model.moves * (model.emits[text[t + 1]] * backward[t + 1])
            moves += pair / pair.sum()
    first = forward[0] * backward[0]
    return first / first.sum(), moves, emits, sum(math.log(f.sum()) for f in forward)


def test_expected_counts_are_those_of_whole_texts(monkeypatch):
    monkeypatch.setattr(hmm, "STRETCH", 16)
    rng = np.random.default_rng(3)
    texts = [rng.integers(0, 5, n).astype(np.uint16) for n in (1, 7, 300, 16, 17, 33, 160)]
    model = _small_model(3, 5)
    found = hmm.expected_counts(model, texts)
    plain = [_plain_counts(model, t) for t in texts]
    for got, parts in zip(found, zip(*plain)):
        assert np.allclose(got, sum(parts), rtol=1e-4, atol=1e-3)


def test_scores(spark):
    rng = random.Random(4)
    even, odd = [f"e{i}" for i in range(40)], [f"o{i}" for i in range(40)]
    rows = [(i, " ".join(rng.choices((even, odd)[i % 2], k=30)), i % 5 > 0) for i in range(300)]
    rows += [(900, None, False), (901, "", True), (902, "new words", False), (903, "E1 e1\xa0", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, training boolean")
    found = {r.doc_id: r for r in hmm.score_texts(docs, "training", ["doc_id"], frequent=50, states=3).collect()}
    tokens = {i: (t or "").encode().lower().split() + ["end"] for i, t, _ in rows}
    counts = Counter(w for i, _, known in rows if known for w in tokens[i])
    total = sum(counts.values())
    for key, r in found.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[key])
        assert abs(r.base_score - base) < 1e-6 and r.train_tokens == total
        assert (r.n_tokens, r.n_known) == (len(tokens[key]), sum(counts[w] > 0 for w in tokens[key]))
    held_out = [i for i, _, known in rows[:300] if not known]
    assert sum(found[i].score for i in held_out) > sum(found[i].base_score for i in held_out) + 100
