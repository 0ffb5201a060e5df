"""The n-gram join against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from basketry.llm.ngram_join import similar_documents


def _by_all_pairs(rows, width, percent):
    sets = {}
    for key, text in rows:
        words = (text or "").encode().lower().split()
        size = min(width, len(words))
        sets[key] = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()
    component = {key: key for key in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {k: low if c == high else c for k, c in component.items()}
    return {key: (len(sets[key]), component[key]) for key in sets}


def _edited_copies(seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)]
    rows = []
    for family in range(12):
        base = [rng.choice(words) for _ in range(rng.choice((1, 3, 5, 30, 90)))]
        for _ in range(rng.choice((1, 2, 9))):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows), " ".join(copy)))
    return rows + [(500, None), (501, ""), (502, " \n"), (503, "W1  w2"), (504, "w1 w2"), (505, "w1")]


@pytest.mark.parametrize("seed, settings", [
    (1, {}), (2, {"frequent": 1}), (3, {"frequent": 2, "block_shingles": 40}), (4, {"width": 5, "percent": 80, "frequent": 3})])
def test_links_all_similar_documents(spark, seed, settings):
    rows = _edited_copies(seed)
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), **settings).collect()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in found}
    assert got == _by_all_pairs(rows, settings.get("width", 4), settings.get("percent", 85))
    assert len(found) == len(rows)


def test_thresholds_that_could_lose_links_are_rejected(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "a b")], "doc_id long, text string")
    for percent in (0, 50, 101):
        with pytest.raises(ValueError):
            similar_documents(docs, percent=percent)
