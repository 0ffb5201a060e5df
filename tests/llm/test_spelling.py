"""Spelling variants against comparing every pair of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from basketry.llm import spelling


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(texts, min_length, min_count):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    forms, found = {}, {}
    for w, n in counts.items():
        near = sorted((-counts[v], v) for v in counts if _near(w, v))
        forms[w] = near[0][1] if near and -near[0][0] >= 2 * n else None
        found[w] = len(near)
    rows = set()
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows.add((w, forms[w], root, n, found[w], counts.get(forms[w])))
    return rows


@pytest.mark.parametrize("letters,min_length,min_count", [("ab", 5, 3), ("aÉé×b", 5, 1), ("abc", 1, 1)])
def test_equals_comparing_all_pairs(spark, letters, min_length, min_count):
    rng = random.Random(letters)
    words = ["".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(500)]
    texts = [None, "", "1 2 #", "q" * 50_000] + [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(500)], k=200)).title()
                                                 + ", Æther" for _ in range(30)]
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int").repartition(5)
    result = {tuple(r) for r in spelling.spelling_variants(docs, min_length=min_length, min_count=min_count).collect()}
    assert result == _expected(texts, min_length, min_count)


def test_long_words_and_empty_tables(spark):
    long = "".join(random.Random(1).choices("abcdefgh", k=20_000))
    docs = spark.createDataFrame([(f"{long} {long} {long} {long[:9000]}{long[9001:]} " * 3,)], "text string")
    assert {(r.n, r.form_n) for r in spelling.spelling_variants(docs).collect()} == {(9, None), (3, 9)}
    assert spelling.spelling_variants(docs.limit(0)).collect() == []
