"""Cutting repeated byte strings against a count of all of them."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from basketry.llm import repeat_removal


def _expected(rows, length):
    counts = Counter(t[i:i + length] for _, t in rows for i in range(len(t) - length + 1))
    found = []
    for key, text in rows:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if counts[text[i:i + length]] > 1:
                gone[i:i + length] = True
        edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
        kept = bytes(b for b, g in zip(text, gone) if not g)
        found.append((key, len(text), tuple(zip(edges[::2], edges[1::2])), kept))
    return Counter(found)


def _result(docs, **options):
    return Counter((r.doc_id, r.n_bytes, tuple(tuple(s) for s in r.removed), bytes(r.kept))
                   for r in repeat_removal.cut_repeats(docs, **options).collect())


def _texts(rng):
    words = ["".join(rng.choices("abcdé", k=rng.randint(1, 7))) for _ in range(40)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    line, passage = prose(5)[:24], prose(60)
    texts = [None, "", "x", "ab" * 100, "a" * 90, passage, passage, passage[20:]]
    for i in range(120):
        near = list(passage)
        near[rng.randrange(len(near))] = "!"
        texts.append(rng.choice([prose(rng.randint(0, 80)), prose(10) + line + prose(10), prose(9) + passage[i:i + 60] + prose(9), "".join(near)]))
    return texts


@pytest.mark.parametrize("length,options", [(24, {}), (40, {"rows_at_once": 20}), (40, {"most_in_task": 3}), (100, {})])
def test_equals_a_count_of_all_strings(spark, length, options):
    texts = _texts(random.Random(length))
    rows = [(i if i % 30 else None, t) for i, t in enumerate(texts)] + [(5, texts[5])]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, row string, start int").repartition(6)
    assert _result(docs, length=length, **options) == _expected([(k, (t or "").encode()) for k, t in rows], length)


def test_shards_merge_to_the_same_result():
    rng = random.Random(3)
    texts = [t.encode() for t in _texts(rng) if t and len(t) >= 40]
    once = np.ones(len(texts))
    whole = repeat_removal.repeated_starts(texts, once, 40)
    for size in (100, 1000):
        parts = repeat_removal.repeated_starts(texts, once, 40, shard_size=size)
        assert all(np.array_equal(a, b) for a, b in zip(whole, parts, strict=True))
    counts = Counter(t[i:i + 40] for t in texts for i in range(len(t) - 39))
    assert [s.tolist() for s in whole] == [[i for i in range(len(t) - 39) if counts[t[i:i + 40]] > 1] for t in texts]


def test_very_long_text_and_empty_table(spark):
    text = "".join(random.Random(5).choices("abcdefgh ", k=2_500_000))
    docs = spark.createDataFrame([(1, text + text[1_048_000:1_049_000]), (2, text[7:207])], "doc_id long, text string")
    found = {r.doc_id: r for r in repeat_removal.cut_repeats(docs).collect()}
    assert [tuple(s) for s in found[1].removed] == [(7, 207), (1_048_000, 1_049_000), (2_500_000, 2_501_000)]
    assert found[2].kept == b""
    assert repeat_removal.cut_repeats(docs.limit(0)).collect() == []
