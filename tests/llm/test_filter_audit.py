"""Overlap of filters against a plain replay of every order."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from basketry.llm import filter_audit


def _fails(rows):
    """The filters that each row fails, straight from their definitions."""
    failed = []
    for key, text, _ in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        smaller = any((t or "") == text and k is not None and (key is None or k < key) for k, t, _ in rows)
        failed.append({"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                       "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                       "D": bool(re.search(r"[#$%&*|]", text)), "E": smaller})
    return failed


def _rows():
    # Texts are made up to fail different filters; some rows repeat, some lack a key, text or language.
    rng = random.Random(4)
    texts = [None, "", "word " * 120, "É" * 10 + "A"]
    for _ in range(60):
        words = [f"{rng.choice(['w', 'W', 'é', 'Ab'])}{rng.randint(0, rng.choice([30, 3000]))}" for _ in range(rng.choice([5, 99, 100, 140]))]
        texts.append(rng.choice([" ", "  ", "\x0b"]).join(words) + rng.choice(["", "", " #"]))
    texts.append("x y " * 200_000)
    rows = [(i if i % 50 else None, rng.choice(texts), rng.choice(["en", "de", "", None])) for i in range(400)]
    return rows + rows[20:25]


def test_every_order_matches_a_replay(spark):
    rows = _rows()
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 400, 3)}
    expected = defaultdict(lambda: [0] * 6)
    failed = _fails(rows)
    for order in map("".join, permutations("ABCDE")):
        for step, letter in enumerate(order, 1):
            for (key, _, part), fails in zip(rows, failed):
                counts = expected[part or "", order, step]
                gone = any(fails[x] for x in order[:step - 1])
                removed = fails[letter] and not gone
                good, toxic = labels.get(key, (0, 0))
                for i, value in enumerate([not gone and not fails[letter], removed, fails[letter] and gone,
                                           fails[letter] and sum(fails.values()) == 1, removed and good, removed and toxic]):
                    counts[i] += value
    shapley = defaultdict(int)
    for (part, order, step), counts in expected.items():
        shapley[part, order[step - 1]] += counts[1]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(7).withColumn("mask", F.lit("clash"))
    known = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    result = filter_audit.removals_by_order(filter_audit.mask_counts(filter_audit.failed_filters(docs), known)).collect()
    assert len(result) == len(expected) == 3 * 600
    for r in result:
        found = [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost]
        assert found == expected[r.part, r.filter_order, r.step], r
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]


def test_full_sketch_and_empty_tables(spark):
    rows = [(i, f"text {i % 2500}", "en") for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    failed = filter_audit.failed_filters(docs, most_counters=1 << 16)
    assert failed.filter("mask >= 16").count() == 2500
    assert failed.filter("mask >= 16").agg(F.min("key")).first()[0] == 2500
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    nothing = filter_audit.mask_counts(filter_audit.failed_filters(docs.limit(0)), labels)
    assert filter_audit.removals_by_order(nothing).collect() == []
