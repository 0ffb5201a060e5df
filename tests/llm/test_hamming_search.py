"""Nearest codes against a comparison of all pairs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from basketry.llm import hamming_search


def test_matches_all_pairs(spark):
    rng = random.Random(1)
    centres = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(12)]
    rows = [(i, [x + rng.gauss(0, 0.3) for x in rng.choice(centres)]) for i in range(600)]
    rows += [(700 + i, centres[0]) for i in range(40)] + [(640, centres[0])] * 2  # copies and a repeated row
    odd = [(900, None), (920, [1.0, None] * 32), (940, [1.0]), (None, centres[1])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    codes = hamming_search.sign_codes(vectors)
    found = hamming_search.nearest_codes(codes, codes.filter(F.col("id") % 20 == 0), k=7, bucket_codes=50).collect()
    bits = {i: sum((x > 0) << n for n, x in enumerate(v)) for i, v in rows}
    for query in (i for i in bits if i % 20 == 0):
        nearest = sorted(((bits[query] ^ b).bit_count(), i) for i, b in bits.items() if i != query)[:7]
        got = sorted((r["rank"], r.distance, r.neighbour) for r in found if r["query"] == query)
        assert [(d, i) for _, d, i in got] == nearest
    assert {r["query"] for r in found} == {i for i in bits if i % 20 == 0}


def test_few_codes(spark):
    vectors = spark.createDataFrame([(20, [1.0] * 64), (21, [-1.0] * 64)], "vec_id long, embedding array<double>")
    codes = hamming_search.sign_codes(vectors)
    assert [tuple(r) for r in hamming_search.nearest_codes(codes, codes.filter("id = 20")).collect()] == [(20, 21, 64, 1)]
    assert hamming_search.nearest_codes(codes.limit(0), codes.limit(0)).count() == 0
