"""FP-growth results against a brute-force Apriori over the same baskets."""

from __future__ import annotations

import math
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from basketry.plans import mining as jobs
from tests.helpers import norm


def brute_itemsets(baskets: list[frozenset], support: float) -> dict[frozenset, int]:
    """Level-wise search; stops one level past the largest frequent itemset."""
    need = math.ceil(support * len(baskets))
    level = {}
    for b in baskets:
        for item in b:
            level[frozenset([item])] = level.get(frozenset([item]), 0) + 1
    level = {s: c for s, c in level.items() if c >= need}
    found = dict(level)
    size = 1
    while level:
        size += 1
        items = sorted({i for s in level for i in s})
        cands = set()
        for s in level:
            for i in items:
                if i not in s:
                    c = s | {i}
                    if all(frozenset(sub) in level for sub in combinations(c, size - 1)):
                        cands.add(c)
        counts = {c: 0 for c in cands}
        for b in baskets:
            if len(b) >= size:
                for c in cands:
                    if c <= b:
                        counts[c] += 1
        level = {c: n for c, n in counts.items() if n >= need}
        found.update(level)
    return found


def brute_rules(itemsets, n, confidence):
    rules = {}
    for s, freq in itemsets.items():
        if len(s) < 2:
            continue
        for y in s:
            x = s - {y}
            conf = freq / itemsets[x]
            if conf >= confidence:
                lift = conf / (itemsets[frozenset([y])] / n)
                rules[(tuple(sorted(x)), (y,))] = (norm(conf), norm(lift), norm(freq / n))
    return rules


def test_lines_are_not_shuffled_by_product(spark, sf001):
    baskets = jobs.transactions(spark, sf001)
    baskets.collect()
    plan = baskets._jdf.queryExecution().executedPlan().toString()
    final = plan.split("Initial Plan")[0]
    assert "BroadcastHashJoin" in final and "hashpartitioning(product_id" not in final


def test_sales_cube_keeps_lines_off_the_product_shuffle(spark, sf001):
    from basketry.plans.tables import sales_cube
    plan = sales_cube(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning(product_id" not in plan


def test_rules_within_learned_segments_match_brute_force(spark, sf0001, scratch_dir):
    from basketry.plans.jobs import segment_rules_learned
    rules = segment_rules_learned(spark, sf0001, scratch_dir, thresholds={0: (0.2, 0.3)}, default=(0.1, 0.2))
    transactions = spark.read.parquet(f"{scratch_dir}/transactions").collect()
    counts = dict(spark.read.parquet(f"{scratch_dir}/transaction_counts").collect())
    itemsets = spark.read.parquet(f"{scratch_dir}/itemsets").collect()
    for segment in {r["segment"] for r in transactions}:
        support, confidence = (0.2, 0.3) if segment == 0 else (0.1, 0.2)
        baskets = [frozenset(r["items"]) for r in transactions if r["segment"] == segment]
        expected = brute_itemsets(baskets, support)
        assert counts[segment] == len(baskets)
        assert {frozenset(r["items"]): r["freq"] for r in itemsets if r["segment"] == segment} == expected
        assert {(tuple(r["antecedent"]), tuple(r["consequent"])): (norm(r["confidence"]), norm(r["lift"]), norm(r["support"]))
                for r in rules.where(F.col("segment") == segment).collect()} == brute_rules(expected, len(baskets), confidence)
