"""Closed itemsets, take-up sequences and waiting times against plain enumerations of small tables."""

from __future__ import annotations

import math
import random
from itertools import combinations, permutations

from pyspark.sql import functions as F

from basketry.operators.closed_sets import closed_itemsets
from basketry.operators.take_up import first_purchases, take_up_sequences
from basketry.operators.waits import time_to_next_order
from tests.helpers import diff, rows_of, spark_rows


def closed_by_enumeration(baskets, support):
    """All closed sets of one segment: common items of any transactions, grown until nothing is new."""
    least, sets = math.ceil(support * len(baskets)), {frozenset(b) for b in baskets}
    while True:
        more = {a & b for a, b in combinations(sets, 2)} | sets
        if more == sets:
            break
        sets = more
    counted = {s: sum(s <= set(b) for b in baskets) for s in sets if s}
    return {(tuple(sorted(s)), n) for s, n in counted.items() if n >= least}


def test_closed_itemsets(spark):
    rng = random.Random(5)
    products = ["Tea", "tea", "Äpfel", "bread, white"] + [f"p{i}" for i in range(90)]
    baskets = {1: [rng.sample(products[:9], rng.randint(0, 6)) for _ in range(60)],
               2: [rng.sample(products, rng.randint(5, 40)) for _ in range(9)] + [products[:70]] * 2,
               3: [["bag"] + rng.sample(products[:5], 2) for _ in range(30)], 4: [[]]}
    rows = [(s * 1000 + i, s, sorted(b)) for s, of in baskets.items() for i, b in enumerate(of)]
    table = spark.createDataFrame(rows, "basket_id long, segment int, items array<string>")
    for support in (0.01, 0.2):
        expected = rows_of((s, *found) for s, of in baskets.items() for found in closed_by_enumeration(of, support))
        got = spark_rows(closed_itemsets(table, support))
        assert got == expected, diff(got, expected)
    assert closed_itemsets(table.limit(0)).isEmpty()


def test_take_up_sequences(spark):
    rng = random.Random(3)
    orders = [(c * 10 + i, c if c else None, f"2026-01-0{1 + i // 2} 10:00:00") for c in range(12) for i in range(5)]
    lines = [(o, rng.randint(1, 6)) for o, _, _ in orders for _ in range(2)] + [(10, None), (999, 1)]
    names = {1: "a", 2: "b", 3: "c", 4: "a", 5: None, 6: "d"}
    order_table = spark.createDataFrame(orders + orders[:7], "order_id long, user_id long, placed_at string").withColumn(
        "placed_at", F.col("placed_at").cast("timestamp_ntz"))
    line_table = spark.createDataFrame(lines, "order_id long, product_id long")
    catalog = spark.createDataFrame(list(names.items()), "product_id long, category string")
    firsts = first_purchases(order_table, line_table, line_table.limit(5), catalog)
    client_of, taken = {o: c for o, c, _ in orders}, {}
    for o, p in sorted(lines, key=lambda r: r[0]):
        if client_of.get(o) and names.get(p):
            taken.setdefault(client_of[o], {}).setdefault(names[p], o)
    expected = []
    for k in range(1, 5):
        for s in permutations("abcd", k):
            n = sum(all(x in t for x in s) and all(t[x] < t[y] for x, y in zip(s, s[1:])) for t in taken.values())
            if n >= math.ceil(0.2 * len(taken)):
                expected.append((s, n, n / len(taken)))
    got = spark_rows(take_up_sequences(firsts, 0.2))
    assert got == rows_of(expected), diff(got, rows_of(expected))
    assert take_up_sequences(firsts.limit(0)).isEmpty()


def test_first_purchases_shuffle_lines_once_to_orders_and_once_to_clients(spark):
    orders = spark.createDataFrame(
        [(1, 5, "02"), (1, 5, "02"), (2, 5, "01"), (3, 5, "01"), (4, None, "01"), (5, 6, None), (6, 6, "01"), (7, 7, "01")],
        "order_id long, user_id long, day string").select(
        "order_id", "user_id", F.concat(F.lit("2026-03-"), "day").cast("timestamp_ntz").alias("placed_at"))
    lines = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (2, 3), (3, 2), (4, 1), (5, 4), (6, 4), (6, 5), (7, None), (8, 1)],
                                  "order_id long, product_id long")
    catalog = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "b"), (3, "e"), (4, ""), (5, None), (None, "a"), (None, "c")],
                                    "product_id long, category string")
    firsts = first_purchases(orders, lines, lines.limit(0), catalog)
    plan = firsts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 3  # lines, orders, first orders
    assert sorted((r.client, r.category, r.first_order.order_id) for r in firsts.collect()) == [
        (5, "a", 1), (5, "b", 2), (5, "e", 2), (6, "", 5)]


def test_time_to_next_order_matches_a_hand_worked_table(spark):
    orders = [(1, 1, "01 09:00"), (2, 1, "01 23:00"), (3, 1, "04 08:00"), (3, 1, "04 08:00"),
              (4, 2, "02 10:00"), (5, 2, "05 09:00"), (6, 3, "08 10:00"), (7, None, "11 00:10")]
    table = spark.createDataFrame(orders, "order_id long, user_id long, at string").withColumn(
        "placed_at", F.concat(F.lit("2026-03-"), "at", F.lit(":00")).cast("timestamp_ntz"))
    segments = spark.createDataFrame([(1, 0), (2, 0)], "client long, segment int")
    # Segment 0 waits 0, 3 and 3 days until the next order; 7 and 6 days have not ended.
    assert spark_rows(time_to_next_order(table, segments)) == rows_of([(0, 0, 5, 1, 0.8), (0, 3, 4, 2, 0.4)])
    nobody = time_to_next_order(table, segments.limit(0))
    assert spark_rows(nobody) == rows_of([(None, 0, 6, 1, 5 / 6), (None, 3, 5, 2, 0.5)])
