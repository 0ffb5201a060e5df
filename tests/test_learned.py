"""Models that are learned on one part of the feeds and used on another."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from basketry.functions.stats import summary_stats
from basketry.operators import next_basket
from basketry.operators import segmentation as S
from basketry.plans import jobs
from tests.helpers import diff, rows_of, spark_rows


def test_later_period_is_labelled_from_the_saved_model(spark, sf001, scratch_dir):
    found = jobs.segment_migration(spark, sf001, scratch_dir).cache()
    splits, centers = S.load_model(spark.newSession(), f"{scratch_dir}/model")
    assert len(centers) == 4 and centers == sorted(centers)
    assert all(len(v) == 9 and v == sorted(v) for v in splits.values())
    both = [[found.select(*[F.col(f"{c}_{p}").alias(c) for c in (*S.RFM_SCORES, "segment")]).where("segment IS NOT NULL")]
            for p in ("earlier", "later")]
    seen = both[0][0].union(both[1][0]).distinct().collect()
    assert len({tuple(r)[:3] for r in seen}) == len(seen)
    for r in seen:
        distances = [sum((a - b) ** 2 for a, b in zip(tuple(r)[:3], c)) for c in centers]
        assert distances[r.segment] == pytest.approx(min(distances))
    assert found.where("segment_earlier IS NULL AND segment_later IS NULL").isEmpty()


def test_next_baskets_beat_a_constant_guess(spark, sf001, scratch_dir):
    predictions = jobs.predict_next_basket(spark, sf001, scratch_dir)
    quality = spark.read.parquet(f"{scratch_dir}/quality").first()
    assert quality.log_loss < 0.9 * quality.constant_log_loss
    assert predictions.where("probability NOT BETWEEN 0 AND 1").isEmpty()
    assert predictions.count() == predictions.select("order_id", "product_id").distinct().count()


def test_a_basket_does_not_change_its_own_prediction(spark):
    orders = [(c * 10 + i, c, "prior" if i < 3 else "train", f"2026-0{i + 1}-01 10:00:00") for c in range(40) for i in range(4)]
    orders = spark.createDataFrame(orders, "order_id long, user_id long, eval_set string, at string").withColumn(
        "placed_at", F.col("at").cast("timestamp_ntz"))
    prior = spark.createDataFrame([(c * 10 + i, p) for c in range(40) for i in range(3) for p in range(5) if (c + i) % (p + 1) == 0]
                                  + [(0, None)], "order_id long, product_id long")
    basket = [(c * 10 + 3, p) for c in range(40) for p in range(5) if c % (p + 2) == 0]
    predict = lambda lines: {(r.client, r.product_id): r for r in next_basket.predict(next_basket.candidates(
        orders, prior, spark.createDataFrame(lines, "order_id long, product_id long"))).collect()}
    first, other = predict(basket), predict([b for b in basket if b[0] != 3] + [(3, 4), (3, 0)])
    assert all(first[0, p].probability == other[0, p].probability for c, p in first if c == 0)
    alone = next_basket.predict(next_basket.candidates(orders.where("user_id = 1"), prior, prior.limit(0)))
    assert {r.probability for r in alone.collect()} == {0.5}


def test_exact_quartiles_within_groups(spark):
    rows = [(g, float((i * 7919) % (37 if g == 1 else 100_003)), i % 3 or None) for g in (1, 2, None) for i in range(3001)] + [(4, None, None)]
    df = spark.createDataFrame(rows, "g int, x double, y int")
    found = summary_stats(df, ["x", "y"], by="g", exact=True)
    expected = []
    for c in ("x", "y"):
        for group in (1, 2, None, 4):
            values = sorted(float(r[c]) for r in df.where(F.col("g").eqNullSafe(group)).collect() if r[c] is not None)
            rank = lambda q: values[max(1, -int(-q * len(values) // 1)) - 1] if values else None
            expected.append((group, c, rank(0.25), rank(0.5), rank(0.75)))
    got, expected = spark_rows(found.select("g", "column", "p25", "p50", "p75")), rows_of(expected)
    assert got == expected, diff(got, expected)


def test_a_client_with_two_latest_orders_counts_once_in_general_rates(spark):
    orders = [(1, 1, "prior", 1), (2, 1, "prior", 2), (3, 1, "train", 9), (4, 1, "test", 12), (5, 2, "prior", 1), (6, 3, "prior", 1)]
    orders = spark.createDataFrame(orders + orders[:3], "order_id long, user_id long, eval_set string, day int").withColumn(
        "placed_at", F.expr("make_timestamp_ntz(2026, 1, day, 23, 0, 0)"))
    lines = lambda *rows: spark.createDataFrame(rows, "order_id long, product_id long")
    rows = next_basket.candidates(orders, lines((1, 7), (1, 7), (2, 7), (2, 8), (5, 7), (6, 8), (2, None)), lines((3, 8), (3, None)))
    got = {(r.order_id, r.product_id): (r.bought, round(math.expm1(r.days_since)), round(math.exp(r.general_rate), 6)) for r in rows.collect()}
    assert got == {(3, 7): (False, 7, 7.0), (3, 8): (True, 7, round(2.5 / 1.5, 6)),
                   (4, 7): (None, 10, 7.0), (4, 8): (None, 10, round(2.5 / 1.5, 6))}


def test_next_basket_candidates_move_the_lines_twice(spark):
    """By order and by client; saved rows are not dealt out again."""
    orders = spark.createDataFrame([(1, 1, "prior"), (2, 1, "train")], "order_id long, user_id long, eval_set string").withColumn(
        "placed_at", F.expr("make_timestamp_ntz(2026, 1, order_id, 0, 0, 0)"))
    lines = spark.createDataFrame([(1, 7)], "order_id long, product_id long")
    plan = next_basket.candidates(orders, lines, lines)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
