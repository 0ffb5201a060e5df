"""Lines and orders meet without being sorted, so a task's memory follows its orders."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from basketry.operators import clients, curation
from basketry.plans import jobs


@pytest.fixture(scope="module")
def feeds(spark):
    orders = spark.createDataFrame(
        [(1, 5, 0, 9, 3.0), (1, 5, 0, 9, 3.0), (2, 5, 1, None, None), (3, None, 1, 8, 1.0)],
        "order_id long, user_id long, order_dow int, order_hour_of_day int, days_since_prior_order double")
    prior = spark.createDataFrame([(1, 7), (1, None), (4, 7)], "order_id long, product_id long")
    return orders, prior, spark.createDataFrame([(1, 7), (3, None)], "order_id long, product_id long")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_basket_lines_are_looked_up_unsorted(feeds):
    orders, prior, train = feeds
    lines = curation.basket_lines(prior, train, orders)
    assert "ShuffledHashJoin" in _plan(lines)
    assert sorted(map(str, lines.select("basket_id", "product_id", "client_id").collect())) == [
        f"Row(basket_id={b}, product_id={p}, client_id={c})" for b, p, c in ((1, 7, 5), (1, 7, 5), (1, None, 5), (3, None, None), (4, 7, None))]


def test_order_facts_group_orders_and_lines_at_once(feeds):
    orders, prior, train = feeds
    facts = clients.order_facts(orders, prior, train)
    assert "Join" not in _plan(facts)
    got = {r.order_id: (r.user_id, r.order_hour_of_day, r.days_since_prior_order, r.lines, r.products) for r in facts.collect()}
    assert got == {1: (5, 9, 3.0, 3, 2), 2: (5, None, None, None, None), 3: (None, 8, 1.0, 1, 0)}


def test_end_to_end_job_deals_lines_by_basket_before_naming_items(spark, feeds, monkeypatch):
    orders, prior, train = feeds
    tables = {"lines": curation.basket_lines(prior, train, orders).coalesce(1), "clients": None,
              "catalog": spark.createDataFrame([(7, "tea")], "product_id long, product_name string")}
    monkeypatch.setattr(jobs, "load_or_build", lambda *a, **k: (tables, {}, True))
    monkeypatch.setattr(jobs, "run_segmentation", lambda *a: SimpleNamespace(segments=None))
    monkeypatch.setattr(jobs, "mine_learned_segments", lambda spark, lines, *a, **k: lines)
    lines = jobs.retail_analytics_end_to_end(spark, "unused", "unused")
    assert lines.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert lines.count() == 5
