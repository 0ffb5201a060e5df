"""Deliveries merged into saved tables, against building them from everything."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketry.plans import refresh, tables
from basketry.sources.raw import order_lines, read_feed
from tests.helpers import diff, spark_rows


@pytest.mark.parametrize("days", [(330,), (100, 101, 250)])
def test_deliveries_add_up_to_a_full_build(spark, sf0001, scratch_dir, days):
    orders, lines = read_feed(spark, sf0001, "shop_orders"), order_lines(spark, sf0001)
    day = F.dayofyear("ingested_at")
    edges = [0, *days, 400]
    for low, high in zip(edges, edges[1:]):
        part = orders.where((day >= low) & (day < high)) if low else orders.where(day < high)
        others = orders.where(~((day >= low) & (day < high))).select("order_id")
        feeds = [f.join(part.select("order_id").distinct() if low else others, "order_id", "left_semi" if low else "left_anti")
                 for f in lines]
        clients = refresh.apply_delivery(spark, scratch_dir, part, *feeds)
        before = spark_rows(clients), spark_rows(refresh.current_lines(spark, scratch_dir))
        again = spark_rows(refresh.apply_delivery(spark, scratch_dir, part, *feeds))
        assert (again, spark_rows(refresh.current_lines(spark, scratch_dir))) == before
    touched = {r[0] for r in part.select("user_id").distinct().collect()}
    assert all(r.refreshed == (r.client in touched) for r in clients.collect())
    got, expected = spark_rows(clients.drop("refreshed")), spark_rows(tables.client_profile(spark, sf0001))
    assert got == expected, diff(got, expected)
    got, expected = before[1], spark_rows(tables.basket_lines(spark, sf0001))
    assert got == expected, diff(got, expected)
