"""Reports without reference SQL, checked against exact computations."""

from __future__ import annotations

from pyspark.sql import functions as F

from basketry.plans import segments, tables


def test_approx_distinct_buyers_within_bound(spark, sf001):
    approx = {r["product_id"]: r["clients"]
              for r in tables.approx_distinct_clients_per_product(spark, sf001).collect()}
    exact = {r["product_id"]: r["n"] for r in
             tables.basket_lines(spark, sf001)
             .where(F.col("product_id").isNotNull() & F.col("client_id").isNotNull())
             .groupBy("product_id").agg(F.countDistinct("client_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for p, n in exact.items():
        allowed = 1 if n < 20 else 0.05 * n
        assert abs(approx[p] - n) <= allowed, (p, approx[p], n)


def test_vectors_follow_scores(spark, sf001):
    scores = {r["client"]: (r["recency"], r["frequency"], r["monetary"])
              for r in segments.rfm_scores(spark, sf001).collect()}
    vectors = {r["client"]: tuple(r["features"])
               for r in segments.rfm_vectors(spark, sf001).collect()}
    assert vectors == scores
    assert all(0.0 <= v <= 9.0 for vec in vectors.values() for v in vec)


def test_exploratory_report_has_every_section(spark, sf0001):
    from basketry.plans import jobs
    reports = {r["report"] for r in jobs.exploratory_report(spark, sf0001)
               .select("report").distinct().collect()}
    assert {"table_overview", "lines_preview", "top_products", "baskets_by_hour",
            "category_purchases_summary", "client_weekday_summary"} <= reports
