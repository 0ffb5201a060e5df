"""Order lines matched to orders as both arrive, with a stop in between."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from basketry.streaming import jobs as streams
from tests.helpers import diff, duck, spark_rows, sql_rows

MATCHES = """
WITH o AS (SELECT DISTINCT order_id, user_id, order_hour_of_day, order_dow, ingested_at FROM shop_orders),
     l AS (SELECT DISTINCT arrival_id, order_id, product_id, ingested_at FROM line_arrivals)
SELECT l.arrival_id, l.order_id, l.product_id, o.order_id IS NOT NULL, o.user_id, o.order_hour_of_day, o.order_dow
FROM l LEFT JOIN o ON l.order_id = o.order_id
 AND o.ingested_at BETWEEN l.ingested_at - INTERVAL 48 HOUR AND l.ingested_at + INTERVAL 48 HOUR
"""


def _deliver(spark, folder, source, low, high):
    """One file per feed with what arrived from day ``low`` up to day ``high`` of November."""
    start = dt.datetime(2026, 11, 1)
    for name in ("line_arrivals", "shop_orders"):
        at = F.col("ingested_at")
        part = spark.read.parquet(f"{source}/{name}.parquet").where(at < F.lit(start + dt.timedelta(days=high)).cast("timestamp_ntz"))
        if low:
            part = part.where(at >= F.lit(start + dt.timedelta(days=low)).cast("timestamp_ntz"))
        part.orderBy("ingested_at").coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_matches_across_a_stop_and_keeps_no_old_state(spark, sf0001, scratch_dir):
    source, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    for low, high in ((0, 5), (5, 12), (12, 20)):
        _deliver(spark, source, sf0001, low, high)
    part = spark_rows(streams.stream_match_line_arrivals(spark, source, out, files_per_trigger=1))
    expected = sql_rows(duck(source), MATCHES)
    assert part == expected, diff(part, expected)
    for low, high in ((20, 33), (33, 70)):
        _deliver(spark, source, sf0001, low, high)
    query = streams.run_match_line_arrivals(spark, source, out, files_per_trigger=1)
    got, expected = spark_rows(streams.stream_match_line_arrivals(spark, source, out)), sql_rows(duck(source), MATCHES)
    assert got == expected, diff(got, expected)
    kept = sum(o["numRowsTotal"] for o in query.recentProgress[-1]["stateOperators"])
    latest = [spark.read.parquet(f"{source}/{n}.parquet").where(
        F.col("ingested_at") >= F.lit(dt.datetime(2026, 12, 28)).cast("timestamp_ntz")).count() for n in ("line_arrivals", "shop_orders")]
    assert kept <= 2 * sum(latest) + 50
    assert spark.read.parquet(f"{out}/lines/matched=false").count() > 0


def test_lines_before_any_order_still_find_theirs(spark, scratch_dir):
    """A line waits alone in the first batch; its order comes with later lines."""
    source, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    def deliver(lines, orders):
        for name, rows, ddl in (("line_arrivals", lines, "arrival_id long, order_id long, product_id long, at string"),
                                ("shop_orders", orders, "order_id long, user_id long, order_dow int, order_hour_of_day int, "
                                                        "days_since_prior_order double, at string")):
            spark.createDataFrame(rows, ddl).withColumn("ingested_at", F.expr("CAST(at AS timestamp_ntz)")).drop("at").coalesce(
                1).write.mode("append").parquet(f"{source}/{name}.parquet")
    deliver([(1, 7, 3, "2026-01-01 00:00:00"), (2, 8, 3, "2026-01-01 00:00:00")], [])
    assert {r["matched"] for r in streams.stream_match_line_arrivals(spark, source, out).collect()} == {False}
    deliver([(3, 7, 4, "2026-01-04 00:00:00"), (3, 7, 4, "2026-01-04 00:00:00")],
            [(7, 5, 1, 9, None, "2026-01-03 00:00:00"), (8, 5, 1, 9, None, "2026-01-03 00:00:01")])
    query = streams.run_match_line_arrivals(spark, source, out)
    assert not query.recentProgress[-1]["stateOperators"]
    got = {r["arrival_id"]: r["matched"] for r in streams.stream_match_line_arrivals(spark, source, out).collect()}
    assert got == {1: True, 2: False, 3: True}
