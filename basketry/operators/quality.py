"""Field checks on the raw order feed.

An order is quarantined with the first rule it breaks, checked in this
order: no user (``no_user``), weekday missing or outside 0..6 (``bad_dow``),
hour missing or outside 0..23 (``bad_hour``), negative gap (``bad_gap``).
Repeated deliveries of an order are checked once. The rules are plain column
expressions, evaluated in the same pass that de-duplicates the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.sources.raw import FEEDS


def rejection_reason() -> Column:
    dow, hour, gap = F.col("order_dow"), F.col("order_hour_of_day"), F.col("days_since_prior_order")
    return (F.when(F.col("user_id").isNull(), "no_user")
            .when(dow.isNull() | (dow < 0) | (dow > 6), "bad_dow")
            .when(hour.isNull() | (hour < 0) | (hour > 23), "bad_hour")
            .when(gap < 0, "bad_gap"))


def check_orders(orders: DataFrame) -> DataFrame:
    """Every distinct order with all its columns and ``reason``, NULL if valid."""
    cols = FEEDS["shop_orders"].names
    return (orders.select(*cols).groupBy("order_id")
            .agg(*[F.first(c).alias(c) for c in cols if c != "order_id"])
            .withColumn("reason", rejection_reason()))


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid orders with all their columns, quarantine: order_id, user_id, reason)."""
    return (checked.where(F.col("reason").isNull()).select(*FEEDS["shop_orders"].names),
            checked.where(F.col("reason").isNotNull()).select("order_id", "user_id", "reason"))
