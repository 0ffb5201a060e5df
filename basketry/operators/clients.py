"""Client features: recency, frequency, item counts, hours and weekdays.

Definitions the rest of the project relies on:

* recency (``avg_last_days``) is the mean gap in days between a client's
  orders, over orders whose five key fields are all present; a larger value
  marks a slower buyer. Clients without such an order have no recency and no
  row in the client table.
* frequency (``orders``) counts every distinct order of the client.
* monetary (``products``) counts order lines, not money and not distinct
  products.

Everything here is computed from de-duplicated orders and per-order line
counts (one row per order or basket), never by joining individual lines:
lines are counted per ``order_id`` map-side before any shuffle. The client
table itself is one chain of aggregations (per order, per client and hour,
per client), so each feed is read once and nothing is joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.sources.raw import ORDER_FIELDS, distinct_orders

WEEKDAYS = ["saturday", "sunday", "monday", "tuesday", "wednesday",
            "thursday", "friday"]

PROFILE_COLUMNS = ["client", "avg_last_days", "orders", "products",
                   *WEEKDAYS, "typical_hour"]


def order_client_stats(orders: DataFrame) -> DataFrame:
    """Per non-NULL user: all orders, orders with every key field, mean gap."""
    o = distinct_orders(orders, ORDER_FIELDS)
    complete = F.lit(True)
    for c in ORDER_FIELDS:
        complete = complete & F.col(c).isNotNull()
    return (o.where(F.col("user_id").isNotNull())
            .groupBy(F.col("user_id").alias("client"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(complete, 1)).alias("complete_orders"),
                 F.avg(F.when(complete, F.col("days_since_prior_order")))
                 .alias("avg_last_days")))


def client_avg_gap(orders: DataFrame) -> DataFrame:
    """(client, avg_last_days) for clients with a complete order."""
    return (order_client_stats(orders).where(F.col("complete_orders") > 0)
            .select("client", "avg_last_days"))


def client_order_count(orders: DataFrame) -> DataFrame:
    """(client, orders): distinct orders per non-NULL user."""
    return order_client_stats(orders).select("client", "orders")


def client_avg_hour(orders: DataFrame) -> DataFrame:
    """(client, avg_hour): mean order hour over orders that have one."""
    o = distinct_orders(orders, ("order_id", "user_id", "order_hour_of_day"))
    return (o.where(F.col("user_id").isNotNull())
            .groupBy(F.col("user_id").alias("client"))
            .agg(F.avg("order_hour_of_day").alias("avg_hour")))


def client_item_count(rollup: DataFrame) -> DataFrame:
    """(client, products): order lines per known client, NULL products included."""
    return (rollup.where(F.col("client_id").isNotNull())
            .groupBy(F.col("client_id").alias("client"))
            .agg(F.sum("lines").alias("products")))


def client_hour_activity(rollup: DataFrame) -> DataFrame:
    """Per (client, purchase_hour): distinct baskets and non-NULL product lines.

    A basket has a single client and hour, so counting basket rows equals
    counting distinct basket ids, without a distinct aggregate.
    """
    return (rollup.where(F.col("client_id").isNotNull())
            .groupBy(F.col("client_id").alias("client"),
                     F.col("hour").alias("purchase_hour"))
            .agg(F.count(F.lit(1)).alias("basket_by_hour"),
                 F.sum("products").alias("product_by_hour")))


def client_typical_hour(activity: DataFrame) -> DataFrame:
    """(client, typical_hour): most baskets, then most products, then earliest.

    One aggregate takes the maximum of (baskets, products, hour known,
    -hour): struct order does the tie-breaking, so the result does not depend
    on row order and a NULL hour loses every tie to a known one.
    """
    best = F.max(F.struct(
        F.col("basket_by_hour"), F.col("product_by_hour"),
        F.col("purchase_hour").isNotNull(), -F.col("purchase_hour"),
        F.col("purchase_hour").alias("hour")))
    return (activity.groupBy("client").agg(best.alias("_best"))
            .select("client", F.col("_best.hour").alias("typical_hour")))


def _line_features(rollup: DataFrame) -> DataFrame:
    """Per client: line count and the seven weekday line counts."""
    days = [F.sum(F.when(F.col("day") == d, F.col("lines")).otherwise(F.lit(0)))
            .alias(name) for d, name in enumerate(WEEKDAYS)]
    return (rollup.where(F.col("client_id").isNotNull())
            .groupBy(F.col("client_id").alias("client"))
            .agg(F.sum("lines").alias("products"), *days))


def client_weekday_pivot(rollup: DataFrame) -> DataFrame:
    """Per client, lines bought on each weekday (0 = Saturday), zero-filled.

    Seven conditional sums in one aggregate: the columns always exist, unlike
    a pivot over the days that happen to occur, and need no extra pass to find
    the pivot values.
    """
    return _line_features(rollup).select("client", *WEEKDAYS)


def order_facts(orders: DataFrame, prior: DataFrame, train: DataFrame) -> DataFrame:
    """One row per distinct order: its fields and its line counts.

    Orders and lines are stacked and grouped on ``order_id`` once: a task then
    holds one entry per order, where a join would hold and sort both sides.
    Copies of an order are equal, so their maximum is any one of them. Orders
    without lines have ``lines`` and ``products`` NULL.
    """
    fields = [c for c in ORDER_FIELDS if c != "order_id"]
    lines = (prior.select("order_id", "product_id")
             .unionByName(train.select("order_id", "product_id"))
             .where(F.col("order_id").isNotNull())
             .select("order_id", F.lit(1).alias("line"), F.col("product_id").isNotNull().cast("int").alias("product")))
    return (orders.select(*ORDER_FIELDS, F.lit(True).alias("ordered"))
            .unionByName(lines, allowMissingColumns=True)
            .groupBy("order_id")
            .agg(*[F.max(c).alias(c) for c in fields], F.max("ordered").alias("ordered"),
                 F.sum("line").alias("lines"), F.sum("product").alias("products"))
            .where("ordered").drop("ordered"))


_HOUR_SUMS = ["orders", "complete_orders", "gap_sum", "baskets", "hour_products", "lines", *WEEKDAYS]


def client_hours(orders: DataFrame, prior: DataFrame, train: DataFrame) -> DataFrame:
    """Sums per client and hour that every column of the client table follows from."""
    complete = F.lit(True)
    for c in ORDER_FIELDS:
        complete = complete & F.col(c).isNotNull()
    has_lines = F.col("lines").isNotNull()
    return (order_facts(orders, prior, train)
            .where(F.col("user_id").isNotNull())
            .groupBy(F.col("user_id").alias("client"),
                     F.col("order_hour_of_day").alias("hour"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(complete, 1)).alias("complete_orders"),
                 F.sum(F.when(complete, F.col("days_since_prior_order"))).alias("gap_sum"),
                 F.count(F.when(has_lines, 1)).alias("baskets"),
                 F.sum("products").alias("hour_products"),
                 F.sum("lines").alias("lines"),
                 *[F.sum(F.when(F.col("order_dow") == d, F.col("lines")).otherwise(F.lit(0)))
                   .alias(name) for d, name in enumerate(WEEKDAYS)]))


def merged_hours(hours: DataFrame) -> DataFrame:
    """Rows of several :func:`client_hours` tables added up."""
    return hours.groupBy("client", "hour").agg(*[F.sum(c).alias(c) for c in _HOUR_SUMS])


def profile_of_hours(hours: DataFrame) -> DataFrame:
    """The client table from :func:`client_hours`."""
    best = F.max(F.when(F.col("baskets") > 0, F.struct(
        F.col("baskets"), F.col("hour_products"), F.col("hour").isNotNull(),
        -F.col("hour"), F.col("hour").alias("h"))))
    per_client = (hours.groupBy("client")
                  .agg(F.sum("orders").alias("orders"),
                       F.sum("complete_orders").alias("complete_orders"),
                       F.sum("gap_sum").alias("gap_sum"),
                       F.sum("baskets").alias("baskets"),
                       F.sum("lines").alias("products"),
                       *[F.sum(name).alias(name) for name in WEEKDAYS],
                       best.alias("_best")))
    lined = F.col("baskets") > 0
    return (per_client.where(F.col("complete_orders") > 0)
            .select("client",
                    (F.col("gap_sum") / F.col("complete_orders")).alias("avg_last_days"),
                    "orders",
                    F.when(lined, F.col("products")).alias("products"),
                    *[F.when(lined, F.col(name)).alias(name) for name in WEEKDAYS],
                    F.col("_best.h").alias("typical_hour")))


def client_profile(orders: DataFrame, prior: DataFrame, train: DataFrame) -> DataFrame:
    """The client table: one row per client with a recency value.

    One chain of aggregations over :func:`order_facts`, first per (client,
    hour) and then per client, yields every feature at once: order counts
    and mean gap, line counts per weekday, and the typical hour. The lines
    and orders are each read once. Clients with orders but no lines keep
    NULL products, weekday counts and typical hour.
    """
    return profile_of_hours(client_hours(orders, prior, train))
