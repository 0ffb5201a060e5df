"""Curation: order lines, basket lines, baskets and the product catalogue.

Most client-level features only need one row per basket, not one per line.
:func:`basket_rollup` therefore counts lines per ``order_id`` first (a
map-side partial aggregate) and only then joins the de-duplicated orders.
Both sides of that join come out of an aggregation on ``order_id``, so they
are already hash-partitioned on the join key and the join adds no shuffle;
the joined table is about one eighth the size of the line table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.sources.raw import distinct_orders, distinct_products

LINE_COLUMNS = ["order_id", "product_id", "add_to_cart_order", "reordered",
                "units", "unit_price", "promo_code"]

BASKET_LINE_COLUMNS = ["basket_id", "product_id", "client_id",
                       "purchase_hour", "purchase_day"]


def union_order_lines(prior: DataFrame, train: DataFrame) -> DataFrame:
    """All order lines of both feeds, repeats kept, tagged with their feed."""
    return (prior.select(*LINE_COLUMNS, F.lit("prior").alias("source"))
            .unionByName(train.select(*LINE_COLUMNS,
                                      F.lit("train").alias("source"))))


def _lines(prior: DataFrame, train: DataFrame, cols=("order_id", "product_id")
           ) -> DataFrame:
    return prior.select(*cols).unionByName(train.select(*cols))


def basket_lines(prior: DataFrame, train: DataFrame, orders: DataFrame
                 ) -> DataFrame:
    """Every order line with the client, hour and weekday of its order.

    A left join from the lines: the row count equals the line count, a line
    of an unknown order keeps NULL order fields, and orders without lines do
    not appear. Orders are de-duplicated on ``order_id`` first, so a
    re-delivered order cannot multiply its lines. Each task looks its lines up
    in a hash table of its orders, so the lines are never sorted.
    """
    o = distinct_orders(orders, ("order_id", "user_id", "order_hour_of_day",
                                 "order_dow"))
    return (_lines(prior, train)
            .join(o.hint("shuffle_hash"), "order_id", "left")
            .select(F.col("order_id").alias("basket_id"), "product_id",
                    F.col("user_id").alias("client_id"),
                    F.col("order_hour_of_day").alias("purchase_hour"),
                    F.col("order_dow").alias("purchase_day")))


def basket_rollup(prior: DataFrame, train: DataFrame, orders: DataFrame
                  ) -> DataFrame:
    """One row per basket (order with lines): line counts and order fields.

    Columns: ``basket_id``, ``lines`` (all rows, NULL products included),
    ``products`` (rows with a product), ``client_id``, ``hour``, ``day``.
    Fields of an unknown order are NULL.
    """
    per_order = (_lines(prior, train)
                 .groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.count("product_id").alias("products")))
    o = distinct_orders(orders, ("order_id", "user_id", "order_hour_of_day",
                                 "order_dow"))
    return (per_order.join(o, "order_id", "left")
            .select(F.col("order_id").alias("basket_id"), "lines", "products",
                    F.col("user_id").alias("client_id"),
                    F.col("order_hour_of_day").alias("hour"),
                    F.col("order_dow").alias("day")))


def product_catalog(products: DataFrame, aisles: DataFrame,
                    departments: DataFrame) -> DataFrame:
    """One row per product with its aisle name as ``category`` and its
    department name; NULL where the id is NULL or names nothing.

    Aisles and departments are small reference tables (ids are unique), so
    Spark's size-based planning broadcasts them; the products are grouped on
    their id once, map-side first.
    """
    p = distinct_products(products)
    a = aisles.select("aisle_id", F.col("aisle").alias("category"))
    d = departments.select("department_id", "department")
    return (p.join(a, "aisle_id", "left")
            .join(d, "department_id", "left")
            .select("product_id", "product_name", "category", "department"))
