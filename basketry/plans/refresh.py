"""Keeping the line and client tables current without rebuilding them.

Besides the two tables, a folder of curated tables holds what a delivery is
merged into: the ids of all orders seen, and partial sums per client and hour,
from which every column of the client table follows. A delivery is reduced to
orders not seen before. Their lines are added to the line table as a part of
its own, and their sums to those of their clients. Earlier lines are not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from basketry.functions.lineage import materialize
from basketry.operators import clients as C
from basketry.operators import curation as T
from basketry.sources.raw import ORDER_FIELDS, distinct_orders
from basketry.sources.versions import commit, committed, version_path


def _parts(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    paths = [f"{version_path(folder, v)}/{name}" for v in committed(spark, folder)]
    return spark.read.parquet(*paths) if paths else None


def current_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The line table: the lines of all deliveries."""
    return _parts(spark, folder, "lines")


def current_clients(spark: SparkSession, folder: str) -> DataFrame:
    """The client table after the latest delivery."""
    return spark.read.parquet(f"{version_path(folder, committed(spark, folder)[-1])}/clients")


def apply_delivery(spark: SparkSession, folder: str, orders: DataFrame, prior: DataFrame, train: DataFrame) -> DataFrame:
    """Add a delivery of orders and their lines to the tables in ``folder``; returns the client table.

    ``refreshed`` tells whether the client has an order in the delivery. Orders
    seen before are left out with their lines, so a repeated delivery changes
    nothing. The first delivery makes the tables, and only it may bring lines that
    name no order; later, lines count with the order that they were delivered with.
    """
    known = _parts(spark, folder, "orders")
    delivered = distinct_orders(orders, ORDER_FIELDS)
    new = materialize(delivered if known is None else delivered.join(known, "order_id", "left_anti"))
    if known is None or not new.isEmpty():
        ids = new.select("order_id")
        lines = [feed if known is None else feed.join(ids.hint("shuffle_hash"), "order_id", "left_semi")
                 for feed in (f.select("order_id", "product_id") for f in (prior, train))]

        def write(path: str) -> None:
            T.basket_lines(*lines, new).write.mode("overwrite").parquet(f"{path}/lines")
            ids.write.mode("overwrite").parquet(f"{path}/orders")
            sums = C.client_hours(new, *lines)
            if known is not None:
                earlier = spark.read.parquet(f"{version_path(folder, committed(spark, folder)[-1])}/client_hours")
                sums = C.merged_hours(earlier.unionByName(sums))
            sums.write.mode("overwrite").parquet(f"{path}/client_hours")
            C.profile_of_hours(spark.read.parquet(f"{path}/client_hours")).write.mode("overwrite").parquet(f"{path}/clients")

        commit(spark, folder, write)
    touched = orders.select(F.col("user_id").alias("client"), F.lit(True).alias("refreshed")).distinct()
    return current_clients(spark, folder).join(touched, "client", "left").withColumn(
        "refreshed", F.coalesce("refreshed", F.lit(False)))
