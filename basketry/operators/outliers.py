"""Baskets whose value lies far outside the usual range of their store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.lineage import materialize
from basketry.functions.quantiles import exact_quantiles_by
from basketry.sources.raw import distinct_orders


def basket_values(orders: DataFrame, prior: DataFrame, train: DataFrame) -> DataFrame:
    """(order_id, store_id, value_cents) of orders with lines; a line without a price adds nothing."""
    columns = ("order_id", "units", "unit_price")
    cents = F.coalesce(F.col("units") * F.round(F.col("unit_price") * 100).cast("long"), F.lit(0))
    values = prior.select(*columns).unionByName(train.select(*columns)).groupBy("order_id").agg(F.sum(cents).alias("value_cents"))
    return distinct_orders(orders, ("order_id", "store_id")).join(values, "order_id").select("order_id", "store_id", "value_cents")


def unusual_baskets(values: DataFrame, spread: float = 1.5) -> DataFrame:
    """Baskets over ``spread`` quartile ranges above the upper or below the lower quartile of their store.

    Quartiles are exact; baskets without a store form a group of their own.
    """
    values = materialize(values)
    quartiles = exact_quantiles_by(values, "store_id", ["value_cents"], [0.25, 0.75]).select(
        F.col("store_id").alias("store"), *[F.col("values")[i].cast("long").alias(name) for i, name in enumerate(["p25", "p75"])])
    reach = F.lit(float(spread)) * (F.col("p75") - F.col("p25"))
    return values.join(quartiles, F.col("store_id").eqNullSafe(F.col("store"))).where(
        (F.col("value_cents") > F.col("p75") + reach) | (F.col("value_cents") < F.col("p25") - reach)).drop("store")
