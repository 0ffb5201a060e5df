"""Orders seen against their shopper's profile at the time and against their store's usual baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import outliers
from basketry.operators import profile_history as P
from basketry.plans.jobs import default_dir
from basketry.sources import curated
from basketry.sources.raw import order_lines, read_feed


def profile_at_order_time(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Each order with the shopper profile valid when it was placed; writes the table ``profile_history``."""
    path = f"{out_dir or default_dir(spark, 'profile-history', fresh=True)}/profile_history"
    curated.write_table(P.profile_history(read_feed(spark, folder, "profile_changes")), path)
    return P.profile_at_order_time(read_feed(spark, folder, "shop_orders"), spark.read.parquet(path))


def unusual_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Baskets with a value far outside the range that is usual in their store."""
    return outliers.unusual_baskets(outliers.basket_values(read_feed(spark, folder, "shop_orders"), *order_lines(spark, folder)))
