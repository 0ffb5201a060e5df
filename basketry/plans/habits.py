"""What clients buy together, take up one after another, and when they return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.functions.lineage import materialize
from basketry.operators import mining as M
from basketry.operators.closed_sets import closed_itemsets as mine_closed_itemsets
from basketry.operators.take_up import first_purchases, take_up_sequences
from basketry.operators.waits import time_to_next_order as estimate_waits
from basketry.plans.jobs import segment_clients_by_rfm
from basketry.plans.mining import SUPPORT, item_names
from basketry.plans.tables import catalog
from basketry.sources.raw import order_lines, read_feed


def closed_itemsets(spark: SparkSession, folder: str, support: float = SUPPORT) -> DataFrame:
    """Frequent itemsets of each learned segment, without those that an equally frequent larger set covers."""
    segments = materialize(segment_clients_by_rfm(spark, folder).select("client", "segment"))
    lines = M.segmented_lines(*order_lines(spark, folder), read_feed(spark, folder, "shop_orders"), segments)
    return mine_closed_itemsets(materialize(M.basket_items(lines, item_names(spark, folder))), support)


def category_take_up_sequences(spark: SparkSession, folder: str, share: float = 0.1) -> DataFrame:
    """Sequences in which at least a tenth of all clients took up product categories."""
    firsts = first_purchases(read_feed(spark, folder, "shop_orders"), *order_lines(spark, folder),
                             materialize(catalog(spark, folder)))
    return take_up_sequences(materialize(firsts), share)


def time_to_next_order(spark: SparkSession, folder: str) -> DataFrame:
    """Per learned segment, the share of clients who still wait after each number of days."""
    return estimate_waits(read_feed(spark, folder, "shop_orders"), segment_clients_by_rfm(spark, folder))
