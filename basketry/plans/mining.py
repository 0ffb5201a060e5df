"""Basket-mining jobs over a folder of raw feeds.

Transactions are the baskets of clients in the rule-based RFM segments
(:func:`basketry.plans.segments.fixed_segments`). They are saved once per
job and every mining pass reads them back, so several passes do
not recompute the joins behind them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.lineage import materialize
from basketry.operators import mining as M
from basketry.operators import reports as R
from basketry.plans.segments import fixed_segments
from basketry.plans.tables import catalog
from basketry.sources.raw import distinct_products, order_lines, read_feed

SEGMENT = 1
SUPPORT = 0.01
CONFIDENCE = 0.15


def item_names(spark: SparkSession, folder: str, item_col: str = "product_name") -> DataFrame:
    """(product_id, item, common), saved so that Spark plans joins with its actual size.

    ``common`` marks the products in the most order lines.
    """
    source = (distinct_products(read_feed(spark, folder, "products")) if item_col == "product_name"
              else catalog(spark, folder))
    prior, train = order_lines(spark, folder)
    return M.mark_common(source.select("product_id", F.col(item_col).alias("item")), "product_id",
                         prior.select("product_id").unionByName(train.select("product_id")).groupBy("product_id").count())


def segmented_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line of a client in a rule-based segment."""
    prior, train = order_lines(spark, folder)
    return M.segmented_lines(prior, train, read_feed(spark, folder, "shop_orders"),
                             fixed_segments(spark, folder))


def transactions(spark: SparkSession, folder: str, item_col: str = "product_name"
                 ) -> DataFrame:
    """One transaction per basket of a client in a rule-based segment."""
    return M.basket_items(segmented_lines(spark, folder), item_names(spark, folder, item_col))


def _segment(spark, folder, item_col="product_name", segment=SEGMENT):
    t = transactions(spark, folder, item_col)
    return materialize(t.where(F.col("segment") == F.lit(segment)))


def basket_items(spark: SparkSession, folder: str) -> DataFrame:
    """One transaction per segmented basket: item names, line count, client, segment."""
    return transactions(spark, folder)


def segment_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Segment 1's transactions, largest baskets first."""
    return M.segment_baskets(transactions(spark, folder), SEGMENT)


def segment_basket_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment: transactions, distinct clients and lines."""
    prior, train = order_lines(spark, folder)
    return M.segment_basket_counts(prior, train, read_feed(spark, folder, "shop_orders"),
                                   fixed_segments(spark, folder))


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent product-name itemsets in segment 1 at support 0.01."""
    return M.frequent_itemsets(_segment(spark, folder), SUPPORT)


def association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules in segment 1 at support 0.01 and confidence 0.15."""
    return M.association_rules(_segment(spark, folder), SUPPORT, CONFIDENCE)


def segment_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules mined within every segment with its own thresholds."""
    t = materialize(transactions(spark, folder))
    return M.segment_rules(t, default=(SUPPORT, CONFIDENCE))


def recommend_items(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment-1 basket, consequents of the rules it satisfies, less its items."""
    t = _segment(spark, folder)
    rules = materialize(M.association_rules(t, SUPPORT, CONFIDENCE))
    return M.recommend_items(t, rules)


def category_association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules over aisle categories in segment 1."""
    return M.association_rules(_segment(spark, folder, "category"), SUPPORT, CONFIDENCE)


def department_frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent department itemsets in segment 1."""
    return M.frequent_itemsets(_segment(spark, folder, "department"), SUPPORT)


def segment_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment, the ten products bought in the most lines."""
    return R.segment_top_products(segmented_lines(spark, folder), item_names(spark, folder))
