"""Jobs over a folder of raw feeds: curated tables, client features, reports.

Each function takes a session and the folder holding the raw feeds (one
Parquet file per feed, see :mod:`basketry.sources.raw`) and returns a lazy
DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.functions.lineage import materialize
from basketry.operators import clients as C
from basketry.operators import curation as T
from basketry.operators import reports as R
from basketry.sources.raw import order_lines, read_feed


def _orders(spark, folder):
    return read_feed(spark, folder, "shop_orders")


def _rollup(spark, folder):
    prior, train = order_lines(spark, folder)
    return T.basket_rollup(prior, train, _orders(spark, folder))


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The product catalogue: one row per product with category and department names."""
    return T.product_catalog(read_feed(spark, folder, "products"),
                             read_feed(spark, folder, "aisles"),
                             read_feed(spark, folder, "departments"))


def lines(spark: SparkSession, folder: str) -> DataFrame:
    """The basket-line table: every order line with its order's client, hour and weekday."""
    prior, train = order_lines(spark, folder)
    return T.basket_lines(prior, train, _orders(spark, folder))


def clients(spark: SparkSession, folder: str) -> DataFrame:
    """The client table (recency, frequency, item count, weekday lines, typical hour)."""
    prior, train = order_lines(spark, folder)
    return C.client_profile(_orders(spark, folder), prior, train)


def _purchases(spark, folder):
    return R.product_purchases(*order_lines(spark, folder))


# Curation ------------------------------------------------------------------

def union_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Both order-line feeds stacked, every row kept, tagged 'prior' or 'train'."""
    return T.union_order_lines(*order_lines(spark, folder))


def basket_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line with the client, hour and weekday of its order (NULL if unknown)."""
    return lines(spark, folder)


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Products with their aisle name as category and their department name."""
    return catalog(spark, folder)


# Client features -----------------------------------------------------------

def client_avg_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per client, the mean days between orders over orders with every key field."""
    return C.client_avg_gap(_orders(spark, folder))


def client_order_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per client, the number of distinct orders."""
    return C.client_order_count(_orders(spark, folder))


def client_item_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per client, the number of order lines bought (NULL products included)."""
    return C.client_item_count(_rollup(spark, folder))


def client_hour_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per client and hour, distinct baskets and lines with a product."""
    return C.client_hour_activity(_rollup(spark, folder))


def client_typical_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per client, the hour with most baskets, then most products, then earliest."""
    return C.client_typical_hour(C.client_hour_activity(_rollup(spark, folder)))


def client_weekday_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Per client, lines bought on each weekday, seven zero-filled columns."""
    return C.client_weekday_pivot(_rollup(spark, folder))


def client_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The client table: recency, frequency, item count, weekday lines, typical hour."""
    return clients(spark, folder)


def client_avg_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per client, the mean hour of day of its orders."""
    return C.client_avg_hour(_orders(spark, folder))


# Reports -------------------------------------------------------------------

def table_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and columns of the three curated tables.

    The line table has exactly one row per raw line (a left join from the
    lines on a de-duplicated key), so its count is the sum of the two feeds'
    counts, which Parquet answers from file footers.
    """
    prior, train = order_lines(spark, folder)
    return R.table_overview([
        ("lines", prior.select("order_id").unionByName(train.select("order_id")),
         T.BASKET_LINE_COLUMNS),
        ("clients", C.client_avg_gap(_orders(spark, folder)), C.PROFILE_COLUMNS),
        ("catalog", catalog(spark, folder), ["product_id", "product_name",
                                             "category", "department"]),
    ])


def summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Typed statistics of order weekday, hour and days since the prior order."""
    from basketry.functions.stats import summary_stats as stats
    from basketry.sources.raw import distinct_orders
    o = distinct_orders(_orders(spark, folder),
                        ("order_id", "order_dow", "order_hour_of_day",
                         "days_since_prior_order"))
    return stats(o, ["order_dow", "order_hour_of_day", "days_since_prior_order"])


def basket_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per basket: lines with a product, client, hour and weekday."""
    return R.baskets_view(_rollup(spark, folder))


def basket_size_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of basket size (lines with a product per basket)."""
    return R.basket_size_summary(_rollup(spark, folder))


def baskets_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Baskets per hour of day, busiest first."""
    return R.baskets_by_hour(_rollup(spark, folder))


def baskets_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Baskets per weekday code (0 = Saturday), busiest first."""
    return R.baskets_by_day(_rollup(spark, folder))


def client_items_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of client ids and of lines bought per client."""
    return R.client_items_summary(_rollup(spark, folder))


def client_habits_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of client item counts, mean order gap and typical hour."""
    return R.client_habits_summary(clients(spark, folder))


def client_weekday_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of order counts and of the seven weekday line counts."""
    return R.client_weekday_summary(clients(spark, folder))


def top_categories_by_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five categories holding the most products."""
    return R.top_categories_by_products(catalog(spark, folder))


def category_size_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of the number of products per category."""
    return R.category_size_summary(catalog(spark, folder))


def top_departments_by_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five departments holding the most products."""
    return R.top_departments_by_products(catalog(spark, folder))


def department_size_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of the number of products per department."""
    return R.department_size_summary(catalog(spark, folder))


def product_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines per sold product."""
    return _purchases(spark, folder)


def product_purchases_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of product ids and of lines per sold product."""
    return R.product_purchases_summary(_purchases(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-selling products with name, category and department."""
    return R.top_products(_purchases(spark, folder), catalog(spark, folder))


def top_departments_by_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """The ten departments with the most order lines."""
    return R.top_departments_by_purchases(_purchases(spark, folder),
                                          catalog(spark, folder))


def top_categories_by_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """The ten categories with the most order lines."""
    return R.top_categories_by_purchases(_purchases(spark, folder),
                                         catalog(spark, folder))


def category_purchases_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of lines per category and of the category names."""
    return R.category_purchases_summary(_purchases(spark, folder),
                                        catalog(spark, folder))


def approx_distinct_clients_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Per sold product, an estimate of its distinct buyers."""
    return R.approx_distinct_clients_per_product(lines(spark, folder))


def store_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per store: orders, baskets, lines and lines per basket, with store details."""
    return R.store_order_summary(_orders(spark, folder), *order_lines(spark, folder),
                                 read_feed(spark, folder, "stores"))


def reorder_rate_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Per sold product: lines, repeat-purchase lines and their share."""
    return R.reorder_rate_by_product(*order_lines(spark, folder), catalog(spark, folder))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units, lines and baskets by month, store and department, with all totals.

    The products' departments are saved first: Spark then knows their size and
    broadcasts them while they are small, instead of shuffling all lines by product.
    """
    departments = materialize(catalog(spark, folder).select("product_id", "department"))
    return R.sales_cube(*order_lines(spark, folder), _orders(spark, folder), departments)
