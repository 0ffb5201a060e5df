"""Exploratory reports over basket lines, baskets, clients and the catalogue.

Rankings break ties by their key, ascending, with NULL last; a NULL category
or department is a group of its own. Aggregation always comes before any join
with the catalogue: purchases are counted per product (map-side partial
counts absorb the most popular products), and only the per-product result is
joined, on a key both sides are already partitioned by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.ranking import top_n, top_n_per_group
from basketry.functions.stats import summary_stats
from basketry.operators.clients import WEEKDAYS
from basketry.sources.raw import distinct_orders


def table_overview(tables: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """(table_name, row_count, columns) for each (name, table, columns) given.

    One global count per table, unioned; the column list is the one given,
    in the order the table defines.
    """
    out = None
    for name, df, cols in tables:
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.array(*[F.lit(c) for c in cols]).alias("columns"))
        out = row if out is None else out.unionByName(row)
    return out


def preview(df: DataFrame, keys: list[str], n: int) -> DataFrame:
    """The first ``n`` rows by ``keys`` (a distributed top-k, not a full sort)."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys]).limit(n)


def baskets_view(rollup: DataFrame) -> DataFrame:
    """One row per basket: non-NULL product lines, client, hour and day."""
    return rollup.select("basket_id", "products", "client_id", "hour", "day")


def basket_size_summary(rollup: DataFrame) -> DataFrame:
    return summary_stats(
        rollup.select(F.col("products").alias("products_by_basket")),
        ["products_by_basket"])


def _baskets_by(rollup: DataFrame, key: str) -> DataFrame:
    return (rollup.groupBy(key).agg(F.count(F.lit(1)).alias("baskets"))
            .orderBy(F.desc("baskets"), F.asc_nulls_last(key)))


def baskets_by_hour(rollup: DataFrame) -> DataFrame:
    """Baskets (not lines) per hour of day, busiest first."""
    return _baskets_by(rollup, "hour")


def baskets_by_day(rollup: DataFrame) -> DataFrame:
    """Baskets per weekday code (0 = Saturday), busiest first."""
    return _baskets_by(rollup, "day")


def client_items(rollup: DataFrame) -> DataFrame:
    return (rollup.where(F.col("client_id").isNotNull())
            .groupBy("client_id")
            .agg(F.sum("products").alias("products_by_client")))


def client_items_summary(rollup: DataFrame) -> DataFrame:
    """Summary of client ids and of product lines per client."""
    return summary_stats(client_items(rollup), ["client_id", "products_by_client"])


def client_habits_summary(clients: DataFrame) -> DataFrame:
    return summary_stats(clients, ["products", "avg_last_days", "typical_hour"])


def client_weekday_summary(clients: DataFrame) -> DataFrame:
    return summary_stats(clients, ["orders", *WEEKDAYS])


def _products_by(catalog: DataFrame, key: str) -> DataFrame:
    return catalog.groupBy(key).agg(F.count("product_id").alias(f"products_by_{key}"))


def top_categories_by_products(catalog: DataFrame, n: int = 5) -> DataFrame:
    g = _products_by(catalog, "category")
    return top_n(g, n, [F.desc("products_by_category"), F.asc_nulls_last("category")])


def category_size_summary(catalog: DataFrame) -> DataFrame:
    return summary_stats(_products_by(catalog, "category"), ["products_by_category"])


def top_departments_by_products(catalog: DataFrame, n: int = 5) -> DataFrame:
    g = _products_by(catalog, "department")
    return top_n(g, n, [F.desc("products_by_department"),
                        F.asc_nulls_last("department")])


def department_size_summary(catalog: DataFrame) -> DataFrame:
    return summary_stats(_products_by(catalog, "department"),
                         ["products_by_department"])


def product_purchases(prior: DataFrame, train: DataFrame) -> DataFrame:
    """(product_id, purchases): order lines per sold product, any order."""
    lines = prior.select("product_id").unionByName(train.select("product_id"))
    return (lines.where(F.col("product_id").isNotNull())
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("purchases")))


def product_purchases_summary(purchases: DataFrame) -> DataFrame:
    return summary_stats(purchases, ["product_id", "purchases"])


def top_products(purchases: DataFrame, catalog: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best sellers with name, category and department.

    The top-k runs on the per-product counts; only its ``n`` rows meet the
    catalogue.
    """
    best = top_n(purchases, n, [F.desc("purchases"), F.asc("product_id")])
    return (best.join(catalog, "product_id", "left")
            .select("rank", "product_id", "purchases", "product_name",
                    "category", "department")
            .orderBy("rank"))


def purchases_by(purchases: DataFrame, catalog: DataFrame, key: str) -> DataFrame:
    """Lines per catalogue group (category or department), NULL a group."""
    return (purchases.join(catalog.select("product_id", key), "product_id", "left")
            .groupBy(key).agg(F.sum("purchases").alias(f"purchases_by_{key}")))


def top_departments_by_purchases(purchases: DataFrame, catalog: DataFrame,
                                 n: int = 10) -> DataFrame:
    g = purchases_by(purchases, catalog, "department")
    return top_n(g, n, [F.desc("purchases_by_department"),
                        F.asc_nulls_last("department")])


def top_categories_by_purchases(purchases: DataFrame, catalog: DataFrame,
                                n: int = 10) -> DataFrame:
    g = purchases_by(purchases, catalog, "category")
    return top_n(g, n, [F.desc("purchases_by_category"),
                        F.asc_nulls_last("category")])


def category_purchases_summary(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Summary of lines per category and of the category names themselves."""
    g = purchases_by(purchases, catalog, "category")
    return summary_stats(g, ["purchases_by_category"], text_columns=["category"])


def approx_distinct_clients_per_product(lines: DataFrame, log2_registers: int = 14) -> DataFrame:
    """(product_id, clients): HyperLogLog estimate of distinct buyers.

    Sketches merge map-side, so even the product in a tenth of all lines
    sends one sketch per map task, and a sketch of few buyers stays small. With
    2 ** 14 registers the standard error is below 1 %.
    """
    return (lines.where(F.col("product_id").isNotNull() & F.col("client_id").isNotNull())
            .groupBy("product_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("client_id", log2_registers)).alias("clients")))


def segment_top_products(lines: DataFrame, names: DataFrame, n: int = 10) -> DataFrame:
    """Per segment, the ``n`` products bought in the most lines, with names.

    ``lines`` has (product_id, segment) per line, ``names`` (product_id, item).
    Purchases are counted with map-side partial counts, one per segment and
    product, and only the winners are named.
    """
    per_segment = (lines.where(F.col("product_id").isNotNull())
                   .groupBy("segment", "product_id")
                   .agg(F.count(F.lit(1)).alias("purchases")))
    best = top_n_per_group(per_segment, "segment", n,
                           [F.desc("purchases"), F.asc("product_id")])
    return (best.join(names.select("product_id", F.col("item").alias("product_name")), "product_id", "left")
            .select("segment", "rank", "product_id", "purchases", "product_name")
            .orderBy("segment", "rank"))


def store_order_summary(orders: DataFrame, prior: DataFrame, train: DataFrame,
                        stores: DataFrame) -> DataFrame:
    """Per store (NULL store a group): orders, baskets, lines, lines per basket.

    Lines are counted per order before meeting the orders, and the counts
    are rolled up per store with map-side partial sums, so the store that
    takes a quarter of all orders never gathers its orders in one task. The
    store attributes come from the small store table last.
    """
    per_order = (prior.select("order_id").unionByName(train.select("order_id"))
                 .groupBy("order_id").agg(F.count(F.lit(1)).alias("lines")))
    per_store = (distinct_orders(orders, ("order_id", "store_id"))
                 .join(per_order, "order_id", "left")
                 .groupBy("store_id")
                 .agg(F.count(F.lit(1)).alias("orders"),
                      F.count("lines").alias("baskets"),
                      F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines")))
    info = stores.select("store_id", "store_name", "city", "store_format").dropDuplicates(["store_id"])
    return (per_store.join(info, "store_id", "left")
            .select("store_id", "store_name", "city", "store_format", "orders", "baskets",
                    "lines", F.try_divide(F.col("lines"), F.col("baskets")).alias("lines_per_basket")))


def reorder_rate_by_product(prior: DataFrame, train: DataFrame, catalog: DataFrame
                            ) -> DataFrame:
    """Per sold product: lines, lines flagged as repeat purchases, their share."""
    lines = (prior.select("product_id", "reordered")
             .unionByName(train.select("product_id", "reordered")))
    per_product = (lines.where(F.col("product_id").isNotNull())
                   .groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("lines"),
                        F.sum(F.when(F.col("reordered") == 1, 1).otherwise(0))
                        .cast("bigint").alias("reordered_lines")))
    return (per_product.join(catalog.select("product_id", "product_name"), "product_id", "left")
            .select("product_id", "product_name", "lines", "reordered_lines",
                    (F.col("reordered_lines") / F.col("lines")).alias("reorder_rate")))


def sales_cube(prior: DataFrame, train: DataFrame, orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Baskets, lines, units and revenue by month, store and department, with all totals.

    ``all_months``, ``all_stores`` and ``all_departments`` mark totals, so a NULL
    value stays apart from one. An order has one month and one store: lines are
    first summed per order and department, and per order, after which distinct
    baskets are plain counts and every total is a sum of partial sums.
    """
    columns = ["order_id", "product_id", "units", "unit_price"]
    lines = prior.select(*columns).unionByName(train.select(*columns))
    sums = [F.sum("lines").alias("lines"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")]
    per_department = (
        lines.join(catalog.select("product_id", "department"), "product_id", "left")
        .groupBy("order_id", "department")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("units").alias("units"),
             F.sum(F.col("units") * F.coalesce("unit_price", F.lit(0.0))).alias("revenue")))
    placed = distinct_orders(orders, ("order_id", "placed_at", "store_id")).select(
        "order_id", F.trunc("placed_at", "month").alias("month"), "store_id")
    known = per_department.join(placed, "order_id", "left")
    baskets = known.groupBy("order_id", "month", "store_id").agg(*sums)
    totals = [F.grouping("month").cast("boolean").alias("all_months"),
              F.grouping("store_id").cast("boolean").alias("all_stores")]
    figures = [F.count(F.lit(1)).alias("baskets"), *sums]
    pairs = [["month", "store_id"], ["month"], ["store_id"], []]
    month, store, department = F.col("month"), F.col("store_id"), F.col("department")
    by_department = known.groupingSets(
        [[*map(F.col, sets), department] for sets in pairs], month, store, department).agg(
        *totals, F.lit(False).alias("all_departments"), *figures)
    over_departments = baskets.groupingSets([list(map(F.col, sets)) for sets in pairs], month, store).agg(
        *totals, F.lit(True).alias("all_departments"), *figures).withColumn("department", F.lit(None).cast("string"))
    return by_department.unionByName(over_departments).select(
        "month", "store_id", "department", "all_months", "all_stores", "all_departments",
        "baskets", "lines", "units", "revenue")
