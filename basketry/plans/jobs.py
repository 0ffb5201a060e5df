"""End-to-end jobs: curation, segmentation, mining, validation, profiles.

Jobs that write take an output folder; when none is given they write under
the cluster's shared checkpoint folder (``spark.checkpoint.dir``), never a
machine-local one.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.lineage import materialize, spread
from basketry.operators import clients as C
from basketry.operators import curation as T
from basketry.operators import mining as M
from basketry.operators import next_basket as N
from basketry.operators import reports as R
from basketry.operators import segmentation as S
from basketry.operators.profiles import current_shoppers, merge_profile_changes, STATE_COLUMNS
from basketry.operators.quality import check_orders, split_checked
from basketry.plans.mining import item_names
from basketry.plans.segments import fixed_segments
from basketry.sources import curated
from basketry.sources.raw import load_raw_tables, order_lines, read_feed
from basketry.sources.versions import commit, committed, version_path
from basketry.session import work_root


def default_dir(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """An output folder for ``job`` under the shared checkpoint folder."""
    base = f"{work_root(spark)}/basketry/{job}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base


# Curation ------------------------------------------------------------------

def build_curated(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three curated tables from the six raw inputs (lazy)."""
    prior, train, orders = raw["order_lines_prior"], raw["order_lines_train"], raw["shop_orders"]
    return {
        "lines": T.basket_lines(prior, train, orders),
        "clients": C.client_profile(orders, prior, train),
        "catalog": T.product_catalog(raw["products"], raw["aisles"], raw["departments"]),
    }


def curate(spark: SparkSession, folder: str, out_dir: str, fmt: str = "parquet",
           raw_format: str = "parquet") -> dict[str, int]:
    """Read the raw inputs (declared types, required columns checked), build
    and write the curated tables; return each written table's row count."""
    raw = load_raw_tables(spark, folder, raw_format)
    return curated.save_curated(spark, build_curated(raw), out_dir, fmt, source=folder)


def curate_retail_tables(spark: SparkSession, folder: str, out_dir: str | None = None,
                         raw_format: str = "parquet") -> DataFrame:
    """Build and write the line, client and catalogue tables; report row counts."""
    out_dir = out_dir or default_dir(spark, "curated", fresh=True)
    counts = curate(spark, folder, out_dir, raw_format=raw_format)
    return spark.createDataFrame([(n, counts[n]) for n in curated.CURATED_TABLES],
                                 "table_name string, row_count bigint")


def column_contents(tables: dict[str, DataFrame], skip_distinct: tuple[str, ...] = ()) -> DataFrame:
    """(table_name, column_name, filled, distinct_values): non-NULL values of each column, and different ones.

    ``skip_distinct`` names columns whose different values aren't counted.
    """
    out = None
    for name, table in tables.items():
        values = table.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in table.columns])))
        found = (values.groupBy("column_name", "value").count().groupBy("column_name").agg(
            F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("count"))), F.lit(0)).alias("filled"),
            F.count("value").alias("different")).select(
            F.lit(name).alias("table_name"), "column_name", "filled",
            F.when(~F.col("column_name").isin(*skip_distinct), F.col("different")).alias("distinct_values")))
        out = found if out is None else out.unionByName(found)
    return out


def curate_csv_folder(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the curated tables from a folder of CSV files; report what each column holds.

    The files are ``<feed>.csv``, each a file or a folder of part files with a header line.
    """
    out_dir = out_dir or default_dir(spark, "curated", fresh=True)
    counts = curate(spark, folder, out_dir, raw_format="csv")
    tables = {n: df for n, (df, _) in curated.saved_tables(spark, out_dir, counts=counts).items()}
    return column_contents(tables, skip_distinct=("avg_last_days",))


def load_or_build(spark: SparkSession, folder: str, out_dir: str,
                  refresh: bool = False, fmt: str = "parquet", raw_format: str = "parquet"
                  ) -> tuple[dict[str, DataFrame], dict[str, int], bool]:
    """Reuse a complete saved build, else rebuild and rewrite all three tables.

    Returns (tables read from the output folder, their row counts, rebuilt).
    """
    saved = None if refresh else curated.saved_tables(spark, out_dir, fmt, folder)
    rebuilt = saved is None
    if rebuilt:
        curate(spark, folder, out_dir, fmt, raw_format)
        saved = curated.saved_tables(spark, out_dir, fmt, folder)
        if saved is None:
            raise RuntimeError(f"curated tables in {out_dir} failed their check")
    tables = {n: df for n, (df, _) in saved.items()}
    counts = {n: c for n, (_, c) in saved.items()}
    return tables, counts, rebuilt


def reuse_or_rebuild_curated(spark: SparkSession, folder: str,
                             out_dir: str | None = None, refresh: bool = False
                             ) -> DataFrame:
    """Reuse complete saved curated tables, else rebuild all three."""
    out_dir = out_dir or default_dir(
        spark, "curated-reuse/" + hashlib.sha1(folder.encode()).hexdigest()[:16])
    _, counts, rebuilt = load_or_build(spark, folder, out_dir, refresh)
    return spark.createDataFrame(
        [(n, counts[n], rebuilt) for n in curated.CURATED_TABLES],
        "table_name string, row_count bigint, rebuilt boolean")


# Segmentation --------------------------------------------------------------

@dataclass
class SegmentationRun:
    """What a segmentation run reports besides the exported table."""

    segments: DataFrame
    k: int
    cv_scores: list[tuple[int, float]]
    centers: DataFrame
    silhouette: float | None
    report: DataFrame
    exported_rows: int


def run_segmentation(spark: SparkSession, clients: DataFrame, out_dir: str,
                     ks=range(10, 2, -1)) -> SegmentationRun:
    """Score, choose k by cross-validated silhouette, refit, label, export.

    Besides the exported ``predictions``, the folder gets the tables ``search``
    (silhouette per k), ``report`` (:func:`basketry.operators.segmentation.segmentation_report`)
    and ``exported`` (the row count).
    """
    clients = materialize(clients.select("client", "avg_last_days", "orders", "products"))
    cv = S.select_k(clients, ks)
    k = S.chosen_k(cv)
    scores = materialize(S.exact_rfm_deciles(clients))
    centers = S.fit_centers(scores, k)
    assigned = materialize(S.assign_segments(scores, centers))
    back, n = curated.export_segments(spark, assigned, out_dir)
    several = assigned.select("segment").distinct().count() > 1
    sil = S.silhouette_score(assigned, S.RFM_SCORES).first()["silhouette"] if several else None
    frame = S.centers_frame(spark, centers, assigned, k)
    curated.write_table(S.segmentation_report(assigned, frame, sil), f"{out_dir}/report")
    curated.write_table(spark.createDataFrame(cv, "k int, avg_silhouette double"), f"{out_dir}/search")
    return SegmentationRun(back.withColumnRenamed("prediction", "segment"), k, cv, frame, sil,
                           spark.read.parquet(f"{out_dir}/report"), n)


def _segmented_clients(spark: SparkSession, folder: str, out_dir: str | None) -> SegmentationRun:
    prior, train = order_lines(spark, folder)
    clients = C.client_profile(read_feed(spark, folder, "shop_orders"), prior, train)
    return run_segmentation(spark, clients, out_dir or default_dir(spark, "segments", fresh=True))


def segment_clients_by_rfm(spark: SparkSession, folder: str,
                           out_dir: str | None = None) -> DataFrame:
    """Learned RFM segmentation of all clients, exported and read back."""
    return _segmented_clients(spark, folder, out_dir).segments


def segmentation_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Chosen k, silhouette, centres, sizes and client statistics of the learned segments."""
    return _segmented_clients(spark, folder, out_dir).report


def export_segments(spark: SparkSession, folder: str, out_dir: str | None = None
                    ) -> DataFrame:
    """Rule-based segments with the client measures, written as CSV and read back."""
    out_dir = out_dir or default_dir(spark, "export", fresh=True)
    return curated.export_segments(spark, fixed_segments(spark, folder), out_dir)[0]


def segment_demographics(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Sex, age and occupation of the clients in each learned segment, against all clients."""
    shoppers = current_shoppers(merge_profile_changes(None, read_feed(spark, folder, "profile_changes")))
    return S.segment_demographics(segment_clients_by_rfm(spark, folder, out_dir), shoppers)


def segment_migration(spark: SparkSession, folder: str, out_dir: str | None = None,
                      cut: str = "2026-07-01 00:00:00", k: int = 4) -> DataFrame:
    """Each client's scores and segment before and after ``cut``, by one model.

    Decile splits and centres are learned from the orders placed before ``cut`` and
    saved as the table ``model``; both periods are labelled from that table. A
    period in which the client has no profile gives NULLs.
    """
    out_dir = out_dir or default_dir(spark, "migration", fresh=True)
    prior, train = order_lines(spark, folder)
    orders = read_feed(spark, folder, "shop_orders")
    before = F.col("placed_at") < F.lit(cut).cast("timestamp_ntz")
    earlier, later = (materialize(C.client_profile(orders.where(period), prior, train)) for period in (before, ~before))
    inputs = S.rfm_inputs(earlier)
    splits = S.exact_decile_splits(inputs)
    S.save_model(spark, splits, S.fit_centers(S.score_with_splits(inputs, splits), k), f"{out_dir}/model")
    model = S.load_model(spark, f"{out_dir}/model")
    labelled = [S.label_with_model(clients, *model).select("client", *[
        F.col(c).alias(f"{c}_{name}") for c in (*S.RFM_SCORES, "segment")])
        for name, clients in (("earlier", earlier), ("later", later))]
    return labelled[0].join(labelled[1], "client", "full")


def predict_next_basket(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """How likely each product bought before is in the shopper's latest order.

    Writes the tables ``predictions`` and ``quality``: the log loss over known
    baskets beside that of a constant guess.
    """
    out_dir = out_dir or default_dir(spark, "next-basket", fresh=True)
    rows = N.candidates(read_feed(spark, folder, "shop_orders"), *order_lines(spark, folder))
    curated.write_table(N.predict(rows), f"{out_dir}/predictions")
    predictions = spark.read.parquet(f"{out_dir}/predictions")
    curated.write_table(N.log_losses(predictions), f"{out_dir}/quality")
    return predictions


# Mining ------------------------------------------------------------------

def mine_learned_segments(spark: SparkSession, lines: DataFrame, segments: DataFrame | None,
                          names: DataFrame, out_dir: str,
                          thresholds: dict[int, tuple[float, float]] | None = None,
                          default: tuple[float, float] = (0.01, 0.15), least: int = 1) -> DataFrame:
    """Rules within each segment, from curated ``lines`` and any client segmentation.

    ``segments`` has each client's number of ``orders``; it is None if the lines name their segment.
    Writes the tables ``transactions``, ``transaction_counts`` (per segment),
    ``itemsets`` and ``rules`` under ``out_dir`` and returns the rules read back.
    """
    if segments is None:
        baskets = M.basket_items(lines, names)
    else:
        baskets = M.client_basket_items(lines, names, M.mark_common(
            segments.select("client", "segment"), "client", segments.select("client", F.col("orders").alias("count"))))
    curated.write_table(baskets, f"{out_dir}/transactions")
    transactions = spark.read.parquet(f"{out_dir}/transactions")
    curated.write_table(transactions.groupBy("segment").agg(F.count(F.lit(1)).alias("transactions")),
                        f"{out_dir}/transaction_counts")
    itemsets, rules = M.mine_segments(transactions, thresholds, default, least=least)
    curated.write_table(itemsets, f"{out_dir}/itemsets")
    curated.write_table(rules, f"{out_dir}/rules")
    return spark.read.parquet(f"{out_dir}/rules")


def segment_rules_learned(spark: SparkSession, folder: str, out_dir: str | None = None,
                          thresholds: dict[int, tuple[float, float]] | None = None,
                          default: tuple[float, float] = (0.01, 0.15)) -> DataFrame:
    """Association rules among the baskets of each learned client segment."""
    out_dir = out_dir or default_dir(spark, "segment-rules", fresh=True)
    segments = segment_clients_by_rfm(spark, folder, f"{out_dir}/segments")
    lines = M.segmented_lines(*order_lines(spark, folder), read_feed(spark, folder, "shop_orders"), segments)
    return mine_learned_segments(spark, lines, None, item_names(spark, folder), out_dir,
                                 thresholds, default)


def retail_analytics_end_to_end(spark: SparkSession, folder: str,
                                out_dir: str | None = None,
                                thresholds: dict[int, tuple[float, float]] | None = None,
                                default: tuple[float, float] = (0.01, 0.15),
                                raw_format: str = "parquet") -> DataFrame:
    """Raw feeds to curated tables (reused when complete), learned segments,
    and association rules mined within every segment; rules are written
    under the output folder and returned read back. Item sets bought only once
    make no rules, however small a segment is."""
    out_dir = out_dir or default_dir(spark, "end-to-end", fresh=True)
    tables, _, _ = load_or_build(spark, folder, f"{out_dir}/curated", raw_format=raw_format)
    run = run_segmentation(spark, tables["clients"], f"{out_dir}/segments")
    names = M.mark_common(tables["catalog"].select("product_id", F.col("product_name").alias("item")), "product_id",
                          tables["lines"].groupBy("product_id").count())
    # Dealt by basket as bare ids, lines don't travel with their item names.
    lines = spread(tables["lines"].select("basket_id", "product_id", "client_id"), "basket_id")
    return mine_learned_segments(spark, lines, run.segments, names, out_dir,
                                 thresholds, default, least=2)


def exploratory_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every exploratory report in one run, one JSON record per report row.

    Columns: ``report`` (its name), ``position`` (the rank, for rankings) and
    ``record`` (the row as JSON). The four tables every section derives from
    (baskets, clients, catalogue, purchases per product) are computed once
    and saved; the sections then read those small tables instead of
    re-joining the line feeds each time.
    """
    raw = load_raw_tables(spark, folder)
    prior, train, orders = raw["order_lines_prior"], raw["order_lines_train"], raw["shop_orders"]
    rollup = materialize(T.basket_rollup(prior, train, orders))
    clients = materialize(C.client_profile(orders, prior, train))
    cat = materialize(T.product_catalog(raw["products"], raw["aisles"], raw["departments"]))
    purchases = materialize(R.product_purchases(prior, train))
    first_lines = materialize(R.preview(
        T.union_order_lines(prior, train).select("order_id", "product_id"), ["order_id", "product_id"], 10))
    first_orders = orders.join(first_lines.select("order_id").distinct(), "order_id", "left_semi")
    segments = S.fixed_rfm_segments(S.exact_rfm_deciles(clients))
    segmented = M.segmented_orders(orders, segments)
    first_baskets = materialize(R.preview(
        segmented.join(rollup.select(F.col("basket_id").alias("order_id")), "order_id"), ["order_id"], 10))
    shown_lines = (T.union_order_lines(prior, train).join(first_baskets, "order_id")
                   .withColumnRenamed("order_id", "basket_id"))
    names = cat.select("product_id", F.col("product_name").alias("item"))
    overview = R.table_overview([
        ("lines", prior.select("order_id").unionByName(train.select("order_id")),
         T.BASKET_LINE_COLUMNS),
        ("clients", clients, C.PROFILE_COLUMNS),
        ("catalog", cat, cat.columns)])
    sections = [
        ("table_overview", overview),
        ("lines_preview", T.basket_lines(first_lines, first_lines.limit(0), first_orders)),
        ("clients_preview", R.preview(clients, ["client"], 10)),
        ("catalog_preview", R.preview(cat, ["product_id"], 30)),
        ("transactions_preview", M.basket_items(shown_lines, names)),
        ("basket_size_summary", R.basket_size_summary(rollup)),
        ("baskets_by_hour", R.baskets_by_hour(rollup)),
        ("baskets_by_day", R.baskets_by_day(rollup)),
        ("client_items_summary", R.client_items_summary(rollup)),
        ("client_habits_summary", R.client_habits_summary(clients)),
        ("client_weekday_summary", R.client_weekday_summary(clients)),
        ("top_categories_by_products", R.top_categories_by_products(cat)),
        ("category_size_summary", R.category_size_summary(cat)),
        ("top_departments_by_products", R.top_departments_by_products(cat)),
        ("department_size_summary", R.department_size_summary(cat)),
        ("product_purchases_summary", R.product_purchases_summary(purchases)),
        ("top_products", R.top_products(purchases, cat)),
        ("top_departments_by_purchases", R.top_departments_by_purchases(purchases, cat)),
        ("top_categories_by_purchases", R.top_categories_by_purchases(purchases, cat)),
        ("category_purchases_summary", R.category_purchases_summary(purchases, cat)),
    ]
    out = None
    for name, df in sections:
        position = F.col("rank") if "rank" in df.columns else F.lit(None)
        part = df.select(
            F.lit(name).alias("report"), position.cast("int").alias("position"),
            F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("record"))
        out = part if out is None else out.unionByName(part)
    return out


# Feeds -------------------------------------------------------------------

@dataclass
class ValidationRun:
    valid: DataFrame
    quarantine: DataFrame
    valid_count: int
    quarantined_count: int


def run_order_validation(spark: SparkSession, orders: DataFrame, out_dir: str
                         ) -> ValidationRun:
    """Write valid orders, the quarantine (with reasons) and the ``counts`` of both."""
    valid, quarantine = split_checked(materialize(check_orders(orders)))
    curated.write_table(valid, f"{out_dir}/valid_orders")
    curated.write_table(quarantine, f"{out_dir}/quarantine")
    v = spark.read.parquet(f"{out_dir}/valid_orders")
    q = spark.read.parquet(f"{out_dir}/quarantine")
    counts = [("valid", v.count()), ("quarantined", q.count())]
    curated.write_table(spark.createDataFrame(counts, "outcome string, orders long"), f"{out_dir}/counts")
    return ValidationRun(v, q, counts[0][1], counts[1][1])


def validate_order_feed(spark: SparkSession, folder: str, out_dir: str | None = None
                        ) -> DataFrame:
    """Orders breaking a field rule, with the first rule broken."""
    out_dir = out_dir or default_dir(spark, "validation", fresh=True)
    return run_order_validation(spark, read_feed(spark, folder, "shop_orders"), out_dir).quarantine


def read_shopper_state(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The latest committed shopper state stored under ``table_dir``, if any."""
    versions = committed(spark, table_dir)
    return spark.read.parquet(version_path(table_dir, versions[-1])).select(*STATE_COLUMNS) if versions else None


def merge_shopper_table(spark: SparkSession, changes: DataFrame, table_dir: str) -> DataFrame:
    """Merge ``changes`` into the shopper state stored at ``table_dir``.

    Each merge writes a complete new version (see :mod:`basketry.sources.versions`).
    Returns the current shopper table.
    """
    merged = merge_profile_changes(read_shopper_state(spark, table_dir), changes)
    path = commit(spark, table_dir, lambda path: curated.write_table(merged, path))
    return current_shoppers(spark.read.parquet(path))


def upsert_shopper_profiles(spark: SparkSession, folder: str, out_dir: str | None = None
                            ) -> DataFrame:
    """The shopper table after merging the profile change feed."""
    out_dir = out_dir or default_dir(spark, "shoppers", fresh=True)
    return merge_shopper_table(spark, read_feed(spark, folder, "profile_changes"),
                               f"{out_dir}/shopper_state")
