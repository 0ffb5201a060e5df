"""Reading the raw grocery feeds with declared types.

Every input is read by column name and cast to the type declared here, so a
feed that arrives as CSV (all text) or as Parquet with wider or narrower types
yields the same DataFrame. A missing required column stops the read with an
error naming it; optional columns missing from a feed come back as NULL.

The feeds are delivered with repeats: ``shop_orders`` and ``products`` hold
exact copies of some rows (same key, same values), ``profile_changes`` repeats
some changes. :func:`distinct_orders` and :func:`distinct_products` keep one
row per key; they group on the key only, which Spark aggregates map-side before
the shuffle, and they project the needed columns first so the scan reads
nothing else.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Feed:
    """A raw table: its columns with Spark SQL types, and which are required."""

    name: str
    columns: tuple[tuple[str, str], ...]
    required: tuple[str, ...]

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def ddl(self) -> str:
        return ", ".join(f"{c} {t}" for c, t in self.columns)


_LINE_COLUMNS = (
    ("order_id", "bigint"), ("product_id", "bigint"),
    ("add_to_cart_order", "int"), ("reordered", "int"), ("units", "int"),
    ("unit_price", "double"), ("promo_code", "string"),
)

FEEDS: dict[str, Feed] = {f.name: f for f in (
    Feed("shop_orders", (
        ("order_id", "bigint"), ("user_id", "bigint"), ("eval_set", "string"),
        ("order_number", "int"), ("order_dow", "int"),
        ("order_hour_of_day", "int"), ("days_since_prior_order", "double"),
        ("store_id", "bigint"), ("payment_method", "string"),
        ("placed_at", "timestamp_ntz"), ("ingested_at", "timestamp_ntz"),
    ), ("order_id", "user_id", "order_dow", "order_hour_of_day",
        "days_since_prior_order")),
    Feed("order_lines_prior", _LINE_COLUMNS, ("order_id", "product_id")),
    Feed("order_lines_train", _LINE_COLUMNS, ("order_id", "product_id")),
    Feed("line_arrivals", (
        ("arrival_id", "bigint"), ("order_id", "bigint"), ("product_id", "bigint"),
        ("add_to_cart_order", "int"), ("ingested_at", "timestamp_ntz"),
    ), ("arrival_id", "order_id", "product_id", "ingested_at")),
    Feed("products", (
        ("product_id", "bigint"), ("product_name", "string"),
        ("aisle_id", "bigint"), ("department_id", "bigint"),
        ("brand", "string"), ("product_type", "string"),
    ), ("product_id", "product_name", "aisle_id", "department_id")),
    Feed("aisles", (("aisle_id", "bigint"), ("aisle", "string")),
         ("aisle_id", "aisle")),
    Feed("departments", (("department_id", "bigint"), ("department", "string")),
         ("department_id", "department")),
    Feed("stores", (
        ("store_id", "bigint"), ("store_name", "string"), ("city", "string"),
        ("region", "string"), ("store_format", "string"),
        ("opened_at", "timestamp_ntz"),
    ), ("store_id",)),
    Feed("profile_changes", (
        ("change_seq", "bigint"), ("user_id", "bigint"), ("op", "string"),
        ("sex", "string"), ("age", "int"), ("occupation", "string"),
        ("postcode", "string"), ("home_store_id", "bigint"),
        ("updated_at", "timestamp_ntz"),
    ), ("change_seq", "user_id", "op", "updated_at")),
)}

#: The six inputs of the curation job.
CURATION_INPUTS = ("shop_orders", "order_lines_prior", "order_lines_train",
                   "products", "aisles", "departments")


class MissingColumnError(ValueError):
    """A raw feed lacks a column the jobs require."""


def conform(df: DataFrame, feed: Feed, source: str = "") -> DataFrame:
    """Select the feed's columns by name, cast to the declared types.

    Raises :class:`MissingColumnError` naming the first required column that
    is absent. Extra columns in the input are ignored.
    """
    present = {c.lower(): c for c in df.columns}
    for col in feed.required:
        if col.lower() not in present:
            where = f" in {source}" if source else ""
            raise MissingColumnError(
                f"required column '{col}' of {feed.name} is missing{where}")
    exprs = []
    for col, typ in feed.columns:
        source = f"`{present[col.lower()]}`" if col.lower() in present else "NULL"
        exprs.append(f"CAST({source} AS {typ}) AS `{col}`")
    return df.selectExpr(*exprs)


#: How CSV is written so that every text survives: quotes are doubled, outer blanks
#: stay, and empty text is ``""`` while nothing between two commas is NULL.
CSV_FORM = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

_EMPTY = "\x00empty\x00"


def read_csv(spark: SparkSession, path: str, escape: str = '"') -> DataFrame:
    """All columns of a CSV file or folder as text, with line breaks, outer blanks and empty text kept.

    Records may run over several lines, so a file is read by one task: large
    tables come as folders of part files.
    """
    raw = spark.read.options(**CSV_FORM | {"escape": escape}).option("multiLine", True).option(
        "emptyValue", _EMPTY).csv(path)
    return raw.select(*[F.when(F.col(f"`{c}`") == _EMPTY, "").otherwise(F.col(f"`{c}`")).alias(c) for c in raw.columns])


def csv_scan(spark: SparkSession, path: str, schema: str | None = None,
             escape: str = '"') -> DataFrame:
    """Read a comma-separated file or folder with a header.

    With ``schema`` (a DDL string) the text columns are cast by name to the
    declared types, so column order in the file does not matter and no pass
    is spent inferring types; without it, types are inferred. Quotes inside
    quoted fields are escaped by doubling them unless ``escape`` says otherwise.
    """
    if schema is None:
        return spark.read.option("header", True).option("escape", escape).option("multiLine", True).option(
            "inferSchema", True).csv(path)
    raw = read_csv(spark, path, escape)
    present = {c.lower(): c for c in raw.columns}
    columns = []
    for field in StructType.fromDDL(schema):
        if field.name.lower() not in present:
            raise MissingColumnError(f"column '{field.name}' is missing in {path}")
        columns.append(F.col(f"`{present[field.name.lower()]}`").cast(field.dataType).alias(field.name))
    return raw.select(*columns)


def read_feed(spark: SparkSession, folder: str, name: str,
              fmt: str = "parquet", csv_escape: str = '"') -> DataFrame:
    """Read one raw feed from ``folder`` as Parquet or CSV with declared types.

    Parquet is found as ``<name>.parquet``; CSV as ``<name>.csv`` (a file or a
    folder of part files) with a header. CSV is read as text and cast by
    column name, so column order in the file does not matter; quotes inside
    quoted fields are escaped by doubling them, as spreadsheets write them.
    """
    feed = FEEDS[name]
    base = folder.rstrip("/")
    if fmt == "parquet":
        path = f"{base}/{name}.parquet"
        raw = spark.read.parquet(path)
    elif fmt == "csv":
        path = f"{base}/{name}.csv"
        raw = read_csv(spark, path, csv_escape)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return conform(raw, feed, path)


def load_raw_tables(spark: SparkSession, folder: str, fmt: str = "parquet",
                    names: tuple[str, ...] = CURATION_INPUTS
                    ) -> dict[str, DataFrame]:
    """Read the named feeds (by default the six curation inputs)."""
    return {n: read_feed(spark, folder, n, fmt) for n in names}


def order_lines(spark: SparkSession, folder: str, fmt: str = "parquet"
                ) -> tuple[DataFrame, DataFrame]:
    """The prior and train order-line feeds."""
    return (read_feed(spark, folder, "order_lines_prior", fmt),
            read_feed(spark, folder, "order_lines_train", fmt))


ORDER_FIELDS = ("order_id", "user_id", "order_dow", "order_hour_of_day",
                "days_since_prior_order")


def distinct_orders(orders: DataFrame, columns=ORDER_FIELDS) -> DataFrame:
    """One row per order_id over the given columns.

    Repeated deliveries of an order are identical rows, so any copy will do;
    grouping on the key alone lets Spark drop copies map-side and leaves the
    result hash-partitioned on ``order_id``, ready for a join on it.
    """
    cols = [c for c in columns if c != "order_id"]
    return (orders.select("order_id", *cols)
            .groupBy("order_id")
            .agg(*[F.first(c).alias(c) for c in cols]))


def distinct_products(products: DataFrame,
                      columns=("product_id", "product_name", "aisle_id",
                               "department_id")) -> DataFrame:
    """One row per product_id (repeated product rows are identical copies)."""
    cols = [c for c in columns if c != "product_id"]
    return (products.select("product_id", *cols)
            .groupBy("product_id")
            .agg(*[F.first(c).alias(c) for c in cols]))
