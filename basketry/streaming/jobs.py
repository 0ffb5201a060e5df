"""Continuous versions of the curation and counting jobs.

Every job reads its feeds as streams of new Parquet files and keeps its
progress in a checkpoint folder, so it can be stopped and restarted at any
point without losing or repeating rows. Run once with ``availableNow`` it
processes everything present and stops; the final tables then hold exactly
what the batch jobs compute from the same files. Given a ``trigger`` (for
example ``{"processingTime": "1 minute"}``) the queries keep running and the
returned table reads whatever batches have committed when it is queried.

Order lines and orders arrive in either order, and orders are re-delivered.
:class:`basketry.streaming.matching.MatchedLines` keeps both in tables until they meet, so
a line gets its order's fields once, whichever came first. The client counters follow
the batches of these tables and keep one row per client. Neither lines nor the orders
of old baskets carry a time limit there; arriving lines wait for two days.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.profiles import SHOPPER_COLUMNS, STATE_COLUMNS
from basketry.session import work_root
from basketry.streaming.matching import BATCHES, MatchedLines, arrival
from basketry.streaming.sinks import LatestTable, append_table, feed_stream, run_to_end

LATE_AFTER = "INTERVAL 48 HOURS"

def _job_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or f"{work_root(spark)}/basketry/streams/{job}/{uuid.uuid4().hex}"


def _order_fields(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", F.col("user_id").alias("client_id"), F.col("order_hour_of_day").alias("purchase_hour"),
                         F.col("order_dow").alias("purchase_day"), arrival(orders).alias("order_at"))


def run_basket_lines(spark: SparkSession, folder: str, out_dir: str, files_per_trigger: int | None = None,
                     trigger: dict | None = None):
    """Append each order line to the matched part of the table ``lines`` once its order is there too.

    Lines that wait are written again with each batch until their order comes.
    """
    prior, train = (feed_stream(spark, folder, name, files_per_trigger).select("order_id", "product_id")
                    for name in ("order_lines_prior", "order_lines_train"))
    orders = _order_fields(feed_stream(spark, folder, "shop_orders", files_per_trigger))
    return MatchedLines(out_dir).sink(prior.unionByName(train), orders, trigger)


def stream_basket_lines(spark: SparkSession, folder: str, out_dir: str | None = None,
                        files_per_trigger: int | None = None,
                        trigger: dict | None = None) -> DataFrame:
    """Basket lines kept current as orders and lines arrive in any order.

    Lines whose order has not come have NULL order fields.
    """
    out_dir = _job_dir(spark, "basket_lines", out_dir)
    run_basket_lines(spark, folder, out_dir, files_per_trigger, trigger)
    return current_view(spark, "stream_basket_lines", out_dir)


def run_client_counters(spark: SparkSession, folder: str, out_dir: str, files_per_trigger: int | None = None,
                        trigger: dict | None = None):
    """Keep the table ``counters`` current: one row per client with its orders and lines.

    Each complete batch of the table of lines, which this job also fills, is counted once.
    """
    lines_job = run_basket_lines(spark, folder, out_dir, files_per_trigger, trigger)
    if trigger is not None:
        lines_job.processAllAvailable()  # The table of batches must exist before it can be followed.
    reader = spark.readStream.schema(BATCHES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    matched, counters = MatchedLines(out_dir), LatestTable(f"{out_dir}/counters", ["client"])

    def count(batches: DataFrame, batch_id: int) -> None:
        session = batches.sparkSession
        new = F.col("batch").isin([r["batch"] for r in batches.collect()])
        orders, lines = (table.where(new & F.col("client_id").isNotNull()).groupBy(F.col("client_id").alias("client")).agg(
            F.count(F.lit(1)).alias(name)) for name, table in (
                ("orders", matched.orders(session)), ("products", matched.lines(session).where("matched"))))
        changes = orders.join(lines, "client", "full")
        if batch_id > 0:
            totals = counters.read(session, _COUNTERS, before=batch_id)
            changes = changes.join(totals.toDF("client", "orders_before", "products_before"), "client", "left")
        counters.write_batch(changes.select("client", *[
            sum((F.coalesce(c, F.lit(0)) for c in changes.columns if c.startswith(name)), F.lit(0)).cast("bigint").alias(name)
            for name in ("orders", "products")]), batch_id)

    return run_to_end(reader.json(f"{out_dir}/batches").writeStream.foreachBatch(count).option(
        "checkpointLocation", f"{out_dir}/_checkpoints/counters"), trigger)


def stream_client_counters(spark: SparkSession, folder: str, out_dir: str | None = None,
                           files_per_trigger: int | None = None,
                           trigger: dict | None = None) -> DataFrame:
    """Per-client order and line counts kept current as feeds arrive."""
    out_dir = _job_dir(spark, "client_counters", out_dir)
    run_client_counters(spark, folder, out_dir, files_per_trigger, trigger)
    return current_view(spark, "stream_client_counters", out_dir)


MATCH_WITHIN = 48 * 3600 * 1_000_000


def run_match_line_arrivals(spark: SparkSession, folder: str, out_dir: str, files_per_trigger: int | None = None,
                            trigger: dict | None = None):
    """Write matched and unmatched lines to parts of their own of the table ``lines``.

    Both feeds come in order of arrival, so a line is set aside as unmatched once
    orders arrive that are more than ``MATCH_WITHIN`` microseconds later.
    """
    lines = feed_stream(spark, folder, "line_arrivals", files_per_trigger)
    orders = _order_fields(feed_stream(spark, folder, "shop_orders", files_per_trigger))
    lines = lines.select("arrival_id", "order_id", "product_id", arrival(lines).alias("line_at"))
    return MatchedLines(out_dir, MATCH_WITHIN).sink(lines, orders, trigger)


def stream_match_line_arrivals(spark: SparkSession, folder: str, out_dir: str | None = None,
                               files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Arriving order lines with their orders, or set aside if the order doesn't come in time.

    Lines that still wait when the feeds end are shown as unmatched; the job
    itself keeps waiting for their orders when it goes on.
    """
    out_dir = _job_dir(spark, "line_arrivals", out_dir)
    run_match_line_arrivals(spark, folder, out_dir, files_per_trigger, trigger)
    return MatchedLines(out_dir).current(spark).select(
        "arrival_id", "order_id", "product_id", F.coalesce("matched", F.lit(False)).alias("matched"),
        "client_id", "purchase_hour", "purchase_day")


def stream_dedupe_orders(spark: SparkSession, folder: str, out_dir: str | None = None,
                         files_per_trigger: int | None = None,
                         trigger: dict | None = None) -> DataFrame:
    """Append each order_id once, however late a copy arrives.

    Deduplication keeps every seen order_id in state (no watermark: copies
    may come days later); the RocksDB store keeps that state on disk.
    """
    out_dir = _job_dir(spark, "dedupe_orders", out_dir)
    orders = feed_stream(spark, folder, "shop_orders", files_per_trigger)
    path = f"{out_dir}/orders"
    append_table(orders.dropDuplicates(["order_id"]), path, f"{out_dir}/_checkpoints/orders",
                 trigger)
    return current_view(spark, "stream_dedupe_orders", out_dir)


def _too_late() -> F.Column:
    return F.col("ingested_at") > F.col("placed_at") + F.expr(LATE_AFTER)


def run_hourly_store_orders(spark: SparkSession, folder: str, out_dir: str,
                            files_per_trigger: int | None = None,
                            trigger: dict | None = None) -> None:
    """Two queries over the order feed: late orders to a side table, and
    distinct on-time orders counted per store and hour of placement."""
    orders = feed_stream(spark, folder, "shop_orders", files_per_trigger)
    late = (orders.where(_too_late()).dropDuplicates(["order_id"])
            .select("order_id", "store_id", "placed_at", "ingested_at",
                    F.expr("timestampdiff(SECOND, placed_at, ingested_at)")
                    .cast("bigint").alias("delay_seconds")))
    append_table(late, f"{out_dir}/late_orders", f"{out_dir}/_checkpoints/late", trigger)
    orders = feed_stream(spark, folder, "shop_orders", files_per_trigger)
    counts = (orders.where(~_too_late()).dropDuplicates(["order_id"])
              .groupBy("store_id", F.date_trunc("hour", "placed_at").alias("window_start"))
              .agg(F.count(F.lit(1)).alias("orders")))
    LatestTable(f"{out_dir}/hourly", ["store_id", "window_start"]).sink(
        counts, f"{out_dir}/_checkpoints/hourly", trigger)


def stream_hourly_store_orders(spark: SparkSession, folder: str, out_dir: str | None = None,
                               files_per_trigger: int | None = None,
                               trigger: dict | None = None) -> DataFrame:
    """On-time orders per store and hour, counted as they arrive."""
    out_dir = _job_dir(spark, "hourly_store_orders", out_dir)
    run_hourly_store_orders(spark, folder, out_dir, files_per_trigger, trigger)
    return current_view(spark, "stream_hourly_store_orders", out_dir)


def stream_late_orders(spark: SparkSession, folder: str, out_dir: str | None = None,
                       files_per_trigger: int | None = None,
                       trigger: dict | None = None) -> DataFrame:
    """Orders ingested more than 48 hours after they were placed."""
    out_dir = _job_dir(spark, "hourly_store_orders", out_dir)
    run_hourly_store_orders(spark, folder, out_dir, files_per_trigger, trigger)
    return current_view(spark, "stream_late_orders", out_dir)


def stream_product_purchases(spark: SparkSession, folder: str, out_dir: str | None = None,
                             files_per_trigger: int | None = None,
                             trigger: dict | None = None) -> DataFrame:
    """Running line count per product, upserted as lines arrive."""
    out_dir = _job_dir(spark, "product_purchases", out_dir)
    lines = [feed_stream(spark, folder, n, files_per_trigger).select("product_id")
             for n in ("order_lines_prior", "order_lines_train")]
    counts = (lines[0].unionByName(lines[1]).where(F.col("product_id").isNotNull())
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("purchases")))
    table = LatestTable(f"{out_dir}/purchases", ["product_id"])
    table.sink(counts, f"{out_dir}/_checkpoints/purchases", trigger)
    return current_view(spark, "stream_product_purchases", out_dir)


def stream_upsert_shopper_profiles(spark: SparkSession, folder: str,
                                   out_dir: str | None = None,
                                   files_per_trigger: int | None = None,
                                   trigger: dict | None = None) -> DataFrame:
    """The winning change per shopper kept in state; deletes hide the shopper.

    The state is the maximum of (updated_at, change_seq, ...) per user, so a
    late change with an older time never wins and a re-delivered change
    changes nothing.
    """
    out_dir = _job_dir(spark, "shopper_profiles", out_dir)
    changes = feed_stream(spark, folder, "profile_changes", files_per_trigger)
    best = F.max(F.struct(*[F.col(c) for c in STATE_COLUMNS[1:]]))
    winners = (changes.groupBy("user_id").agg(best.alias("_w"))
               .select("user_id", *[F.col(f"_w.{c}").alias(c) for c in STATE_COLUMNS[1:]]))
    table = LatestTable(f"{out_dir}/shoppers", ["user_id"])
    table.sink(winners, f"{out_dir}/_checkpoints/shoppers", trigger)
    return current_view(spark, "stream_upsert_shopper_profiles", out_dir)


_SHOPPER_STATE = ("user_id bigint, updated_at timestamp_ntz, change_seq bigint, op string, "
                  "sex string, age int, occupation string, postcode string, "
                  "home_store_id bigint")
_ORDERS = ("order_id bigint, user_id bigint, eval_set string, order_number int, "
           "order_dow int, order_hour_of_day int, days_since_prior_order double, "
           "store_id bigint, payment_method string, placed_at timestamp_ntz, "
           "ingested_at timestamp_ntz")
_COUNTERS = "client bigint, orders bigint, products bigint"
_LATE = ("order_id bigint, store_id bigint, placed_at timestamp_ntz, "
         "ingested_at timestamp_ntz, delay_seconds bigint")


def _appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def current_view(spark: SparkSession, job: str, out_dir: str) -> DataFrame:
    """A stream job's table as of now, from the output folder it writes.

    Spark lists a folder's files when a DataFrame is created, so a running
    job's table is re-read through this function whenever fresh rows are
    wanted.
    """
    if job == "stream_basket_lines":
        return MatchedLines(out_dir).current(spark).select(
            F.col("order_id").alias("basket_id"), "product_id", "client_id", "purchase_hour", "purchase_day")
    if job == "stream_client_counters":
        return LatestTable(f"{out_dir}/counters", ["client"]).read(spark, _COUNTERS)
    if job == "stream_dedupe_orders":
        return _appended(spark, f"{out_dir}/orders", _ORDERS)
    if job == "stream_late_orders":
        return _appended(spark, f"{out_dir}/late_orders", _LATE)
    if job == "stream_hourly_store_orders":
        return LatestTable(f"{out_dir}/hourly", ["store_id", "window_start"]).read(
            spark, "store_id bigint, window_start timestamp_ntz, orders bigint")
    if job == "stream_product_purchases":
        return LatestTable(f"{out_dir}/purchases", ["product_id"]).read(
            spark, "product_id bigint, purchases bigint")
    if job == "stream_upsert_shopper_profiles":
        state = LatestTable(f"{out_dir}/shoppers", ["user_id"]).read(spark, _SHOPPER_STATE)
        return state.where(F.col("op") != F.lit("delete")).select(*SHOPPER_COLUMNS)
    raise ValueError(f"unknown stream job {job!r}")
