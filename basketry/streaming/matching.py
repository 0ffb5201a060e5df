"""Arriving lines matched to arriving orders, batch by batch, in plain tables.

A stream-stream join keeps a state entry per line and order, which costs far more
than the join itself. Here each micro-batch is one ordinary join: its lines, and
those still waiting, against the orders that are stored. Three tables result:

* ``orders/batch=<id>``: each order at its first delivery.
* ``lines/matched=<true|false>/batch=<id>``: lines with their order's fields, or set
  aside. Lines without ``matched`` still wait; those of the latest batch count.
* ``batches``: the batches that are complete. A batch that was cut off is written
  over when it is repeated, and a complete one is left as it is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.raw import distinct_orders
from basketry.streaming.sinks import run_to_end

_ORDER = "client_id bigint, purchase_hour int, purchase_day int"
ORDERS = f"order_id bigint, {_ORDER}, order_at bigint, batch bigint"
LINES = f"arrival_id bigint, order_id bigint, product_id bigint, line_at bigint, {_ORDER}, matched boolean, batch bigint"
BATCHES = "batch bigint, orders_until bigint"
LINE_FIELDS = ["arrival_id", "order_id", "product_id", "line_at"]
ORDER_FIELDS = ["order_id", "client_id", "purchase_hour", "purchase_day", "order_at"]


def arrival(feed: DataFrame) -> F.Column:
    """A row's time of arrival in microseconds."""
    return F.unix_micros(feed["ingested_at"].cast("timestamp"))


@dataclass
class MatchedLines:
    """The tables under ``path``. ``within`` is the most microseconds between a line and its order; None waits for ever."""

    path: str
    within: int | None = None

    def _table(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        try:
            return spark.read.schema(schema).parquet(f"{self.path}/{name}")
        except AnalysisException:
            return spark.createDataFrame([], schema)

    def _complete(self, spark: SparkSession) -> dict[int, int | None]:
        try:
            return {r["batch"]: r["orders_until"] for r in spark.read.schema(BATCHES).json(f"{self.path}/batches").collect()}
        except AnalysisException:
            return {}

    def orders(self, spark: SparkSession) -> DataFrame:
        return self._table(spark, "orders", ORDERS)

    def lines(self, spark: SparkSession) -> DataFrame:
        return self._table(spark, "lines", LINES)

    def current(self, spark: SparkSession) -> DataFrame:
        """All lines after the latest complete batch, with those that wait."""
        last = max(self._complete(spark), default=-1)
        return self.lines(spark).where((F.col("batch") <= last) & (F.col("matched").isNotNull() | (F.col("batch") == last)))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark, complete = batch.sparkSession, self._complete(batch.sparkSession)
        if batch_id in complete:
            return
        orders = distinct_orders(batch.where("is_order"), ORDER_FIELDS)
        lines = batch.where("NOT is_order").select(*LINE_FIELDS)
        until, since = None, None
        if self.within is not None:
            lines = lines.dropDuplicates(["arrival_id"])
            seen = batch.agg(F.min("line_at").alias("line"), F.min("order_at").alias("order"), F.max("order_at").alias("until")).first()
            before = complete.get(batch_id - 1)
            until = max((t for t in (before, seen["until"]) if t is not None), default=None)
            if before is not None:  # No line that waits or comes now can have an order from before ``since``.
                since = min(before - self.within, before if seen["line"] is None else seen["line"]) - self.within
        if complete:
            earlier = self.orders(spark).where(F.col("batch") < batch_id)
            if self.within is not None:  # Copies arrive at the same time as the first one.
                earlier = earlier.where(F.col("order_at") >= F.lit(seen["order"]))
                old = self.lines(spark).where((F.col("batch") < batch_id) & (F.col("line_at") >= F.lit(seen["line"])))
                lines = lines.join(old.select("arrival_id"), "arrival_id", "left_anti")
            orders = orders.join(earlier.select("order_id"), "order_id", "left_anti")
            waiting = self.lines(spark).where((F.col("batch") == batch_id - 1) & F.col("matched").isNull())
            lines = lines.unionByName(waiting.select(*LINE_FIELDS))
        orders.select(*ORDER_FIELDS).write.mode("overwrite").parquet(f"{self.path}/orders/batch={batch_id}")

        known = self.orders(spark).where(F.col("batch") <= batch_id).withColumnRenamed("order_id", "ordered").drop("batch")
        same, matched = F.col("order_id") == F.col("ordered"), F.when(F.col("ordered").isNotNull(), True)
        if self.within is not None:
            known = known if since is None else known.where(F.col("order_at") >= F.lit(since))
            same = same & (F.abs(F.col("order_at") - F.col("line_at")) <= self.within)
            matched = matched.when(F.col("line_at") + self.within < F.lit(until), False)
        (lines.join(known, same, "left").withColumns({"matched": matched, "batch": F.lit(batch_id)})
         .drop("ordered", "order_at").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("matched", "batch").parquet(f"{self.path}/lines"))
        spark.createDataFrame([(batch_id, until)], BATCHES).coalesce(1).write.mode("append").json(f"{self.path}/batches")

    def sink(self, lines: DataFrame, orders: DataFrame, trigger: dict | None = None):
        """Follow both streams: ``lines`` with ``LINE_FIELDS`` and ``orders`` with ``ORDER_FIELDS``, or some of them."""
        rows = lines.withColumn("is_order", F.lit(False)).unionByName(
            orders.withColumn("is_order", F.lit(True)), allowMissingColumns=True)
        missing = {c: F.lit(None).cast("bigint") for c in (*LINE_FIELDS, *ORDER_FIELDS) if c not in rows.columns}
        return run_to_end((rows.withColumns(missing) if missing else rows).writeStream.foreachBatch(self.write_batch).option(
            "checkpointLocation", f"{self.path}/_checkpoints/lines"), trigger)
