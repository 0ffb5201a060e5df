"""How long clients take to order again, counting those who are still waiting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.sources.raw import distinct_orders


def order_waits(orders: DataFrame) -> DataFrame:
    """(client, days, ended, waits): how many waits of each client lasted how many calendar days.

    Every order starts a wait that ends with the client's next order; the last
    one goes on until the latest date of all orders. Orders are counted per client
    and date first: all but the last order of a date wait no day, so a client with
    any number of orders needs one row a date.
    """
    placed = distinct_orders(orders, ("order_id", "user_id", "placed_at"))
    last_date = orders.agg(F.to_date(F.max("placed_at"))).first()[0]
    dates = placed.where("user_id IS NOT NULL").groupBy(
        F.col("user_id").alias("client"), F.to_date("placed_at").alias("date")).agg(F.count(F.lit(1)).alias("orders"))
    following = F.lead("date").over(Window.partitionBy("client").orderBy("date"))
    until = F.coalesce("following", F.lit(last_date))
    return dates.withColumn("following", following).select("client", F.inline(F.array(
        F.struct(F.lit(0).alias("days"), F.lit(True).alias("ended"), (F.col("orders") - 1).alias("waits")),
        F.struct(F.date_diff(until, "date").alias("days"), F.col("following").isNotNull().alias("ended"),
                 F.lit(1).cast("long").alias("waits"))))).where("waits > 0")


def time_to_next_order(orders: DataFrame, segments: DataFrame) -> DataFrame:
    """(segment, days, at_risk, returned, waiting_share): the Kaplan-Meier estimate per client segment.

    ``segments`` has one row per client; clients without one form the segment NULL.
    """
    lasted = order_waits(orders).join(segments.select("client", "segment"), "client", "left").groupBy("segment", "days").agg(
        F.sum("waits").alias("waits"), F.sum(F.when(F.col("ended"), F.col("waits")).otherwise(0)).alias("returned"))
    by_days = Window.partitionBy("segment").orderBy("days")
    longer = Window.partitionBy("segment").orderBy(F.desc("days"))
    return lasted.withColumn("at_risk", F.sum("waits").over(longer)).where("returned > 0").select(
        "segment", "days", "at_risk", "returned",
        F.product(1 - F.col("returned") / F.col("at_risk")).over(by_days).alias("waiting_share"))
