"""Shopper profiles over time, and the one that was valid when an order was placed.

Changes and orders of a shopper are brought together day by day: within a day by
the time of each, and across days by the last change of every day before. So a
shopper with any number of orders is spread over many tasks, and no order is
compared with all changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.sources.raw import distinct_orders

PROFILE = ["change_seq", "sex", "age", "occupation", "postcode", "home_store_id"]


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change_seq; repeated rows are copies."""
    fields = [c for c in ("user_id", "op", "updated_at", *PROFILE) if c != "change_seq"]
    return changes.groupBy("change_seq").agg(F.first(F.struct(*fields)).alias("c")).select("change_seq", "c.*")


def profile_history(changes: DataFrame) -> DataFrame:
    """Every version of a profile with its start and end (``valid_from``, ``valid_to``; NULL: still valid).

    Of several changes at the same time the one delivered last counts. A deletion
    ends the version before it and is a version without a profile, ``op`` 'delete'.
    """
    versions = distinct_changes(changes).groupBy("user_id", "updated_at").agg(
        F.max_by(F.struct("op", *PROFILE), "change_seq").alias("v"))
    following = F.lead("updated_at").over(Window.partitionBy("user_id").orderBy("updated_at"))
    return versions.select("user_id", F.col("updated_at").alias("valid_from"), following.alias("valid_to"), "v.*")


def profile_at_order_time(orders: DataFrame, history: DataFrame) -> DataFrame:
    """(order_id, user_id, change_seq, sex, ...): each order with the profile valid when it was placed.

    ``history`` is the table of :func:`profile_history`. The profile is NULL before
    the first change, after a deletion and for orders without a shopper.
    """
    placed = distinct_orders(orders, ("order_id", "user_id", "placed_at"))
    version = F.struct("valid_from", "op", *PROFILE)
    changes = history.select("user_id", F.col("valid_from").alias("at"), version.alias("version"))
    last_of_day = changes.groupBy("user_id", F.to_date("at").alias("day")).agg(F.max_by("version", "at").alias("closing"))
    events = placed.where("user_id IS NOT NULL").select(
        "user_id", F.col("placed_at").alias("at"), "order_id", F.lit(None).cast(changes.schema["version"].dataType).alias("version")
    ).unionByName(changes.withColumn("order_id", F.lit(None).cast("long")))
    # A change at the very time of an order is valid for it; NULL order ids sort first.
    so_far = Window.partitionBy("user_id", "day").orderBy("at", F.col("order_id").asc_nulls_first())
    within = events.withColumn("day", F.to_date("at")).withColumn("version", F.last("version", True).over(so_far)).where(
        "order_id IS NOT NULL")
    days = within.select("user_id", "day").distinct().join(last_of_day, ["user_id", "day"], "full")
    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("user_id", "day", F.last("closing", True).over(before).alias("earlier"))
    found = within.join(carried, ["user_id", "day"]).select("order_id", "user_id", F.coalesce("version", "earlier").alias("v"))
    valid = F.col("v.op") != "delete"
    unknown = placed.where("user_id IS NULL").select("order_id", "user_id", F.lit(None).cast(changes.schema["version"].dataType).alias("v"))
    return found.unionByName(unknown).select("order_id", "user_id", *[F.when(valid, F.col(f"v.{c}")).alias(c) for c in PROFILE])
