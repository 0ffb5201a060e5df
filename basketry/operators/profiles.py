"""Merging the shopper-profile change feed into a current shopper table.

Per shopper the winning change has the latest ``updated_at``, ties broken by
the larger ``change_seq``; a winning ``delete`` removes the shopper. The
merge keeps the winner itself, deletes included, as the stored state, so a
re-delivered or late older change can never resurrect or overwrite a
shopper: merging is idempotent and order-independent. The winner is found by
one aggregate per user (the maximum of a struct ordered by
(updated_at, change_seq)), which Spark combines map-side before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE_FIELDS = ["sex", "age", "occupation", "postcode", "home_store_id"]
STATE_COLUMNS = ["user_id", "updated_at", "change_seq", "op", *PROFILE_FIELDS]
SHOPPER_COLUMNS = ["user_id", *PROFILE_FIELDS, "updated_at"]


def latest_changes(changes: DataFrame) -> DataFrame:
    """The winning change per user (deletes kept), in state layout."""
    best = F.max(F.struct(*[F.col(c) for c in STATE_COLUMNS[1:]]))
    return (changes.select(*STATE_COLUMNS)
            .groupBy("user_id").agg(best.alias("_w"))
            .select("user_id", *[F.col(f"_w.{c}").alias(c) for c in STATE_COLUMNS[1:]]))


def merge_profile_changes(state: DataFrame | None, changes: DataFrame) -> DataFrame:
    """New state after applying ``changes`` to ``state`` (None for empty)."""
    incoming = changes.select(*STATE_COLUMNS)
    if state is not None:
        incoming = state.select(*STATE_COLUMNS).unionByName(incoming)
    return latest_changes(incoming)


def current_shoppers(state: DataFrame) -> DataFrame:
    """The shopper table: winners that are not deletes."""
    return (state.where(F.col("op") != F.lit("delete"))
            .select(*SHOPPER_COLUMNS))
