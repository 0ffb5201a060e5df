"""Top-k rankings with deterministic tie-breaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, n: int, order: list[Column], rank_col: str = "rank"
          ) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank`` column first.

    ``orderBy().limit()`` plans as a distributed top-k (each partition keeps
    its best ``n`` before a single merge), so only ``n`` rows per partition
    move; the rank is then numbered over those ``n`` rows alone.
    """
    best = df.orderBy(*order).limit(n)
    ranked = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col(rank_col).cast("int").alias(rank_col),
                         *[c for c in df.columns])


def top_n_per_group(df: DataFrame, group: str, n: int, order: list[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of every ``group`` value, ranked 1..n.

    ``row_number() <= n`` over a window is rewritten by Spark into a partial
    per-partition group limit before the shuffle, so a group never sends more
    than ``n`` rows per map partition to its task, however large it is.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n)
            .select(group, F.col(rank_col).cast("int").alias(rank_col),
                    *[c for c in df.columns if c != group]))
