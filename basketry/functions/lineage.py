"""Saving tables that several later jobs reuse."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from basketry.session import work_root


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Deal rows evenly over the shuffle partitions, or by ``columns`` if given.

    For rows that cause much work or take much memory each: adaptive execution doesn't merge these partitions.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder; read it back.

    Used for inputs of iterative or repeated work (quantile passes, k-means
    fits, model search, per-segment mining): later jobs read the saved
    columns instead of recomputing the joins behind them, and a lost
    executor costs a re-read, not a recomputation from the raw feeds. One
    job writes the table (a reliable RDD checkpoint would compute it twice),
    and reads of it prune columns and push filters down like any Parquet
    table. The folder is the cluster's ``spark.checkpoint.dir``.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/basketry/saved/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
