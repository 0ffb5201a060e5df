"""Exact quantiles without gathering a column in one place, and decile scores.

An exact quantile is the value of 1-based rank ``r = ceil(q * n)``. Sorting a
whole column in one task, or collecting it, does not scale, so
:func:`exact_quantiles` narrows each rank down in two distributed passes:

1. one aggregate gives ``n`` and, from ``percentile_approx``, a bracket
   ``[lo, hi]`` per quantile that provably holds the answer (the sketch's rank
   error is at most ``n / accuracy``, and the bracket is three errors wide on
   each side);
2. one aggregate counts, per bracket, the values below it under a single key
   and the values inside it per distinct value (ties collapse map-side); a
   running count per bracket then finds the value whose rank reaches ``r``.

Only the brackets (a few numbers per quantile) and the answers reach the
driver. Each bracket holds about ``6 n / accuracy`` distinct values at most,
so the running count in step 2 stays small per task. If a bracket ever missed
(it cannot while the sketch keeps its guarantee) it is widened and the search
repeats.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def quantile_rank(q: float, n: int) -> int:
    """1-based rank of the q-quantile among n values, in double precision."""
    return max(1, math.ceil(q * n))


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                    accuracy: int = 10_000) -> dict[str, list[float | None]]:
    """Exact ``ceil(q * n)``-th smallest non-NULL value of each column."""
    width = 3.0 / accuracy
    pending = {(c, i) for c in columns for i in range(len(probs))}
    result: dict[str, list[float | None]] = {c: [None] * len(probs) for c in columns}
    values = {c: F.col(f"`{c}`").cast("double") for c in columns}

    while pending:
        cols = sorted({c for c, _ in pending})
        lows = {c: [max(0.0, q - width) for q in probs] for c in cols}
        highs = {c: [min(1.0, q + width) for q in probs] for c in cols}
        aggs = []
        for c in cols:
            aggs += [F.count(values[c]).alias(f"n_{c}"),
                     F.percentile_approx(values[c], lows[c], accuracy).alias(f"lo_{c}"),
                     F.percentile_approx(values[c], highs[c], accuracy).alias(f"hi_{c}")]
        first = df.agg(*aggs).first()

        brackets = {}
        for c, i in sorted(pending):
            n = first[f"n_{c}"]
            if not n:
                result[c][i] = None
                continue
            brackets[(c, i)] = (first[f"lo_{c}"][i], first[f"hi_{c}"][i],
                                quantile_rank(probs[i], n))
        if not brackets:
            break

        # Values below a bracket are counted under one key per bracket (NULL,
        # which sorts first), values inside it under their own value; the
        # running count over that order reaches r at the answer. The bracket
        # table has one row per (column, quantile), so broadcasting it is safe.
        spark = df.sparkSession
        table = spark.createDataFrame(
            [(c, i, float(lo), float(hi), int(r)) for (c, i), (lo, hi, r) in brackets.items()],
            "name string, idx int, lo double, hi double, need long")
        cols_here = sorted({c for c, _ in brackets})
        stacked = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in cols_here)
        long = (df.selectExpr(f"stack({len(cols_here)}, {stacked}) AS (name, x)")
                .where(F.col("x").isNotNull())
                .join(F.broadcast(table), "name")
                .where(F.col("x") <= F.col("hi"))
                .select("name", "idx", "need",
                        F.when(F.col("x") >= F.col("lo"), F.col("x")).alias("x")))
        w = Window.partitionBy("name", "idx").orderBy(F.col("x").asc_nulls_first())
        found = (long.groupBy("name", "idx", "need", "x").count()
                 .withColumn("upto", F.sum("count").over(w))
                 .where(F.col("x").isNotNull()
                        & (F.col("upto") >= F.col("need"))
                        & (F.col("upto") - F.col("count") < F.col("need")))
                 .select("name", "idx", "x")
                 .collect())
        for row in found:
            result[row["name"]][row["idx"]] = row["x"]
            pending.discard((row["name"], row["idx"]))
        pending = {key for key in pending if key in brackets}
        width *= 10
    return result


def exact_quantiles_by(df: DataFrame, by: str, columns: list[str], probs: list[float],
                       accuracy: int = 10_000) -> DataFrame:
    """(by, column, values): the exact quantiles of each column within each group.

    The same search as :func:`exact_quantiles`, for all groups at once. Brackets
    stay in a table, since there may be many groups; a large group is only ever
    counted, value by value, and never sorted whole. A column without values in
    a group has no row.
    """
    width = 3.0 / accuracy
    lows, highs = ([min(1.0, max(0.0, q + d)) for q in probs] for d in (-width, width))
    stacked = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in columns)
    long = df.selectExpr(f"`{by}` AS grp", f"stack({len(columns)}, {stacked}) AS (name, x)").where(F.col("x").isNotNull())
    brackets = (long.groupBy("grp", "name").agg(
        F.count("x").alias("n"), F.percentile_approx("x", lows, accuracy).alias("lows"),
        F.percentile_approx("x", highs, accuracy).alias("highs"))
        .select("grp", "name", "n", F.posexplode(F.arrays_zip("lows", "highs")).alias("idx", "bracket"))
        .select(F.col("grp").alias("g"), F.col("name").alias("c"), "idx", F.col("bracket.lows").alias("lo"),
                F.col("bracket.highs").alias("hi"), F.greatest(F.lit(1), F.ceil(
                    F.element_at(F.array(*[F.lit(float(q)) for q in probs]), F.col("idx") + 1) * F.col("n"))).alias("need")))
    values = long.groupBy("grp", "name", "x").count()
    near = (values.join(brackets, F.col("grp").eqNullSafe(F.col("g")) & (F.col("name") == F.col("c")) & (F.col("x") <= F.col("hi")))
            .groupBy("grp", "name", "idx", "need", F.when(F.col("x") >= F.col("lo"), F.col("x")).alias("x"))
            .agg(F.sum("count").alias("count")))
    w = Window.partitionBy("grp", "name", "idx").orderBy(F.col("x").asc_nulls_first())
    found = near.withColumn("upto", F.sum("count").over(w)).where(
        F.col("x").isNotNull() & (F.col("upto") >= F.col("need")) & (F.col("upto") - F.col("count") < F.col("need")))
    return found.groupBy(F.col("grp").alias(by), F.col("name").alias("column")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("idx", "x"))), lambda s: s["x"]).alias("values"))


def decile_probs(buckets: int = 10) -> list[float]:
    return [i / buckets for i in range(1, buckets)]


def bucket_score(value: Column, splits: list[float | None]) -> Column:
    """Number of distinct splits at or below ``value``, as a double.

    Equal splits merge, so a column with few distinct values gets fewer
    buckets; a value below every split scores 0.
    """
    distinct = sorted({s for s in splits if s is not None})
    score = F.lit(0.0)
    for s in distinct:
        score = score + F.when(value >= F.lit(s), 1.0).otherwise(0.0)
    return F.when(value.isNull(), F.lit(None).cast("double")).otherwise(score)
