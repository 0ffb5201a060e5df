"""Typed descriptive statistics, optionally per group, in one aggregation.

``DataFrame.summary()`` returns strings, skips arrays and runs one job per
statistic group; the reports need typed numbers, one row per summarised
column, optionally per segment. :func:`summary_stats` computes every statistic
of every column in a single aggregate (grouped or global), then unpivots the
one row per group into one row per column with ``inline``. Quartiles come
from ``percentile_approx``: a mergeable sketch, so map tasks pre-aggregate and
no task ever holds a whole column. With the default accuracy of 10,000 a
quartile's rank is within n / 10,000 of the exact rank ``ceil(q * n)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMERIC_FIELDS = ["n", "mean", "stddev", "min", "p25", "p50", "p75", "max"]
TEXT_FIELDS = ["text_min", "text_max"]
QUARTILES = [0.25, 0.5, 0.75]
DEFAULT_ACCURACY = 10_000


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _numeric_struct(name: str, accuracy: int, with_text: bool) -> Column:
    # One SQL expression per column, parsed in a single call to the JVM.
    x = f"CAST({_quote(name)} AS DOUBLE)"
    q = f"percentile_approx({x}, array(0.25, 0.5, 0.75), {int(accuracy)})"
    text = (", 'text_min', CAST(NULL AS STRING), 'text_max', CAST(NULL AS STRING)"
            if with_text else "")
    return F.expr(
        f"named_struct('column', {_text(name)}, 'n', count({x}), 'mean', avg({x}), "
        f"'stddev', stddev_samp({x}), 'min', min({x}), 'p25', {q}[0], 'p50', {q}[1], "
        f"'p75', {q}[2], 'max', max({x}){text})")


def _text_struct(name: str) -> Column:
    s = f"CAST({_quote(name)} AS STRING)"
    nulls = ", ".join(f"'{f}', CAST(NULL AS DOUBLE)" for f in NUMERIC_FIELDS[1:])
    return F.expr(f"named_struct('column', {_text(name)}, 'n', count({s}), {nulls}, "
                  f"'text_min', min({s}), 'text_max', max({s}))")


def summary_stats(df: DataFrame, columns: list[str], by: str | None = None,
                  text_columns: list[str] | None = None,
                  accuracy: int = DEFAULT_ACCURACY, exact: bool = False) -> DataFrame:
    """One row per (group,) column: n, mean, sample stddev, min, quartiles, max.

    Statistics skip NULLs; ``stddev`` is NULL below two values. Text columns
    (``text_columns``) report their count and their least and greatest value
    in code point order, in ``text_min`` / ``text_max`` columns that appear
    only when text columns are requested. ``exact=True`` replaces the
    sketched quartiles by the values of rank ``ceil(q * n)``, found by
    :func:`basketry.functions.quantiles.exact_quantiles`, for groups by
    :func:`basketry.functions.quantiles.exact_quantiles_by`.
    """
    if exact:
        from basketry.functions.quantiles import exact_quantiles, exact_quantiles_by
        if by:
            out = summary_stats(df, columns, by, text_columns, accuracy)
            found = exact_quantiles_by(df, by, columns, QUARTILES).toDF("__by", "__column", "__values")
            same = F.col(by).eqNullSafe(F.col("__by")) & (F.col("column") == F.col("__column"))
            quartiles = {name: F.col("__values")[i] for i, name in enumerate(["p25", "p50", "p75"])}
            return out.join(found, same, "left").select(*[quartiles.get(c, F.col(c)).alias(c) for c in out.columns])
        found = exact_quantiles(df, columns, QUARTILES)
        out = summary_stats(df, columns, None, text_columns, accuracy)
        for i, name in enumerate(["p25", "p50", "p75"]):
            value = F.lit(None).cast("double")
            for c in columns:
                q = found[c][i]
                value = F.when(F.col("column") == F.lit(c),
                               F.lit(q).cast("double")).otherwise(value)
            out = out.withColumn(name, value)
        return out
    text_columns = list(text_columns or [])
    with_text = bool(text_columns)
    structs = [_numeric_struct(c, accuracy, with_text) for c in columns]
    structs += [_text_struct(c) for c in text_columns]
    aggregated = (df.groupBy(by) if by else df.groupBy()).agg(
        F.array(*structs).alias("_stats"))
    keep = [by] if by else []
    fields = ["column"] + NUMERIC_FIELDS + (TEXT_FIELDS if with_text else [])
    out = aggregated.select(*keep, F.inline("_stats"))
    return out.select(*keep, *fields)
