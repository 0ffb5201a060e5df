"""Tables that are replaced as a whole: a new version is written, then named.

A version is a folder ``version=<n>``. Its number is added to ``_versions`` only
when everything in it is written, and readers use only numbers found there. A
job stopped midway leaves the previous version current and is simply run again;
it then writes over what the stopped run left of the same number.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def committed(spark: SparkSession, folder: str) -> list[int]:
    """The numbers of all complete versions, in order."""
    try:
        rows = spark.read.schema("version long").json(f"{folder}/_versions").distinct().collect()
    except AnalysisException:
        return []
    return sorted(r["version"] for r in rows if r["version"] is not None)


def version_path(folder: str, version: int) -> str:
    return f"{folder}/version={version}"


def commit(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill the folder of the next version, then make it current; returns its path."""
    version = max(committed(spark, folder), default=-1) + 1
    path = version_path(folder, version)
    write(path)
    spark.createDataFrame([(version,)], "version long").coalesce(1).write.mode("append").json(f"{folder}/_versions")
    return path
