"""Stream sources and exactly-once sinks on plain Parquet.

Two kinds of output:

* Append tables use Spark's file sink: each micro-batch's files are listed
  in the sink's ``_spark_metadata`` log when the batch commits, and readers
  see only committed batches, so a restart from the checkpoint neither loses
  nor repeats rows.
* Upsert tables (:class:`LatestTable`) take the changed rows of an
  update-mode aggregation through ``foreachBatch``. Each micro-batch replaces
  its own partition ``batch=<id>``; replaying a batch after a failure
  rewrites the same partition with the same rows, which makes the write
  idempotent. Readers take, per key, the row of the highest batch, which is
  the key's current value. :meth:`LatestTable.compact` writes the current
  rows as a snapshot, after which reads skip the batches it covers; the sink
  compacts every ``compact_every`` batches (a replayed batch finds its
  snapshot already recorded).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.raw import FEEDS, conform


def feed_path(folder: str, name: str) -> str:
    """Stream source path of a feed: ``<folder>/<name>.parquet``.

    The path is written as a one-character glob so the file source accepts
    it whether it is a single file or a folder of part files.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def feed_stream(spark: SparkSession, folder: str, name: str,
                files_per_trigger: int | None = None) -> DataFrame:
    """A feed read as a stream of new files, with the feed's declared types."""
    feed = FEEDS[name]
    reader = spark.readStream.schema(feed.ddl())
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return conform(reader.parquet(feed_path(folder, name)), feed)


def run_to_end(writer, trigger: dict | None = None):
    """Start the query.

    Without ``trigger`` it processes everything available and this call
    waits for it to finish. With a trigger (for example
    ``{"processingTime": "1 minute"}``) it keeps running; the started query
    is returned and the caller owns it.
    """
    if trigger is not None:
        return writer.trigger(**trigger).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def append_table(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    return run_to_end(df.writeStream.outputMode("append").format("parquet")
                      .option("path", path).option("checkpointLocation", checkpoint),
                      trigger)


@dataclass
class LatestTable:
    """A keyed table kept current from update-mode streaming output."""

    path: str
    keys: list[str]
    compact_every: int | None = 50

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite")
         .parquet(f"{self.path.rstrip('/')}/batch={batch_id}"))
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(batch.sparkSession)

    def sink(self, df: DataFrame, checkpoint: str, trigger: dict | None = None):
        return run_to_end(df.writeStream.outputMode("update")
                          .foreachBatch(self.write_batch)
                          .option("checkpointLocation", checkpoint), trigger)

    def _snapshot(self, spark: SparkSession, before: int | None = None) -> int | None:
        try:
            row = (spark.read.schema("upto long").json(f"{self.path}/_snapshot_log")
                   .where(F.lit(True) if before is None else F.col("upto") < before).agg(F.max("upto").alias("upto")).first())
        except AnalysisException:
            return None
        return row["upto"]

    def read(self, spark: SparkSession, schema: str, before: int | None = None) -> DataFrame:
        """Current rows: per key, the row written by the latest batch.

        Reads the latest snapshot (see :meth:`compact`) and only the batches
        written after it. With ``before``, the rows are those before that batch.
        """
        upto = self._snapshot(spark, before)
        try:
            history = spark.read.parquet(self.path)
            if before is not None:
                history = history.where(F.col("batch") < F.lit(before))
            if upto is not None:
                history = history.where(F.col("batch") > F.lit(upto))
        except AnalysisException:
            history = None
        if upto is not None:
            base = spark.read.parquet(f"{self.path}/_snapshots/upto={upto}")
            history = base if history is None else history.unionByName(base)
        if history is None:
            return spark.createDataFrame([], schema)
        values = [c for c in history.columns if c not in self.keys and c != "batch"]
        latest = F.max_by(F.struct(*values), F.col("batch"))
        return (history.groupBy(*self.keys).agg(latest.alias("_v"))
                .select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values]))

    def compact(self, spark: SparkSession) -> int | None:
        """Write the current rows as a snapshot so reads skip older batches.

        The snapshot keeps each row with the batch that wrote it and is
        recorded in ``_snapshot_log`` only once written, so a compaction
        stopped midway changes nothing. Earlier batches stay on disk.
        Returns the last batch the snapshot covers.
        """
        try:
            history = spark.read.parquet(self.path)
        except AnalysisException:
            return None
        upto = history.agg(F.max("batch").alias("b")).first()["b"]
        if upto is None or upto == self._snapshot(spark):
            return upto
        previous = self._snapshot(spark)
        rows = history.where(F.col("batch") <= F.lit(upto))
        if previous is not None:
            rows = rows.where(F.col("batch") > F.lit(previous)).unionByName(
                spark.read.parquet(f"{self.path}/_snapshots/upto={previous}"))
        values = [c for c in rows.columns if c not in self.keys and c != "batch"]
        latest = F.max_by(F.struct(*values, F.col("batch")), F.col("batch"))
        current = (rows.groupBy(*self.keys).agg(latest.alias("_v"))
                   .select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values],
                           F.col("_v.batch").alias("batch")))
        current.write.mode("overwrite").parquet(f"{self.path}/_snapshots/upto={upto}")
        (spark.createDataFrame([(upto,)], "upto long").coalesce(1)
         .write.mode("append").json(f"{self.path}/_snapshot_log"))
        return upto
