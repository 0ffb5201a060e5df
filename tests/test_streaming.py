"""Streams fed in several batches, stopped and restarted, equal the batch result.

The source folder is built from the small table set: each feed is split into
two deliveries (the second also re-delivers some orders and profile changes),
each delivery written as several files. The stream runs one file per
micro-batch over the first delivery, stops, and resumes from its checkpoint
once the second delivery lands; lines of some orders arrive before them.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from basketry.plans import sql as reference
from basketry.streaming import jobs as streams
from tests.helpers import diff, duck, spark_rows, sql_rows

FEEDS = ("shop_orders", "order_lines_prior", "order_lines_train", "profile_changes")


def _split(spark, folder, name, first: bool):
    df = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    if name == "profile_changes":
        part = F.pmod(F.col("change_seq"), F.lit(2)) == 0
        again = F.pmod(F.col("change_seq"), F.lit(7)) == 0
    elif name == "shop_orders":
        part = F.pmod(F.col("order_id"), F.lit(2)) == 0
        again = F.pmod(F.col("order_id"), F.lit(10)) == 0
    else:
        part = F.pmod(F.col("order_id"), F.lit(3)) == 0
        again = F.lit(False)
    if first:
        return df.where(part)
    return df.where(~part).unionByName(df.where(part & again))


def _deliver(spark, src, base, first):
    for name in FEEDS:
        (_split(spark, base, name, first).repartition(3)
         .write.mode("append").parquet(os.path.join(src, f"{name}.parquet")))


@pytest.fixture(scope="module")
def two_deliveries(spark, sf0001, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")
    return str(root), sf0001


JOBS = ["stream_basket_lines", "stream_client_counters", "stream_dedupe_orders",
        "stream_hourly_store_orders", "stream_late_orders", "stream_product_purchases",
        "stream_upsert_shopper_profiles"]


def test_counters_follow_running_line_table(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    streams.stream_client_counters(spark, sf0001, out, trigger={"processingTime": "1 second"})
    running = list(spark.streams.active)
    assert len(running) == 2
    for q in running:
        q.processAllAvailable()
        q.stop()
    got = spark_rows(streams.current_view(spark, "stream_client_counters", out))
    expected = sql_rows(duck(sf0001), reference.load("stream_client_counters"))
    assert got == expected, diff(got, expected)


def test_batch_cut_off_before_its_commit_is_not_repeated(spark, two_deliveries, monkeypatch):
    """The job fails after a batch's rows are written but before the batch counts as done."""
    from basketry.streaming.sinks import LatestTable
    root, base = two_deliveries
    src, out = os.path.join(root, "cut", "src"), os.path.join(root, "cut", "out")
    _deliver(spark, src, base, first=True)
    write = LatestTable.write_batch

    def fail_after_writing(self, batch, batch_id):
        write(self, batch, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped inside a batch")

    monkeypatch.setattr(LatestTable, "write_batch", fail_after_writing)
    with pytest.raises(Exception, match="stopped inside a batch"):
        streams.stream_client_counters(spark, src, out, files_per_trigger=1)
    monkeypatch.setattr(LatestTable, "write_batch", write)
    _deliver(spark, src, base, first=False)
    got = spark_rows(streams.stream_client_counters(spark, src, out, files_per_trigger=1))
    expected = sql_rows(duck(src), reference.load("stream_client_counters"))
    assert got == expected, diff(got, expected)


def test_sink_compacts_on_its_own(spark, sf0001, tmp_path):
    from basketry.streaming.sinks import LatestTable
    out = str(tmp_path / "out")
    table = LatestTable(f"{out}/t", ["k"], compact_every=2)
    for batch_id, rows in enumerate([[(1, 10), (2, 20)], [(1, 11)], [(3, 30)], [(2, 21)]]):
        table.write_batch(spark.createDataFrame(rows, "k long, v long"), batch_id)
    assert table._snapshot(spark) == 2
    got = sorted(tuple(r) for r in table.read(spark, "k long, v long").collect())
    assert got == [(1, 11), (2, 21), (3, 30)]


@pytest.mark.parametrize("run", [streams.run_basket_lines, streams.run_client_counters])
def test_lines_and_orders_take_no_stream_state(spark, sf0001, tmp_path, run):
    assert not run(spark, sf0001, str(tmp_path / "out")).recentProgress[-1]["stateOperators"]
