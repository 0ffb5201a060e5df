"""Jobs that write: curation reuse, validation, profile merging, export."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from basketry.operators.profiles import current_shoppers, merge_profile_changes
from basketry.plans import jobs
from basketry.plans import tables
from basketry.operators.segmentation import segment_demographics
from basketry.sources.raw import read_feed


def _by_name(df):
    return {r["table_name"]: tuple(r)[1:] for r in df.collect()}


@pytest.mark.parametrize("damage", ["truncated", "emptied", "deleted"])
def test_damaged_files_cause_a_rebuild(spark, sf0001, scratch_dir, damage):
    first = _by_name(jobs.reuse_or_rebuild_curated(spark, sf0001, scratch_dir))
    part = max(glob.glob(f"{scratch_dir}/lines/part-*.parquet"), key=os.path.getsize)
    if damage == "deleted":
        os.remove(part)  # a file that this test's own build wrote
    else:
        with open(part, "r+b") as file:
            file.truncate(os.path.getsize(part) // 2 if damage == "truncated" else 0)
    again = _by_name(jobs.reuse_or_rebuild_curated(spark, sf0001, scratch_dir))
    assert all(rebuilt for _, rebuilt in again.values())
    assert {n: c for n, (c, _) in again.items()} == {n: c for n, (c, _) in first.items()}


def test_validation_splits_every_order_once(spark, sf0001, scratch_dir):
    run = jobs.run_order_validation(spark, read_feed(spark, sf0001, "shop_orders"), scratch_dir)
    distinct = read_feed(spark, sf0001, "shop_orders").select("order_id").distinct().count()
    assert run.valid_count + run.quarantined_count == distinct
    assert run.valid.join(run.quarantine, "order_id").count() == 0
    counts = dict(spark.read.parquet(f"{scratch_dir}/counts").collect())
    assert counts == {"valid": run.valid_count, "quarantined": run.quarantined_count}


def test_profile_merge_is_idempotent_and_order_free(spark, sf001):
    changes = read_feed(spark, sf001, "profile_changes")
    once = merge_profile_changes(None, changes)
    early = changes.where(F.pmod("change_seq", F.lit(2)) == 0)
    late = changes.where(F.pmod("change_seq", F.lit(2)) == 1)
    a = merge_profile_changes(merge_profile_changes(None, early), late)
    b = merge_profile_changes(merge_profile_changes(None, late), early)
    again = merge_profile_changes(once, changes)
    for other in (a, b, again):
        assert current_shoppers(other).exceptAll(current_shoppers(once)).count() == 0
        assert current_shoppers(once).exceptAll(current_shoppers(other)).count() == 0


def test_merge_into_stored_table(spark, sf0001, scratch_dir):
    changes = read_feed(spark, sf0001, "profile_changes")
    first = jobs.merge_shopper_table(spark, changes, f"{scratch_dir}/state").collect()
    second = jobs.merge_shopper_table(spark, changes, f"{scratch_dir}/state").collect()
    assert sorted(first) == sorted(second)


def test_export_round_trip(spark, sf0001, scratch_dir):
    back = jobs.export_segments(spark, sf0001, scratch_dir)
    assert dict(back.dtypes)["prediction"] == "int"
    assert back.count() == tables.client_profile(spark, sf0001).count()
    assert spark.read.parquet(f"{scratch_dir}/exported").first()["row_count"] == back.count()


def test_segmentation_job_reports_and_exports(spark, sf0001, scratch_dir):
    from basketry.operators import clients as C
    orders = read_feed(spark, sf0001, "shop_orders")
    prior = read_feed(spark, sf0001, "order_lines_prior")
    train = read_feed(spark, sf0001, "order_lines_train")
    run = jobs.run_segmentation(spark, C.client_profile(orders, prior, train), scratch_dir,
                                ks=[3, 4])
    assert run.k in (3, 4)
    assert {k for k, _ in run.cv_scores} == {3, 4}
    assert run.exported_rows == run.segments.count()
    assert run.segments.select("segment").distinct().count() <= run.k
    assert sum(r["size"] for r in run.centers.collect()) == run.exported_rows
    assert -1.0 <= run.silhouette <= 1.0
    report = spark.read.parquet(f"{scratch_dir}/report").collect()
    assert len(report) == 6 * run.segments.select("segment").distinct().count()
    assert {(r["k"], r["silhouette"]) for r in report} == {(run.k, run.silhouette)}
    for r in report:
        assert (r["centre"] is None) == (r["column"] in ("avg_last_days", "orders", "products"))
        assert r["centre"] is None or abs(r["centre"] - r["mean"]) <= 0.05
    assert dict(spark.read.parquet(f"{scratch_dir}/search").collect()) == dict(run.cv_scores)


def test_end_to_end_writes_rules(spark, sf001, scratch_dir):
    rules = jobs.retail_analytics_end_to_end(spark, sf001, scratch_dir)
    assert set(rules.columns) == {"segment", "antecedent", "consequent", "confidence",
                                  "lift", "support"}
    assert rules.where("confidence < 0.15").count() == 0


def test_demographics_add_up(spark):
    segments = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (4, 1)], "client long, segment int")
    shoppers = spark.createDataFrame(
        [(1, "f", 41, " Baker "), (2, "F", 49, "baker"), (3, None, 999, "")],
        "user_id long, sex string, age int, occupation string")
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in segment_demographics(segments, shoppers).collect()}
    assert rows == {
        (0, "sex", "F"): (2, 1.0, 0.5), (0, "age_band", "40"): (2, 1.0, 0.5), (0, "occupation", "baker"): (2, 1.0, 0.5),
        (1, "sex", None): (2, 1.0, 0.5), (1, "age_band", None): (2, 1.0, 0.5), (1, "occupation", None): (2, 1.0, 0.5)}
