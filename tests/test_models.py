"""Statistics, deciles, silhouette and k-means on inputs with known answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketry.functions.quantiles import decile_probs, exact_quantiles
from basketry.functions.stats import summary_stats
from basketry.operators import segmentation as S
from basketry.plans import segments as jobs


def test_summary_of_four_values(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "x int")
    row = summary_stats(df, ["x"]).first()
    assert (row["n"], row["mean"], row["min"], row["max"]) == (4, 2.5, 1.0, 4.0)
    assert row["stddev"] == pytest.approx(1.290994, abs=1e-6)
    assert (row["p25"], row["p50"], row["p75"]) == (1.0, 2.0, 3.0)
    single = summary_stats(spark.createDataFrame([(7,)], "x int"), ["x"]).first()
    assert single["stddev"] is None


def test_exact_deciles(spark):
    df = spark.range(1, 101).withColumnRenamed("id", "x")
    assert exact_quantiles(df, ["x"], decile_probs())["x"] == [10.0 * i for i in range(1, 10)]
    few = spark.createDataFrame([(v,) for v in [1, 1, 1, 1, 2, 2, 3]], "x long")
    splits = exact_quantiles(few, ["x"], decile_probs())["x"]
    assert sorted(set(splits)) == [1.0, 2.0, 3.0]


def test_exact_quantiles_on_a_large_tie(spark):
    # One value holds most rows, as when a third of all clients share a count.
    df = spark.range(0, 20000).select(
        F.when(F.col("id") < 15000, F.lit(5)).otherwise(F.col("id")).alias("x"))
    got = exact_quantiles(df, ["x"], [0.5, 0.8, 0.9])["x"]
    values = sorted([5] * 15000 + list(range(15000, 20000)))
    assert got == [float(values[int(__import__("math").ceil(q * 20000)) - 1])
                   for q in [0.5, 0.8, 0.9]]


def test_silhouette_on_one_dimension(spark):
    df = spark.createDataFrame([(0.0, 0, 0.0, 0.0, 0), (1.0, 0, 0.0, 0.0, 1),
                                (4.0, 0, 0.0, 0.0, 2), (5.0, 0, 0.0, 0.0, 3),
                                (20.0, 0, 0.0, 0.0, 4)],
                               "recency double, s int, frequency double, monetary double, client int")
    df = df.withColumn("segment", F.when(F.col("recency") < 2, 0)
                       .when(F.col("recency") < 10, 1).otherwise(2))
    score = S.silhouette_score(df, S.RFM_SCORES).first()["silhouette"]
    assert score == pytest.approx(0.748488, abs=1e-6)
    with pytest.raises(ValueError):
        S.silhouette_score(df.withColumn("segment", F.lit(0)), S.RFM_SCORES)


@pytest.fixture(scope="module")
def planted(spark):
    g = F.pmod(F.col("id"), F.lit(3))
    return spark.range(0, 300).select(
        F.col("id").alias("client"), (30 - 10 * g).cast("double").alias("avg_last_days"),
        (2 + 10 * g).alias("orders"), (5 + 50 * g).alias("products"))


def test_planted_clusters_are_found(spark, planted):
    scores = S.select_k(planted, [2, 3])
    assert S.chosen_k(scores) == 3
    assert dict(scores)[3] == pytest.approx(1.0, abs=1e-9)
    deciles = S.rfm_scores(planted)
    centers = S.fit_centers(deciles, 3)
    sizes = [r["size"] for r in S.centers_frame(
        spark, centers, S.assign_segments(deciles, centers)).collect()]
    assert sizes == [100, 100, 100]


def test_kmeans_ignores_input_layout(spark):
    import os
    from tests.conftest import data_root
    clients = jobs._clients(spark, os.path.join(data_root(), "sf0.1")).cache()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    found = []
    try:
        for partitions, layout in ((8, clients), (16, clients.repartition(3)),
                                   (200, clients.repartition(11, "orders").sortWithinPartitions("products"))):
            spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
            scores = S.exact_rfm_deciles(layout)
            found.append([S.centers_frame(spark, c, S.assign_segments(scores, c)).collect()
                          for c in (S.fit_centers(scores, 4), S.fit_centers(scores, 9))])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] == found[2]


def test_weighted_silhouette_equals_unweighted(spark, sf001):
    segments = S.fixed_rfm_segments(S.exact_rfm_deciles(jobs._clients(spark, sf001)))
    vectors = S.fixed_rfm_segments(S.score_vectors(segments))
    plain = S.silhouette_score(segments, S.RFM_SCORES).first()[0]
    assert S.silhouette_score(vectors, S.RFM_SCORES, weight="clients").first()[0] == pytest.approx(plain, abs=1e-12)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_kmeans_labels_and_centres_agree(spark, scale):
    import os
    from tests.conftest import data_root
    folder = os.path.join(data_root(), scale)
    centers = {r["segment"]: r for r in jobs.kmeans_segments(spark, folder).collect()}
    assigned = jobs.assign_segments(spark, folder).collect()
    assert sum(r["size"] for r in centers.values()) == len(assigned)
    keys = [(c["center_recency"], c["center_frequency"], c["center_monetary"])
            for _, c in sorted(centers.items())]
    assert keys == sorted(keys)
    members = {}
    for r in assigned:
        p = (r["recency"], r["frequency"], r["monetary"])
        d = [sum((a - b) ** 2 for a, b in zip(p, c)) for c in keys]
        assert r["segment"] == d.index(min(d))
        members.setdefault(r["segment"], []).append(p)
    for seg, pts in members.items():
        mean = [sum(p[i] for p in pts) / len(pts) for i in range(3)]
        assert all(abs(m - c) <= 0.05 for m, c in zip(mean, keys[seg]))


def test_approximate_scores_stay_near_exact(spark, sf001):
    approx = {r["client"]: r for r in jobs.rfm_scores(spark, sf001).collect()}
    exact = {r["client"]: r for r in jobs.exact_rfm_deciles(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    moved = sum(1 for c in approx for s in S.RFM_SCORES if approx[c][s] != exact[c][s])
    assert moved <= 0.01 * 3 * len(approx)


def test_exact_summary_quartiles(spark):
    df = spark.createDataFrame([(float(v),) for v in [5, 1, 4, 2, 3, 3, 9, 7]], "x double")
    row = summary_stats(df, ["x"], exact=True).first()
    ordered = sorted([5, 1, 4, 2, 3, 3, 9, 7])
    assert (row["p25"], row["p50"], row["p75"]) == (ordered[1], ordered[3], ordered[5])


def test_model_search_and_refit(spark, sf0001):
    rows = jobs.select_k_by_silhouette(spark, sf0001).collect()
    assert [r["k"] for r in rows] == list(range(3, 11))
    chosen = [r for r in rows if r["chosen"]]
    assert len(chosen) == 1
    best = max(r["avg_silhouette"] for r in rows)
    assert chosen[0]["avg_silhouette"] == best
    assert chosen[0]["k"] == min(r["k"] for r in rows if r["avg_silhouette"] == best)
    assert all(-1.0 <= r["avg_silhouette"] <= 1.0 for r in rows)
    centers = jobs.segment_centers(spark, sf0001).collect()
    assert {r["k"] for r in centers} == {chosen[0]["k"]}
    keys = [(r["center_recency"], r["center_frequency"], r["center_monetary"])
            for r in sorted(centers, key=lambda r: r["segment"])]
    assert keys == sorted(keys)
    assert sum(r["size"] for r in centers) == jobs._clients(spark, sf0001).count()
