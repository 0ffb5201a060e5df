"""Segmentation jobs over a folder of raw feeds.

Learned segments come from k-means on exact RFM deciles; the rule-based
segments of :func:`fixed_rfm_segments` (exact deciles, a fixed
formula) are fully reproducible and are what the segment reports and the
basket mining use by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.functions.lineage import materialize
from basketry.operators import segmentation as S
from basketry.plans.tables import clients

KMEANS_K = 4
K_RANGE = range(10, 2, -1)
MEASURES = ["avg_last_days", "orders", "products", *S.RFM_SCORES]


def _clients(spark, folder):
    return materialize(clients(spark, folder))


def exact_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Clients scored 0..9 on recency, frequency and monetary by exact deciles."""
    return S.exact_rfm_deciles(_clients(spark, folder))


def fixed_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-based segments with the client measures, saved so every later use reads the same rows."""
    return materialize(S.fixed_rfm_segments(exact_deciles(spark, folder)))


def exact_rfm_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Clients scored 0..9 on recency, frequency and monetary by exact deciles."""
    return exact_deciles(spark, folder)


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Clients scored 0..9 on recency, frequency and monetary by approximate deciles."""
    return S.rfm_scores(_clients(spark, folder))


def rfm_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each client's three RFM scores as one unscaled feature array."""
    return S.rfm_vectors(rfm_scores(spark, folder))


def fixed_rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-based segments, floor((frequency + monetary) / 5), on exact deciles."""
    return fixed_segments(spark, folder).select("client", *S.RFM_SCORES, "segment")


def silhouette_score(spark: SparkSession, folder: str) -> DataFrame:
    """Mean silhouette of the rule-based segments (squared Euclidean distance)."""
    return S.silhouette_score(fixed_segments(spark, folder), S.RFM_SCORES)


def segment_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Clients per rule-based segment, largest first."""
    return S.segment_sizes(fixed_segments(spark, folder))


def segment_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every client attribute per segment, one aggregate."""
    return S.segment_profiles(fixed_segments(spark, folder), MEASURES)


def _kmeans(spark, folder, k):
    scores = materialize(exact_deciles(spark, folder))
    centers = S.fit_centers(scores, k)
    return scores, centers, S.assign_segments(scores, centers)


def kmeans_segments(spark: SparkSession, folder: str, k: int = KMEANS_K) -> DataFrame:
    """Centres of k-means on the RFM scores, numbered in sorted order, with sizes."""
    _, centers, assigned = _kmeans(spark, folder, k)
    return S.centers_frame(spark, centers, assigned)


def assign_segments(spark: SparkSession, folder: str, k: int = KMEANS_K) -> DataFrame:
    """Each client labelled with its nearest k-means centre (k = 4)."""
    _, _, assigned = _kmeans(spark, folder, k)
    return assigned.select("client", *S.RFM_SCORES, "segment")


def select_k_by_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Mean held-out silhouette for k from 3 to 10 and the chosen k."""
    scores = S.select_k(_clients(spark, folder), K_RANGE)
    best = S.chosen_k(scores)
    return spark.createDataFrame(
        [(k, s, k == best) for k, s in scores],
        "k int, avg_silhouette double, chosen boolean").orderBy("k")


def segment_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Centres of the model refitted on all clients with the cross-validated k."""
    base = _clients(spark, folder)
    k = S.chosen_k(S.select_k(base, K_RANGE))
    scores = materialize(S.exact_rfm_deciles(base))
    centers = S.fit_centers(scores, k)
    return S.centers_frame(spark, centers, S.assign_segments(scores, centers), k)
