"""RFM scoring, k-means client segments and their quality.

Scores. Each of recency (``avg_last_days``), frequency (``orders``) and
monetary (``products``, NULL counting as 0) is binned into deciles 0..9: a
score is the number of distinct decile splits at or below the value, so equal
splits merge and a skewed column gets fewer buckets. Recency is not inverted:
9 marks the slowest buyers. :func:`rfm_scores` uses approximate splits from
Spark's quantile sketch (rank error at most 0.001 n); :func:`exact_rfm_deciles` uses exact
splits, as all segments do, found by :func:`basketry.functions.quantiles.exact_quantiles`.

Segments. k-means runs on the three scores, unscaled. Scores take at most a
thousand distinct combinations however many clients there are, so MLlib fits
the sorted distinct score vectors, weighted by their clients, as one small
partition: neither the layout of the client table nor any partition count
changes the model. Centres are numbered by sorting them, and every client is
labelled with its nearest centre by a plain column expression (ties go to the
lower number).

Quality. :func:`silhouette_score` is the mean silhouette under squared
Euclidean distance, computed in closed form from per-segment sums (count,
coordinate sums, sum of squared norms): two passes over the data and k small
rows on the driver, never a pairwise distance.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import QuantileDiscretizer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.quantiles import bucket_score, decile_probs, exact_quantiles

RFM_INPUTS = ["avg_last_days", "orders", "monetary_input"]
RFM_SCORES = ["recency", "frequency", "monetary"]
SCORE_COLUMNS = ["client", "avg_last_days", "orders", "products", *RFM_SCORES]


def rfm_inputs(clients: DataFrame) -> DataFrame:
    """Client id, the three raw measures and ``monetary_input`` (NULL as 0)."""
    return clients.select("client", "avg_last_days", "orders", "products",
                          F.coalesce(F.col("products"), F.lit(0)).alias("monetary_input"))


def exact_decile_splits(inputs: DataFrame, buckets: int = 10) -> dict[str, list]:
    return exact_quantiles(inputs, RFM_INPUTS, decile_probs(buckets))


def score_with_splits(inputs: DataFrame, splits: dict[str, list]) -> DataFrame:
    """Apply decile splits per measure as plain column expressions."""
    scored = [bucket_score(F.col(src).cast("double"), splits[src]).alias(dst)
              for src, dst in zip(RFM_INPUTS, RFM_SCORES)]
    return inputs.select("client", "avg_last_days", "orders", "products", *scored)


def exact_rfm_deciles(clients: DataFrame, buckets: int = 10) -> DataFrame:
    """Scores 0..9 from exact decile splits (ranks ``ceil(i n / 10)``)."""
    inputs = rfm_inputs(clients)
    return score_with_splits(inputs, exact_decile_splits(inputs, buckets))


def rfm_discretizer(buckets: int = 10, relative_error: float = 0.001
                    ) -> QuantileDiscretizer:
    """Approximate decile binning of the three measures, as an ML stage."""
    return QuantileDiscretizer(inputCols=RFM_INPUTS, outputCols=RFM_SCORES,
                               numBucketsArray=[buckets] * 3,
                               relativeError=relative_error)


def rfm_assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=RFM_SCORES, outputCol="features")


def rfm_scores(clients: DataFrame, buckets: int = 10,
               relative_error: float = 0.001) -> DataFrame:
    """Scores 0..9 from approximate decile splits (Spark's quantile sketch)."""
    inputs = rfm_inputs(clients)
    model = rfm_discretizer(buckets, relative_error).fit(inputs)
    return model.transform(inputs).select(*SCORE_COLUMNS)


def rfm_vectors(scores: DataFrame) -> DataFrame:
    """(client, features): [recency, frequency, monetary] as a double array."""
    return scores.select("client", F.array(*[F.col(c).cast("double")
                                             for c in RFM_SCORES]).alias("features"))


def fixed_rfm_segments(deciles: DataFrame) -> DataFrame:
    """Rule-based segments added to exact deciles: floor((F + M) / 5), 0..3.

    A deterministic labelling that needs no model, for reports that must be
    reproducible to the row, and a stand-in wherever a learned segmentation
    is not wanted.
    """
    return deciles.withColumn(
        "segment", F.floor((F.col("frequency") + F.col("monetary")) / 5).cast("int"))


# k-means -----------------------------------------------------------------

def score_vectors(scores: DataFrame) -> DataFrame:
    """The distinct score vectors with their number of ``clients``, sorted, in one partition.

    Ten values per score bound the table to a thousand rows, so it is passed on
    as local data.
    """
    counts = scores.groupBy(*RFM_SCORES).agg(F.count(F.lit(1)).alias("clients"))
    rows = sorted(tuple(r) for r in counts.collect())
    return scores.sparkSession.createDataFrame(
        rows, "recency double, frequency double, monetary double, clients long").coalesce(1)


def nearest_center(columns: list[Column], centers: list[list[float]]) -> Column:
    """Index of the nearest centre by squared Euclidean distance, ties low."""
    dists = [sum(((col - F.lit(float(c))) * (col - F.lit(float(c)))
                  for col, c in zip(columns, center)), F.lit(0.0))
             for center in centers]
    if len(dists) == 1:
        return F.lit(0)
    return (F.array_position(F.array(*dists), F.least(*dists)) - 1).cast("int")


def fit_centers(scores: DataFrame, k: int, seed: int = 1, max_iter: int = 1000
                ) -> list[list[float]]:
    """Fit k-means on the score vectors; centres sorted ascending.

    ``max_iter`` is a safeguard only: fitting ends when the centres stand still,
    which a thousand vectors reach within a few dozen iterations. Fewer distinct
    vectors than ``k`` give fewer centres.
    """
    return fit_vector_centers(score_vectors(scores), k, seed, max_iter)


def fit_vector_centers(vectors: DataFrame, k: int, seed: int = 1, max_iter: int = 1000
                       ) -> list[list[float]]:
    """:func:`fit_centers` on the rows of :func:`score_vectors`."""
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", weightCol="clients",
                   predictionCol="kmeans_id").fit(rfm_assembler().transform(vectors))
    return sorted([float(v) for v in c] for c in model.clusterCenters())


def assign_segments(scores: DataFrame, centers: list[list[float]]) -> DataFrame:
    """Label each client with its nearest centre's number."""
    seg = nearest_center([F.col(c).cast("double") for c in RFM_SCORES], centers)
    return scores.withColumn("segment", seg)


def save_model(spark, splits: dict[str, list], centers: list[list[float]], path: str) -> None:
    """Write decile splits and centres as a small table that :func:`load_model` reads."""
    rows = [("split", name, i, value) for name, values in splits.items() for i, value in enumerate(values)]
    rows += [("centre", RFM_SCORES[i], segment, value) for segment, c in enumerate(centers) for i, value in enumerate(c)]
    spark.createDataFrame(rows, "kind string, name string, position int, value double").coalesce(1).write.mode(
        "overwrite").parquet(path)


def load_model(spark, path: str) -> tuple[dict[str, list], list[list[float]]]:
    """The decile splits and centres that :func:`save_model` wrote."""
    rows = sorted(map(tuple, spark.read.parquet(path).collect()), key=lambda r: r[:3])
    splits = {name: [v for k, n, _, v in rows if (k, n) == ("split", name)] for name in RFM_INPUTS}
    columns = [[v for k, n, _, v in rows if (k, n) == ("centre", name)] for name in RFM_SCORES]
    return splits, [list(c) for c in zip(*columns)]


def label_with_model(clients: DataFrame, splits: dict[str, list], centers: list[list[float]]) -> DataFrame:
    """Scores and segments of clients by a model learned elsewhere."""
    return assign_segments(score_with_splits(rfm_inputs(clients), splits), centers)


def centers_frame(spark, centers: list[list[float]], segmented: DataFrame,
                  k: int | None = None) -> DataFrame:
    """Centres with their member counts (k small rows)."""
    rows = [(i, *c) for i, c in enumerate(centers)]
    cdf = spark.createDataFrame(
        rows, "segment int, center_recency double, center_frequency double, "
              "center_monetary double")
    sizes = segmented.groupBy("segment").agg(F.count(F.lit(1)).alias("size"))
    out = (cdf.join(sizes, "segment", "left")
           .withColumn("size", F.coalesce(F.col("size"), F.lit(0)).cast("bigint")))
    if k is not None:
        out = out.select(F.lit(k).cast("int").alias("k"), *out.columns)
    return out.orderBy("segment")


def segment_sizes(segments: DataFrame) -> DataFrame:
    """(segment, clients), largest first, ties by segment."""
    return (segments.groupBy("segment").agg(F.count(F.lit(1)).alias("clients"))
            .orderBy(F.desc("clients"), F.asc("segment")))


def segment_profiles(segments: DataFrame, columns: list[str]) -> DataFrame:
    """Statistics of each column within each segment, in one grouped aggregate."""
    from basketry.functions.stats import summary_stats
    return summary_stats(segments, columns, by="segment")


def segmentation_report(segmented: DataFrame, centers: DataFrame, silhouette: float | None) -> DataFrame:
    """One row per segment and client measure: statistics beside k, silhouette, size and centre.

    ``centers`` is :func:`centers_frame` with k. Only the scores have a centre.
    """
    stats = segment_profiles(segmented, ["avg_last_days", "orders", "products", *RFM_SCORES])
    centre = F.coalesce(*[F.when(F.col("column") == c, F.col(f"center_{c}")) for c in RFM_SCORES])
    return stats.join(centers, "segment").select(
        "k", F.lit(silhouette).cast("double").alias("silhouette"), "segment", "size", "column",
        centre.alias("centre"), "n", "mean", "stddev", "min", "p25", "p50", "p75", "max")


def segment_demographics(segments: DataFrame, shoppers: DataFrame) -> DataFrame:
    """(segment, attribute, value, clients, share, overall_share).

    The attributes are ``sex`` (upper case), ``age_band`` (tens, for ages 1 to
    120) and ``occupation`` (lower case), without outer blanks. Missing profiles
    and unusable entries count under a NULL value. ``share`` is the value's share
    of the segment's clients, ``overall_share`` its share of all clients.
    """
    def text(column: str) -> Column:
        return F.nullif(F.trim(column), F.lit(""))

    band = F.when(F.col("age").between(1, 120), (F.floor(F.col("age") / 10) * 10).cast("string"))
    profiles = shoppers.select(
        F.col("user_id").alias("client"),
        F.array(*[F.struct(F.lit(name).alias("attribute"), value.alias("value")) for name, value in (
            ("sex", F.upper(text("sex"))), ("age_band", band), ("occupation", F.lower(text("occupation"))))]
        ).alias("traits"))
    unknown = F.array(*[F.struct(F.lit(name).alias("attribute"), F.lit(None).cast("string").alias("value"))
                        for name in ("sex", "age_band", "occupation")])
    counts = (segments.select("client", "segment").join(profiles, "client", "left")
              .select("segment", F.inline(F.coalesce("traits", unknown)))
              .groupBy("segment", "attribute", "value").agg(F.count(F.lit(1)).alias("clients")))
    segment, everyone = Window.partitionBy("segment", "attribute"), Window.partitionBy("attribute")
    return counts.select(
        "segment", "attribute", "value", "clients",
        (F.col("clients") / F.sum("clients").over(segment)).alias("share"),
        (F.sum("clients").over(Window.partitionBy("attribute", "value"))
         / F.sum("clients").over(everyone)).alias("overall_share"))


# Quality -----------------------------------------------------------------

def silhouette_score(df: DataFrame, features: list[str], label: str = "segment",
                     weight: str | None = None) -> DataFrame:
    """Mean silhouette under squared Euclidean distance, as a one-row frame.

    For point p in segment A with ``n_A`` members, the mean squared distance
    to the members of segment C is ``|p|^2 - 2 p.S_C / n_C + Q_C / n_C``
    (``S_C`` the coordinate sums, ``Q_C`` the sum of squared norms); a uses
    the other members of A only (scaled by n_A / (n_A - 1)); b is the
    smallest such mean over the other segments. A client alone in its
    segment scores 0. Requires at least two segments. ``weight`` names a column
    with the number of clients that a row stands for.
    """
    w = F.col(weight) if weight else F.lit(1)
    xs = [F.col(c).cast("double") for c in features]
    norm2 = sum((x * x for x in xs), F.lit(0.0))
    stats = (df.groupBy(label)
             .agg(F.sum(w).alias("n"),
                  *[F.sum(x * w).alias(f"s{i}") for i, x in enumerate(xs)],
                  F.sum(norm2 * w).alias("q"))
             .collect())
    if len(stats) < 2:
        raise ValueError("silhouette needs at least two segments, got "
                         f"{len(stats)}")
    mean_dist = {}
    for row in stats:
        n = row["n"]
        dot = sum((x * F.lit(float(row[f"s{i}"])) for i, x in enumerate(xs)), F.lit(0.0))
        mean_dist[row[label]] = (n, norm2 - F.lit(2.0) * dot / F.lit(float(n))
                                 + F.lit(float(row["q"]) / n))
    lab = F.col(label)
    a = None
    n_own = None
    for key, (n, d) in mean_dist.items():
        own = (d * F.lit(float(n)) / F.lit(float(n - 1))) if n > 1 else F.lit(0.0)
        a = F.when(lab == F.lit(key), own) if a is None else a.when(lab == F.lit(key), own)
        n_own = (F.when(lab == F.lit(key), F.lit(n)) if n_own is None
                 else n_own.when(lab == F.lit(key), F.lit(n)))
    b = None
    for key in mean_dist:
        others = [d for k2, (_, d) in mean_dist.items() if k2 != key]
        best = F.least(*others) if len(others) > 1 else others[0]
        b = F.when(lab == F.lit(key), best) if b is None else b.when(lab == F.lit(key), best)
    s = (F.when(n_own <= 1, F.lit(0.0))
         .when(F.col("_a") < F.col("_b"), 1 - F.col("_a") / F.col("_b"))
         .when(F.col("_a") > F.col("_b"), F.col("_b") / F.col("_a") - 1)
         .otherwise(F.lit(0.0)))
    return (df.select(w.alias("_w"), lab, a.alias("_a"), b.alias("_b"))
            .select("_w", s.alias("_s"))
            .agg((F.sum(F.col("_s") * F.col("_w")) / F.sum("_w")).alias("silhouette")))


# Choosing k --------------------------------------------------------------

def fold_of(client: Column, folds: int = 2) -> Column:
    """A fixed fold number per client id, from a hash of the id."""
    return F.pmod(F.xxhash64(client), F.lit(folds)).cast("int")


def select_k(clients: DataFrame, ks=range(10, 2, -1), folds: int = 2,
             seed: int = 1, parallelism: int = 8) -> list[tuple[int, float]]:
    """(k, mean held-out silhouette) per k, by cross-validation.

    Per fold, exact decile splits are found on the other folds and applied to
    both sides; k-means and silhouettes then work on the distinct score vectors.
    Folds are a hash of the client id, so nothing depends on row order.
    ``parallelism`` of these small fits run at once. A model that puts all
    held-out clients into one segment scores -1.
    """
    data = rfm_inputs(clients).withColumn("fold", fold_of(F.col("client"), folds))
    sides = []
    for fold in range(folds):
        fitted, held_out = data.where(F.col("fold") != fold), data.where(F.col("fold") == fold)
        splits = exact_decile_splits(fitted)
        sides.append([score_vectors(score_with_splits(part, splits)) for part in (fitted, held_out)])

    def held_out_silhouette(task: tuple[int, int]) -> float:
        k, fold = task
        fitted, held_out = sides[fold]
        labelled = assign_segments(held_out, fit_vector_centers(fitted, k, seed))
        if labelled.select("segment").distinct().count() < 2:
            return -1.0
        return silhouette_score(labelled, RFM_SCORES, weight="clients").first()["silhouette"]

    tasks = [(k, fold) for k in sorted(ks) for fold in range(folds)]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        found = dict(zip(tasks, pool.map(held_out_silhouette, tasks)))
    return [(k, sum(found[k, fold] for fold in range(folds)) / folds) for k in sorted(ks)]


def chosen_k(scores: list[tuple[int, float]]) -> int:
    """Largest mean silhouette; ties go to the smaller k."""
    return min(scores, key=lambda km: (-km[1], km[0]))[0]
