"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

Codes are cut into segments, and one table indexes all codes by each of their
segments' values. Two codes at distance d or less agree on some segment up to
d / (number of segments) bits. So a search looks up all segment values within
radius 0, then 1, and so on, and verifies what it finds; a query leaves the
search as soon as its kth best distance is one that the radius provably covers.
A segment has about as many bits as the logarithm of the number of codes, so a
lookup finds few codes however many there are.

The index is kept in buckets of a few thousand codes whose segments begin with
the same bits. A query goes only to buckets whose first bits are within the
radius of its own, and looks up its values there together with other queries.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from basketry.functions.lineage import materialize

def sign_codes(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", bits: int = 64) -> DataFrame:
    """(id, code): one bit per dimension, set where the vector is positive.

    Vectors that are null, hold a null or don't have ``bits`` dimensions have no
    code and are left out, as are rows without a key.
    """
    def run(batches):
        for batch in batches:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, bits)
            codes = np.packbits(values > 0, axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([c.tobytes() for c in codes], pa.binary())], ["id", "code"])

    whole = vectors.filter(F.col(key).isNotNull() & (F.size(vector) == bits)
                           & ~F.exists(vector, lambda x: x.isNull()))
    return whole.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>")).mapInArrow(
        run, "id long, code binary")


def _with_segments(codes: DataFrame, bits: int, segments: int) -> DataFrame:
    """``codes`` with its bits as ``words`` of 32 and as the value of each of its ``segments``."""
    parts = np.array_split(np.arange(bits), segments)
    size = -(-bits // 32) * 4

    def run(batches):
        for batch in batches:
            raw = np.zeros((batch.num_rows, size), np.uint8)
            data = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
            raw[:, :data.shape[1]] = data
            ones = np.unpackbits(raw, axis=1)
            values = np.stack([ones[:, p] @ (1 << np.arange(len(p))) for p in parts], 1)
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(a.astype(np.int64).ravel()), a.shape[1]).cast(pa.list_(pa.int64()))
                     for a in (raw.view("<u4"), values)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], ["code", "words", "segments"])

    return codes.select("code").mapInArrow(run, "code binary, words array<long>, segments array<long>")


def _ring_search(radius: int, k: int):
    """Finds, for each query, the k + 1 best codes whose segment differs from its own in exactly ``radius`` bits."""
    columns = ["asked", "code", "first", "size", "distance"]

    def search(codes: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(codes) and len(queries):
            values, asked = (f["value"].to_numpy().astype(np.uint32) for f in (codes, queries))
            words, wanted = (np.stack(f["words"].to_numpy()).astype(np.uint32) for f in (codes, queries))
            first = codes["first"].to_numpy()
            for low in range(0, len(asked), 64):
                query, code = np.nonzero(np.bitwise_count(asked[low:low + 64, None] ^ values) == radius)
                query += low
                distance = np.bitwise_count(wanted[query] ^ words[code]).sum(1, dtype=np.int64)
                order = np.lexsort((first[code], distance, query))
                query, code, distance = query[order], code[order], distance[order]
                near = np.arange(len(query)) - np.searchsorted(query, query) <= k
                found.append(pd.DataFrame({"asked": queries["asked"].to_numpy()[query[near]], "distance": distance[near]}).join(
                    codes[["code", "first", "size"]].iloc[code[near]].reset_index(drop=True)))
        return pd.concat(found)[columns] if found else pd.DataFrame(columns=columns)

    return search


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10, bits: int = 64,
                  bucket_codes: int = 4096) -> DataFrame:
    """(query, neighbour, distance, rank): the ``k`` codes nearest to each query.

    ``codes`` and ``queries`` hold (id, code) with codes of ``bits`` bits; other
    columns are ignored and equal rows count once. A row is not its own neighbour.
    Equal distances go to the smaller id; fewer than ``k`` other codes give fewer
    rows. Rows with equal codes are searched once: only the k + 1 smallest ids of a
    code can appear in a result.
    """
    same = Window.partitionBy("code").orderBy("id")
    codes, queries = codes.select("id", "code").distinct(), queries.select("id", "code").distinct()
    known = materialize(codes.withColumn("n", F.row_number().over(same)).filter(F.col("n") <= k + 1).groupBy("code").agg(
        F.array_sort(F.collect_list("id")).alias("ids")))
    count = max(2, known.count())
    segments = max(1, min(bits, round(bits / math.log2(count))))
    width = -(-bits // segments)
    shared = max(0, min(width, math.ceil(math.log2(count / bucket_codes))))
    index = materialize(_with_segments(known, bits, segments).join(known, "code").select(
        "code", F.col("ids")[0].alias("first"), F.size("ids").alias("size"), "words", F.posexplode("segments").alias("segment", "value"))
        .withColumn("bucket", F.shiftright("value", width - shared)))
    place = ["segment", "bucket"]
    parts = materialize(index.groupBy(place).agg(F.ceil(F.count("*") / (2 * bucket_codes)).alias("parts")))
    index = materialize(index.join(parts, place).withColumn("part", F.pmod(F.xxhash64("code"), "parts")).drop("parts"))
    open_queries = materialize(_with_segments(queries.select("code").distinct(), bits, segments).withColumnRenamed("code", "asked"))
    nearest = Window.partitionBy("asked").orderBy("distance", "first")
    best, finished = None, []
    for radius in range(width + 1):
        masks = [sum(1 << b for b in chosen) for ones in range(min(radius, shared) + 1) for chosen in combinations(range(shared), ones)]
        routed = open_queries.select("asked", "words", F.posexplode("segments").alias("segment", "value")).select(
            "*", F.explode(F.from_json(F.lit(str(masks)), "array<long>")).alias("mask")).withColumn(
            "bucket", F.shiftright("value", width - shared).bitwiseXOR(F.col("mask"))).drop("mask").join(parts, place)
        groups = routed.groupBy(place).agg(F.ceil(F.count("*") / (4 * bucket_codes)).alias("groups"))
        routed = routed.join(groups, place).withColumn("group", F.pmod(F.xxhash64("asked"), "groups")).select(
            "asked", "words", "value", *place, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "group")
        looked_in = index.join(groups, place).select(
            "*", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group")).drop("groups")
        key = [*place, "part", "group"]
        found = looked_in.groupBy(key).cogroup(routed.groupBy(key)).applyInPandas(
            _ring_search(radius, k), "asked binary, code binary, first long, size int, distance long")
        if best is not None:
            found = found.union(best)
        best = materialize(found.distinct().withColumn("place", F.row_number().over(nearest)).filter(F.col("place") <= k + 1).withColumn(
            "ids_upto", F.sum("size").over(nearest.rowsBetween(Window.unboundedPreceding, 0))).drop("place"))
        covered = materialize(best.filter((F.col("ids_upto") > k) & (F.col("distance") < segments * (radius + 1))).select("asked").distinct())
        best = best.drop("ids_upto")
        finished.append(best.join(covered, "asked", "left_semi"))
        open_queries = materialize(open_queries.join(covered, "asked", "left_anti"))
        if open_queries.isEmpty():
            break
        best = best.join(covered, "asked", "left_anti")
    else:
        finished.append(best)  # fewer than k others exist
    result = finished[0]
    for part in finished[1:]:
        result = result.union(part)
    ranked = Window.partitionBy("query").orderBy("distance", "neighbour")
    return (result.join(known, "code").select("asked", "distance", F.explode("ids").alias("neighbour"))
            .join(queries.select(F.col("id").alias("query"), F.col("code").alias("asked")), "asked")
            .filter("query <> neighbour").select("query", "neighbour", "distance")
            .withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k))
