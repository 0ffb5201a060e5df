"""Passages that documents share, found by content-defined chunks.

A gear hash rolls over the bytes of a text and ends a chunk wherever its top
bits are zero. Boundaries depend on the last few bytes alone, so text inserted
further up shifts no later chunk, and a passage copied into another document
falls into the same chunks there. Chunks are compared by digest. A run of
neighbouring chunks that all occur in an earlier document is a repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from basketry.llm.text import segment_hashes

_GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, np.uint32)


def chunk_ends(data: bytes, bits: int = 4, least: int = 16) -> np.ndarray:
    """Ends of the chunks of ``data``: about 2**bits + least bytes apart, never closer than ``least``."""
    rolled = _GEAR[np.frombuffer(data, np.uint8)]
    for step in (1, 2, 4, 8):  # each step doubles the window, up to 16 bytes
        rolled[step:] = rolled[step:] + (rolled[:-step] << np.uint32(step))
    ends, last = [], 0
    for at in (np.flatnonzero(rolled < 1 << (32 - bits)) + 1).tolist():
        if at - last >= least:
            ends.append(at)
            last = at
    if last < len(data):
        ends.append(len(data))
    return np.array(ends, np.int64)


def chunks(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, number, start, end, digest) of every chunk of every text, in code points.

    Null and empty texts have no chunk; rows without a key are left out. Numbers
    are consecutive within a text and start from a hash of it: copies of a row
    have the same numbers, other texts under the same key have numbers far away.
    """
    def cut(batches):
        for batch in batches:
            at, keys = 0, batch.column(0)
            while at < batch.num_rows:
                parts, first, held = [], at, 0
                while at < batch.num_rows and held < 100_000:
                    data = (batch.column(1)[at].as_py() or "").encode("utf-8", "surrogatepass")
                    at += 1
                    if not data:
                        parts.append(np.empty((4, 0), np.int64))
                        continue
                    ends = chunk_ends(data)
                    starts = np.concatenate([[0], ends[:-1]])
                    points = np.concatenate([[0], np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)])
                    whole = int(segment_hashes(data, np.array([0]), np.array([len(data)]))[0])
                    parts.append(np.stack([(whole >> 33 << 32) + np.arange(len(ends)), points[starts], points[ends],
                                           segment_hashes(data, starts, ends).view(np.int64)]))
                    held += len(ends)
                owner = np.repeat(np.arange(first, at), [p.shape[1] for p in parts])
                columns = np.concatenate(parts, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(owner)), *(pa.array(c) for c in columns)],
                    ["doc", "number", "start", "end", "digest"])

    return docs.filter(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("doc"), F.col(text).cast("string").alias("text")).mapInArrow(
        cut, "doc long, number long, start long, end long, digest long")


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      min_chars: int = 100) -> DataFrame:
    """(key, start, end, first_in): passages that an earlier document has too.

    A passage is kept in the document with the smallest key, and reported in all
    others with the keys of the documents that keep its chunks. ``min_chars`` is
    the shortest run of shared chunks reported; a shared passage loses up to a
    chunk at either end. Text repeated within one document only isn't reported.
    Copies of a row report their passages once.
    """
    pieces = chunks(docs, key, text)
    kept = pieces.groupBy("digest").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).filter(
        "first < last").drop("last")
    repeats = pieces.join(kept, "digest").filter("doc > first")
    order = F.dense_rank().over(Window.partitionBy("doc").orderBy("number"))
    return (repeats.withColumn("run", F.col("number") - order)
            .groupBy("doc", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                       F.sort_array(F.collect_set("first")).alias("first_in"))
            .filter(F.col("end") - F.col("start") >= min_chars)
            .select(F.col("doc").alias(key), "start", "end", "first_in"))


def cut_passages(docs: DataFrame, passages: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the (key, start, end) ``passages`` taken out of their texts; all columns stay."""
    spans = passages.groupBy(F.col(key).alias("__key")).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("__spans"))
    last = F.lit(2 ** 31 - 1)
    left = F.concat_ws("", F.transform(
        F.sequence(F.lit(0), F.size("__spans")),
        lambda i: F.substring(
            F.col(text), F.coalesce(F.get("__spans", i - 1)["end"], F.lit(0)).cast("int") + 1,
            (F.coalesce(F.get("__spans", i)["start"], last)
             - F.coalesce(F.get("__spans", i - 1)["end"], F.lit(0))).cast("int"))))
    joined = docs.join(spans, F.col(key) == F.col("__key"), "left")
    return joined.withColumn(text, F.when(F.col("__spans").isNull(), F.col(text)).otherwise(left)).select(docs.columns)
