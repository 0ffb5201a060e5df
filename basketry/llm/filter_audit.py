"""How filters overlap: what each removes in every order in which they can run.

Filters for short, repetitive, shouting, symbol-ridden and repeated texts are
tested on every document once. Which filters a document fails is a mask, and
counts of documents per mask add up over any part of the corpus. All orders of
the filters are then worked out from these few counts, without a second look
at the documents.

Repeated texts are found in two steps. A counting Bloom filter over all texts,
merged from one sketch per task, clears texts that are certainly unique. Only
the others are shuffled, to find the smallest id of each exact text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from basketry.functions.lineage import materialize
from basketry.llm.text import map_texts, mix

#: One letter per filter; the nth letter has the nth bit of a mask.
FILTERS = "ABCDE"
_CAPITALS = bytes(range(65, 91))
_SYMBOLS = b"#$%&*|"
_SLICE = 1 << 16


def _places(hashes: np.ndarray, counters: int) -> np.ndarray:
    """The two counters of each hash."""
    first = mix(hashes.view(np.uint64))
    return np.concatenate([first, mix(first)]) % np.uint64(counters)


def _repeat_sketch(hashes: DataFrame, counters: int) -> np.ndarray:
    """A bitmap of the counters that at least two rows of ``hashes`` touch.

    Each task sends the counters it touched, counted up to two, in slices of
    65,536. They are added slice by slice, so no task holds more than one slice.
    """
    def touched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, counts = np.unique(_places(batch.column(0).to_numpy(), counters), return_counts=True)
            slices, starts = np.unique(places // np.uint64(_SLICE), return_index=True)
            offsets, counts = (places % np.uint64(_SLICE)).astype("<u2"), np.minimum(counts, 2).astype(np.uint8)
            split = lambda a: [part.tobytes() for part in np.split(a, starts[1:])] if len(a) else []
            yield pa.RecordBatch.from_arrays([pa.array(slices.astype(np.int32)), pa.array(split(offsets), pa.binary()),
                                              pa.array(split(counts), pa.binary())], ["slice", "places", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total = None, np.zeros(_SLICE, np.uint8)

        def packed():
            return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array(
                [np.packbits(total > 1).tobytes()], pa.binary())], ["slice", "repeated"])

        for batch in batches:
            for part, places, counts in zip(*[c.to_pylist() for c in batch.columns]):
                if part != current:
                    if current is not None:
                        yield packed()
                    current = part
                    total[:] = 0
                places = np.frombuffer(places, "<u2")
                total[places] = np.minimum(total[places] + np.frombuffer(counts, np.uint8), 2)
        if current is not None:
            yield packed()

    bitmap = np.zeros(counters // 8, np.uint8)
    merged = (hashes.mapInArrow(touched, "slice int, places binary, counts binary").repartition("slice")
              .sortWithinPartitions("slice").mapInArrow(merge, "slice int, repeated binary"))
    for row in merged.toLocalIterator():
        bitmap[row["slice"] * (_SLICE // 8):(row["slice"] + 1) * (_SLICE // 8)] = np.frombuffer(row["repeated"], np.uint8)
    return bitmap


def _content_mask(text: str) -> int:
    """The bits of the first four filters that a text fails."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    return ((len(words) < 100) + 2 * (100 * len(set(words)) < 80 * len(words))
            + 4 * (100 * (len(data) - len(data.translate(None, _CAPITALS))) > 10 * len(text))
            + 8 * (len(data) != len(data.translate(None, _SYMBOLS))))


def failed_filters(docs: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang",
                   most_counters: int = 1 << 27) -> DataFrame:
    """(key, part, mask): the filters that each row of ``docs`` fails, as bits.

    A: under 100 words. B: under 80 % of the words are distinct. C: over 10 %
    of the characters are A to Z. D: holds one of ``#$%&*|``. E: the text is
    also that of a row with a smaller key. Words are runs of non-blank bytes.

    A null text is an empty one, a null part an empty string. A row without a
    key comes after all others; equal rows don't count as repeats of each other.
    The sketch takes 16 counters a row, ``most_counters`` (16 MB to each
    executor) at the most: beyond that it clears fewer texts and more are shuffled.
    """
    source = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                         F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    source = source.withColumn("hash", F.xxhash64("text"))
    counters = min(most_counters, max(_SLICE, 1 << (16 * docs.count()).bit_length()))
    bitmap = docs.sparkSession.sparkContext.broadcast(_repeat_sketch(source.select("hash"), counters))

    def test(texts, hashes):
        places = _places(np.array([int(h) for h in hashes], np.int64), counters)
        seen = (bitmap.value[places >> np.uint64(3)] >> (7 - (places & np.uint64(7)).astype(np.uint8))) & 1
        maybe = seen.reshape(2, -1).all(0).tolist()
        return [_content_mask(t) for t in texts], [t if m else None for t, m in zip(texts, maybe)]

    tested = materialize(map_texts(source, "text", ["key", "part", "hash"], {"mask": "int", "maybe_repeated": "string"},
                                   test, beside=["hash"]))
    order = F.coalesce("key", F.lit((1 << 63) - 1))
    possible = tested.filter("maybe_repeated IS NOT NULL")
    first = possible.groupBy("maybe_repeated").agg(F.min(order).alias("first")).select(
        "first", F.xxhash64("maybe_repeated").alias("first_hash"))
    repeated = F.when(F.col("first").isNull(), 1 << FILTERS.index("E")).otherwise(0)
    possible = possible.join(first, (order == F.col("first")) & (F.col("hash") == F.col("first_hash")), "left")
    return tested.filter("maybe_repeated IS NULL").select("key", "part", "mask").union(
        possible.select("key", "part", (F.col("mask") + repeated).alias("mask")))


def mask_counts(failed: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """(part, mask, docs, good, toxic): how many documents fail exactly these filters.

    ``labels`` has ``quality`` and ``toxic`` per key. Several labels of a key count as the highest one.
    """
    known = labels.groupBy(F.col(key).cast("long").alias("key")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return failed.join(known, "key", "left").groupBy("part", "mask").agg(
        F.count("*").alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))


def removals_by_order(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter removes at each step of each order, per part.

    One row per part, ``filter_order`` and ``step``: documents ``kept`` after the
    step, ``removed`` by it, ``redundant`` (failing its filter but removed
    before), ``unique_fails`` (failing no other filter), ``good_lost`` and
    ``toxic_lost`` among those removed. ``shapley`` adds up what the filter
    removes in all orders.
    """
    steps = []
    for order in permutations(filters):
        before = 0
        for step, letter in enumerate(order, 1):
            bit = 1 << filters.index(letter)
            steps.append({"filter_order": "".join(order), "step": step, "bit": bit, "before": before})
            before |= bit
    every = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, bit int, before int>>")
    mask = F.col("mask")
    fails, gone = mask.bitwiseAND(F.col("bit")) != 0, mask.bitwiseAND(F.col("before")) != 0

    def total(condition: Column, of: str = "docs") -> Column:
        return F.sum(F.when(condition, F.col(of)).otherwise(0))

    return (counts.select("*", F.inline(every)).groupBy("part", "filter_order", "step", "bit").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(mask == F.col("bit")).alias("unique_fails"), total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"))
        .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "bit"))).drop("bit"))
