"""Cutting out byte strings that occur more than once in a corpus.

Every byte covered by a string of ``length`` bytes that also starts anywhere
else is cut, so what is left holds no long passage twice by copying.

Strings are first dealt out by content. The anchor of a string is the short
substring in it with the smallest hash, so equal strings have equal anchors. A
stretch of text whose strings share one anchor travels as a whole, equal
stretches as one with their number, and stretches with an anchor of their own
not at all.

Stretches that meet are compared as a suffix array would: each shard of them
gets its Burrows-Wheeler transform, and the transforms are merged by refining
their interleave. Sorting the entries of the interleave by the letter before
each suffix orders it by one letter more, and suffixes that stay together until
the letters add up to ``length`` share that many bytes. No suffix is compared
with those of another shard. The letters are a quarter of ``length`` each, so
four refinements do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from basketry.functions.lineage import materialize
from basketry.llm.text import segment_hashes

_AT_ONCE = 1 << 20
_LETTERS = 4
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _pieces(texts: list[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """(text, offset, bytes) in groups of about a million bytes; long texts come in overlapping pieces."""
    group, held = [], 0
    for i, text in enumerate(texts):
        for low in range(0, len(text) - length + 1, _AT_ONCE):
            group.append((i, low, text[low:low + _AT_ONCE + length - 1]))
            held += len(group[-1][2])
            if held >= _AT_ONCE:
                yield group
                group, held = [], 0
    if group:
        yield group


def _stretches(data: bytes, sizes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Start, number of strings, anchor hash and own hash of each stretch of the joined pieces."""
    width = length // 6
    reach = length - width + 1
    short = segment_hashes(data, np.arange(len(data) - width + 1), np.arange(width, len(data) + 1))
    keyed = np.full(-(-len(short) // reach) * reach, ~np.uint64(0))
    keyed[:len(short)] = short >> np.uint64(32) << np.uint64(32) | np.arange(len(short), dtype=np.uint64)
    blocks = keyed.reshape(-1, reach)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    count = len(data) - length + 1
    anchor = (np.minimum(behind[:count], ahead[reach - 1:reach - 1 + count]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = np.flatnonzero(np.repeat(np.cumsum(sizes), sizes)[:count] - np.arange(count) >= length)
    first = np.flatnonzero((np.diff(anchor[whole], prepend=-1) != 0) | (np.diff(whole, prepend=-2) != 1))
    start, number = whole[first], np.diff(first, append=len(whole))
    return start, number, short[anchor[start]], segment_hashes(data, start, start + number + length - 1)


def _find_stretches(docs: DataFrame, length: int) -> DataFrame:
    def find(batches):
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for group in _pieces(batch.column(1).to_pylist(), length):
                texts, lows, parts = zip(*group)
                sizes = np.array([len(p) for p in parts])
                start, number, anchor, own = _stretches(b"".join(parts), sizes, length)
                piece = np.searchsorted(np.cumsum(sizes), start, side="right")
                begin = start - (np.cumsum(sizes) - sizes)[piece] + np.array(lows)[piece]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a) for a in (rows[np.array(texts)[piece]], begin.astype(np.int32), number.astype(np.int32),
                                           anchor.view(np.int64), own.view(np.int64))],
                    ["row", "start", "number", "anchor", "stretch"])

    return docs.select("row", "data").mapInArrow(find, "row long, start int, number int, anchor long, stretch long")


def _order(keys: np.ndarray) -> np.ndarray:
    """Stable order of 32-bit keys, by halves that NumPy sorts in linear time."""
    order = np.argsort((keys & 0xFFFF).astype(np.uint16), kind="stable")
    return order if keys.max(initial=0) < 1 << 16 else order[np.argsort((keys >> 16).astype(np.uint16)[order], kind="stable")]


def _suffix_order(letters: np.ndarray, onward: np.ndarray, most: int) -> np.ndarray:
    """Positions of one shard in the order of their suffixes of up to ``most`` letters, equal ones by position."""
    rank, step = letters, 1
    while True:
        later = rank[onward]
        order = _order(later)
        order = order[_order(rank[order])]
        if step * 2 >= most:
            return order
        changes = (np.diff(rank[order]) != 0) | (np.diff(later[order]) != 0)
        rank = np.empty_like(letters)
        rank[order] = np.append(np.int32(0), np.cumsum(changes, dtype=np.int32))
        onward, step = onward[onward], step * 2


def repeated_starts(texts: list[bytes], copies: np.ndarray, length: int, shard_size: int = 1 << 16) -> list[np.ndarray]:
    """For each text the starts of ``length`` bytes that start anywhere else, a text counting as often as it has copies.

    A position has one letter, the next ``length`` / 4 bytes; suffixes go on by whole letters.
    """
    width = length // _LETTERS
    sizes = np.array([len(t) for t in texts])
    sizes = sizes.astype(np.int32)
    text = np.repeat(np.arange(len(texts), dtype=np.int32), sizes + 1)  # each text has an end position
    first = (np.cumsum(sizes + 1) - sizes - 1).astype(np.int32)
    position = np.arange(len(text), dtype=np.int32)
    left = sizes[text] - (position - first[text])
    full = left >= width
    data, at = b"".join(texts), position[full] - text[full]
    letters = np.zeros(len(text), np.int32)  # zero where less than a letter is left
    letters[full] = np.unique(segment_hashes(data, at, at + width), return_inverse=True)[1] + 1
    before = np.where(position - first[text] >= width, letters[position - width], 0)

    cuts = first[np.flatnonzero(np.diff(first // shard_size, prepend=-1))].tolist() + [len(text)]
    suffixes = np.empty(len(text), np.int32)
    for low, high in zip(cuts, cuts[1:]):
        own = np.arange(high - low, dtype=np.int32)
        onward = np.where(full[low:high], own + width, own)
        suffixes[low:high] = low + _suffix_order(letters[low:high], onward, int(sizes.max()) // width)
    transform = before[suffixes]

    shards = np.repeat(np.arange(len(cuts) - 1, dtype=np.uint16), np.diff(cuts))
    interleave, group = shards, np.zeros(len(text), np.int32)
    for step in range(_LETTERS + 1):
        entry = np.empty(len(text), np.int32)  # the nth entry of a shard is its nth suffix
        entry[np.argsort(interleave, kind="stable")] = position
        if step == _LETTERS:
            break
        letter = transform[entry]
        order = _order(letter)
        letter, group = letter[order], group[order]
        parted = (np.diff(letter) != 0) | (np.diff(group) != 0) & (letter[1:] > 0)
        interleave, group = interleave[order], np.append(np.int32(0), np.cumsum(parted, dtype=np.int32))
    found = suffixes[entry]
    found, group = found[left[found] >= length], group[left[found] >= length]
    often = np.bincount(group, weights=copies[text[found]])[group] > 1 if len(group) else np.zeros(0, bool)
    repeated = np.sort(found[often])
    return np.split(repeated - first[text[repeated]], np.searchsorted(text[repeated], np.arange(1, len(texts))))


def _repeated_parts(length: int):
    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["anchor", "stretch"])
        found = []
        for anchor, stretch, starts in zip(rows["anchor"], rows["stretch"], repeated_starts(
                rows["data"].tolist(), rows["copies"].to_numpy(), length)):
            if len(starts):
                breaks = np.flatnonzero(np.diff(starts) > 1)
                found += [(anchor, stretch, a, b + length) for a, b in zip(
                    starts[np.append(0, breaks + 1)].tolist(), starts[np.append(breaks, -1)].tolist())]
        return pd.DataFrame(found, columns=["anchor", "stretch", "begin", "end"]).astype("int64")

    return merge


def _repeated_by_count(stretches: DataFrame, length: int) -> DataFrame:
    """The same for stretches whose anchor is too common for one task: their strings are counted one by one."""
    def strings(batches):
        for batch in batches:
            for anchor, stretch, copies, data in zip(*[c.to_pylist() for c in batch.columns]):
                start = np.arange(len(data) - length + 1)
                halves = [segment_hashes(data, a, a + length // 2).view(np.int64) for a in (start, start + length // 2)]
                same = [np.full(len(start), v, np.int64) for v in (anchor, stretch, copies)]
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in (*same, start, *halves)],
                                                 ["anchor", "stretch", "copies", "begin", "left", "right"])

    once = stretches.select("anchor", "stretch", "copies", "data").dropDuplicates(["anchor", "stretch"])
    rows = materialize(once.mapInArrow(strings, "anchor long, stretch long, copies long, begin long, left long, right long"))
    often = rows.groupBy("left", "right").agg(F.sum("copies").alias("n")).filter("n > 1")
    place = F.row_number().over(Window.partitionBy("anchor", "stretch").orderBy("begin"))
    return (rows.join(often, ["left", "right"], "left_semi").withColumn("run", F.col("begin") - place)
            .groupBy("anchor", "stretch", "run").agg(F.min("begin").alias("begin"), (F.max("begin") + length).alias("end"))
            .drop("run"))


def cut_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200,
                rows_at_once: int = 1500, most_in_task: int = 10_000) -> DataFrame:
    """Each text as UTF-8 bytes without the strings of ``length`` bytes that start anywhere else.

    Returns the key, ``n_bytes`` of the whole text, ``removed`` (start and end of
    each part cut, in bytes) and ``kept``, the bytes left over, in which a cut may
    have split a character. Overlapping strings count, also in the same text, and
    all are judged on the input. ``length`` is a multiple of 4, 24 at least.

    A null text is empty; equal rows are copies of each other like any others, and
    a null key is no exception. About ``rows_at_once`` stretches are merged at a
    time. Anchors with over ``most_in_task`` different stretches (some 500 MB in
    their task), such as those in a very common line, are left to a count over all tasks.
    """
    if length % _LETTERS or length < 24:
        raise ValueError("length must be a multiple of 4, and 24 at least")
    data = F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")
    source = docs.select(F.col(key), data.alias("data")).withColumn("row", F.xxhash64(F.col(key), "data"))
    found = _find_stretches(source, length)
    common = found.groupBy("anchor").count().filter("count > 1")
    found = materialize(found.join(common, "anchor", "left_semi"))
    distinct = materialize(found.groupBy("anchor", "stretch").agg(
        F.count("*").alias("copies"), F.min(F.struct("row", "start", "number")).alias("at")).select(
        "anchor", "stretch", "copies", "at.*"))
    crowded = distinct.groupBy("anchor").agg((F.count("*") > most_in_task).alias("crowded"))
    part = F.substring("data", F.col("start") + 1, F.col("number") + F.lit(length - 1))
    stretches = materialize(distinct.join(source.select("row", "data"), "row").select(
        "anchor", "stretch", "copies", part.alias("data")).join(crowded, "anchor"))
    tasks = max(1, -(-distinct.count() // rows_at_once))
    repeated = (stretches.filter("not crowded").withColumn("task", F.pmod(F.xxhash64("anchor"), F.lit(tasks)))
                .groupBy("task").applyInPandas(_repeated_parts(length), "anchor long, stretch long, begin long, end long")
                .union(_repeated_by_count(stretches.filter("crowded"), length)))
    spans = found.join(repeated, ["anchor", "stretch"]).groupBy("row").agg(F.collect_set(F.struct(
        (F.col("start") + F.col("begin")).alias("start"), (F.col("start") + F.col("end")).alias("end"))).alias("spans"))

    def cut(batches):
        for batch in batches:
            removed, kept = [], []
            for data, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                joined = []
                for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                    if joined and start <= joined[-1]["end"]:
                        joined[-1]["end"] = max(end, joined[-1]["end"])
                    else:
                        joined.append({"start": start, "end": end})
                removed.append(joined)
                edges = [0, *[e for s in joined for e in s.values()], len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            sizes = pa.array([len(d) for d in batch.column(1).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(removed, _SPANS), pa.array(kept, pa.binary())],
                                             [key, "n_bytes", "removed", "kept"])

    kind = docs.schema[key].dataType.simpleString()
    return source.join(spans, "row", "left").select(key, "data", "spans").mapInArrow(
        cut, f"`{key}` {kind}, n_bytes long, removed array<struct<start: bigint, end: bigint>>, kept binary")
