"""Finding benchmark passages in documents, small edits included.

Texts are compared as UTF-8 bytes with case, white space and ASCII punctuation
taken out. A passage of m bytes that differs from an item by at most k edits
shares m + 1 - (k + 1) * q of its q-grams with it, all within k + 1
neighbouring diagonals (position in the text less position in the item). So
shared q-grams are counted in overlapping bands of diagonals, bands below the
bound are dropped, and the rest are verified by an alignment that never leaves
the band.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

Q = 12
_IGNORED = bytes(b for b in range(128) if not chr(b).isalnum())
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)
_BUFFER = 4 << 20


class PassageIndex(NamedTuple):
    """The q-grams of the items, sorted by hash, and each item's edit budget."""

    ids: list
    items: list[bytes]
    budgets: np.ndarray
    grams: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray


def normalised(text: str | None) -> bytes:
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(None, _IGNORED)


def _gram_hashes(data: bytes) -> np.ndarray:
    if len(data) < Q:
        return np.empty(0, np.uint32)
    words = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
    return sum(words[4 * i:len(data) - Q + 1 + 4 * i] * m for i, m in enumerate(_MULTIPLIERS))


def build_indexes(items: DataFrame, key: str = "item_id", text: str = "text", edit_rate: float = 0.05,
                  block_chars: int = 8_000_000) -> Iterator[PassageIndex]:
    """Indexes over all items, each over at most about ``block_chars`` characters.

    Every index goes to all tasks, so its size is bounded: a larger benchmark
    takes several passes over the documents. Items with fewer than ``Q``
    letters and digits, null ones among them, are too short to identify.
    """
    rows = items.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text")).filter("text IS NOT NULL")
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // block_chars
    for block in range(blocks):
        picked = rows.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct().collect()
        kept = sorted((normalised(r["text"]), r["id"]) for r in picked if r["id"] is not None)
        kept = [(t, i) for t, i in kept if len(t) >= Q]
        sizes = np.array([len(t) for t, _ in kept], np.int64)
        grams = [_gram_hashes(t) for t, _ in kept]
        if not kept:
            continue
        hashes = np.concatenate(grams)
        order = np.argsort(hashes, kind="stable")
        counts = [len(g) for g in grams]
        yield PassageIndex(
            [i for _, i in kept], [t for t, _ in kept],
            np.minimum((sizes * edit_rate).astype(np.int64), sizes // Q - 1), hashes[order],
            np.repeat(np.arange(len(kept)), counts)[order],
            np.concatenate([np.arange(n) for n in counts])[order])


def _align(item: bytes, region: bytes, budget: int, diagonals: int) -> tuple[int, int]:
    """Fewest edits from ``item`` to a part of ``region`` that starts on one of
    the first ``diagonals`` positions or drifts within them, and its end."""
    codes = np.frombuffer(region, np.uint8)
    codes = np.concatenate([codes, np.zeros(max(0, len(item) + diagonals - len(codes)), np.uint8)])
    steps = np.arange(diagonals)
    costs = np.zeros(diagonals, np.int64)
    for i, byte in enumerate(item):
        changed = costs + (codes[i:i + diagonals] != byte)
        changed[:-1] = np.minimum(changed[:-1], costs[1:] + 1)
        costs = np.minimum.accumulate(changed - steps) + steps
        if costs.min() > budget:
            return budget + 1, 0
    best = int(costs.argmin())
    return int(costs[best]), min(len(item) + best, len(region))


def _matches(index: PassageIndex, known: np.ndarray, data: bytes, starts: list[int]) -> Iterator[tuple[int, int, int, int, int]]:
    """(text, item, start, end, edits) of each passage in ``data`` within its item's budget.

    ``data`` joins the texts that begin at ``starts`` by one byte each; no passage runs from one text into the next.
    """
    hashes = _gram_hashes(data)
    at = np.flatnonzero(known[hashes >> np.uint32(32 - int(np.log2(len(known))))])
    first = np.searchsorted(index.grams, hashes[at])
    times = np.searchsorted(index.grams, hashes[at], side="right") - first
    at, first, times = at[times > 0], first[times > 0], times[times > 0]
    widths = index.budgets + 1
    keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    ends, done = np.cumsum(times), 0
    while done < len(at):
        upto = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + 2_000_000)))
        n = times[done:upto]
        entry = np.repeat(first[done:upto] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        item = index.owners[entry]
        band = (np.repeat(at[done:upto], n) - index.offsets[entry] + len(data)) // widths[item]
        key = np.concatenate([item << 40 | band, item << 40 | band - 1])
        keys, where = np.unique(np.concatenate([keys, key]), return_inverse=True)
        counts = np.bincount(where, np.concatenate([counts, np.ones(len(key))])).astype(np.int64)
        done = upto
    sizes = np.array([len(t) for t in index.items])
    item = keys >> 40
    enough = counts >= sizes[item] + 1 - (index.budgets[item] + 1) * Q
    for i, band in zip(item[enough].tolist(), (keys[enough] & ((1 << 40) - 1)).tolist()):
        text, width = index.items[i], int(widths[i])
        low = band * width - len(data)
        high = min(len(data), low + 3 * width + len(text))
        for row in range(bisect_right(starts, max(low, 0)) - 1, bisect_left(starts, high)):
            begin, end = max(low, starts[row]), min(high, starts[row + 1] - 1 if row + 1 < len(starts) else high)
            if end - begin < len(text) - width + 1:
                continue
            exact = data.find(text, begin, end)
            if exact >= 0:
                yield row, i, exact, exact + len(text), 0
                continue
            region = b"\n" * (begin - low) + data[begin:end]  # what lies before the text matches nothing
            edits, end = _align(text, region, width - 1, 3 * width)
            if edits < width:
                back, size = _align(text[::-1], region[:end][::-1], edits, edits + 1)
                start = low + end - (size if back <= edits else len(text))
                yield row, i, max(begin, start), low + end, edits


def _scan(index: PassageIndex, texts: pa.Array, known: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """(row, item, start, end, edits), the best match of each item in each text."""
    at = 0
    while at < len(texts):
        parts, starts, held = [], [], 0
        while at < len(texts) and held < _BUFFER:
            parts.append(normalised(texts[at].as_py()))
            starts.append(held)
            held, at = held + len(parts[-1]) + 1, at + 1
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for row, item, start, end, edits in _matches(index, known, b"\n".join(parts), starts):
            found = (edits, start - starts[row], end - starts[row])
            best[row, item] = min(found, best.get((row, item), found))
        for (row, item), (edits, start, end) in sorted(best.items()):
            yield at - len(parts) + row, item, start, end, edits


def _known(index: PassageIndex) -> np.ndarray:
    """Presence bits over the leading bits of the items' q-gram hashes."""
    bits = min(26, max(20, int(np.log2(len(index.grams))) + 6))
    known = np.zeros(1 << bits, bool)
    known[index.grams >> np.uint32(32 - bits)] = True
    return known


def _original_span(text: str, start: int, end: int) -> tuple[int, int]:
    """Code points of ``text`` behind a span of its normalised bytes."""
    sizes = np.cumsum([len(normalised(c)) for c in text])
    return int(np.searchsorted(sizes, start, side="right")), int(np.searchsorted(sizes, end)) + 1


def find_passages(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", item_text: str = "text", edit_rate: float = 0.05) -> DataFrame:
    """(key, item_key, start, end, edits): benchmark items found in documents.

    One row per document and item, for the closest match (the first of equal
    ones); ``start`` and ``end`` count code points of the document. A match may
    differ from the item by ``edit_rate`` of its length. Null and empty texts
    contain nothing; items with equal texts are all reported; without items
    the result is empty.
    """
    source = docs.select(F.col(key).alias("doc"), F.col(text).cast("string").alias("text"))
    doc_type, item_type = source.schema[0].dataType.simpleString(), items.schema[item_key].dataType.simpleString()
    schema = f"`{key}` {doc_type}, `{item_key}` {item_type}, start long, end long, edits long"

    def over(index: PassageIndex) -> DataFrame:
        def run(batches):
            known = _known(index)
            for batch in batches:
                found = list(_scan(index, batch.column(1), known))
                spans = [_original_span(batch.column(1)[r].as_py(), s, e) for r, _, s, e, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([f[0] for f in found], pa.int64())),
                     pa.array([index.ids[f[1]] for f in found]).cast(item_arrow),
                     *(pa.array(v, pa.int64()) for v in ([s[0] for s in spans], [s[1] for s in spans],
                                                         [f[4] for f in found]))],
                    [key, item_key, "start", "end", "edits"])
        return source.mapInArrow(run, schema)

    item_arrow = pa.string() if item_type == "string" else pa.int64() if item_type == "bigint" else pa.int32()
    passes = [over(index) for index in build_indexes(items, item_key, item_text, edit_rate)]
    return reduce(DataFrame.union, passes) if passes else docs.sparkSession.createDataFrame([], schema)


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id",
                      item_text: str = "text", edit_rate: float = 0.05) -> DataFrame:
    """``docs`` without those that contain a benchmark item; all columns stay."""
    def clean(docs: DataFrame, index: PassageIndex) -> DataFrame:
        column = docs.columns.index(text)

        def run(batches):
            known = _known(index)
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[row for row, *_ in _scan(index, batch.column(column), known)]] = False
                yield batch.filter(pa.array(keep))
        return docs.mapInArrow(run, docs.schema)

    return reduce(clean, build_indexes(items, item_key, item_text, edit_rate), docs)
