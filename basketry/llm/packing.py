"""Moving the hashed items of many documents in a few large rows.

A corpus has far more words and shingles than a row-per-item shuffle handles
well. Here a task deals the hashes of its documents into ranges and emits one
row per range, with about seven bytes an item.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from basketry.llm.text import mix


def packed(keys: np.ndarray) -> bytes:
    """The upper 48 bits of 64-bit hashes, enough to tell the items of two documents apart."""
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    whole = np.zeros((len(data) // 6, 8), np.uint8)
    whole[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return whole.view("<u8").ravel()


def by_hash_range(docs: np.ndarray, sets: list[np.ndarray], parts: int) -> pa.RecordBatch:
    """(part, docs, keys): one row per hash range with its documents and items.

    ``docs`` holds triples (document, number of its items or -1, its items
    here); the number stands in one range of each document only, so every
    document appears at least once.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    keys = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    # One number for each range and document; only those that occur are kept.
    cell = (mix(keys) % np.uint64(parts)).astype(np.int64) * len(sets) + np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(cell, kind="stable")
    keys, cell = keys[order], cell[order]
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    filled, counts = cell[first], np.diff(first, append=len(cell))
    cells = np.union1d(filled, docs % parts * len(sets) + np.arange(len(sets)))
    here = np.zeros(len(cells), np.int64)
    here[np.searchsorted(cells, filled)] = counts
    part, row = np.divmod(cells, max(1, len(sets)))
    entries = np.stack([docs[row], np.where(docs[row] % parts == part, sizes[row], -1), here], 1).astype(np.int64)
    full, first = np.unique(part, return_index=True)
    last = np.append(first[1:], len(cells))
    ends = np.append(0, np.cumsum(here))
    return pa.RecordBatch.from_arrays(
        [pa.array(full, pa.int32()), pa.array([entries[a:b].tobytes() for a, b in zip(first, last)], pa.binary()),
         pa.array([packed(keys[ends[a]:ends[b]]) for a, b in zip(first, last)], pa.binary())],
        ["part", "docs", "keys"])
