"""Items dealt over hash ranges come back whole, whatever the number of ranges."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from basketry.llm.packing import by_hash_range, unpacked


@pytest.mark.parametrize("parts", [1, 7, 20_000])
def test_every_item_and_document_is_dealt_once(parts):
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 2**63, n).astype(np.uint64)) for n in (0, 5, 300, 0, 41)]
    docs = np.array([7, 20_007, 3, -2, 11])
    found, sizes, ranges = {d: [] for d in docs}, {}, {}
    for row in by_hash_range(docs, sets, parts).to_pylist():
        entries, keys = np.frombuffer(row["docs"], np.int64).reshape(-1, 3), unpacked(row["keys"])
        assert len(keys) == entries[:, 2].sum()
        for (doc, size, _), own in zip(entries, np.split(keys, np.cumsum(entries[:, 2])[:-1])):
            found[doc].extend(own)
            if size >= 0:
                assert doc not in sizes
                sizes[doc] = size
            for key in own:
                assert ranges.setdefault(key, row["part"]) == row["part"]
    assert sizes == {d: len(s) for d, s in zip(docs, sets)}
    assert all(sorted(found[d]) == sorted(unpacked(s.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()))
               for d, s in zip(docs, sets))


def test_no_documents():
    assert by_hash_range(np.empty(0, np.int64), [], 8).num_rows == 0


def test_memory_follows_the_items_and_not_the_number_of_ranges():
    sets = [np.arange(i * 20, i * 20 + 20, dtype=np.uint64) for i in range(4_000)]
    tracemalloc.start()
    by_hash_range(np.arange(4_000), sets, 20_000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40_000_000
