"""Shared passages by content-defined chunks."""

from __future__ import annotations

import random

from basketry.llm import chunk_dedup


def _words(rng, count):
    return " ".join("".join(rng.choices("abcdeéfghijklm", k=rng.randint(2, 8))) for _ in range(count))


def test_insertions_shift_no_later_chunk():
    text = _words(random.Random(1), 400).encode()
    cuts = lambda data: {data[a:b] for a, b in zip([0, *chunk_dedup.chunk_ends(data)], chunk_dedup.chunk_ends(data))}
    assert len(cuts(text) - cuts(b"some more words " + text)) <= 3


def test_passages_of_fifty_words_are_found_and_cut(spark):
    rng = random.Random(2)
    passages = [_words(rng, 51) for _ in range(80)]
    rows = [(i, f"{_words(rng, rng.randint(0, 40))} {passages[i % 80]} {_words(rng, 30)}") for i in range(160)]
    rows += [(300 + i, _words(rng, 100)) for i in range(50)] + [(400, None), (401, ""), (None, passages[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = chunk_dedup.repeated_passages(docs).collect()
    assert {r.doc_id for r in found} == set(range(80, 160))
    assert all(r.first_in == [r.doc_id - 80] for r in found)
    texts = dict(rows)
    assert all(texts[r.doc_id][r.start:r.end] in passages[r.doc_id % 80] + " " + texts[r.doc_id] for r in found)
    cut = {r.doc_id: r.text for r in chunk_dedup.cut_passages(docs, spark.createDataFrame(found)).collect()}
    for r in found:
        assert texts[r.doc_id][r.start:r.end] not in cut[r.doc_id]
    assert cut[0] == texts[0] and cut[400] is None and len(cut) == len(texts)


def test_repeated_rows_keep_their_passages(spark):
    rng = random.Random(3)
    passage, other = _words(rng, 60), _words(rng, 60)
    texts = [f"{_words(rng, 20)} {passage} {_words(rng, 20)}", f"{_words(rng, 40)} {other}"]
    rows = [(1, f"{passage} {_words(rng, 30)}"), (2, f"{other} {_words(rng, 30)}"), (5, texts[0])]
    find = lambda more: sorted(chunk_dedup.repeated_passages(
        spark.createDataFrame(rows + more, "doc_id long, text string")).collect())
    once = find([])
    assert len(once) == 1 and once[0].end - once[0].start > 200
    assert find([(5, texts[0])] * 2) == once
    both = find([(5, texts[0]), (5, texts[1])])
    assert len(both) == 2 and once[0] in both and {tuple(r.first_in) for r in both} == {(1,), (2,)}
