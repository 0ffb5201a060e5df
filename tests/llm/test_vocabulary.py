"""Picking frequent words from a table of counts."""

from __future__ import annotations

from basketry.llm.vocabulary import frequent_words


def test_words_of_one_count_still_give_a_vocabulary(spark):
    flat = spark.createDataFrame([(str(i).encode(), 7) for i in range(5000)], "word binary, count long")
    assert 700 < frequent_words(flat, 1000).count() <= 1000
    mixed = flat.union(spark.createDataFrame([(b"the", 900), (b"of", 500)], flat.schema))
    assert {bytes(r.word) for r in frequent_words(mixed, 1000).collect()} == {b"the", b"of"}
