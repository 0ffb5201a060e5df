"""Word counts of a corpus."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from basketry.llm.text import lower_ascii


def word_counts(docs: DataFrame, text: str = "text", held_words: int = 500_000) -> DataFrame:
    """(word, count) over all texts; words are runs of non-blank bytes with A-Z lower-cased.

    Each task adds up its own words before the shuffle, holding about
    ``held_words`` distinct ones at a time.
    """
    def count(batches):
        counts: Counter[bytes] = Counter()

        def flush():
            rows = pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "count"])
            counts.clear()
            return rows

        for batch in batches:
            for value in batch.column(0):
                counts.update(lower_ascii(value.as_py()).split())
                if len(counts) > held_words:
                    yield flush()
        yield flush()

    return (docs.select(F.col(text).cast("string")).mapInArrow(count, "word binary, count long")
            .groupBy("word").agg(F.sum("count").alias("count")))


def frequent_words(counts: DataFrame, most: int) -> DataFrame:
    """The most frequent rows of a saved (word, count) table, ``most`` at the most.

    A histogram over classes of counts, each two percent wide, gives the lowest
    class that still fits, so no task and no sort sends more than its share of
    the result to the driver. Words of a class that doesn't fit whole are left out;
    if that is the first class already, those with the smallest hashes are taken.
    """
    level = F.floor(F.log("count") * 50)
    fits, lowest = 0, None
    for r in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        fits += r["count"]
        if fits > most:
            if lowest is None:
                part = F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < int(0.9 * (1 << 20) * most / fits)
                return counts.filter((level == r["level"]) & part)
            break
        lowest = r["level"]
    return counts.filter(level >= lowest) if lowest is not None else counts.limit(0)
