"""Text helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

ARROW_TYPES = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(),
               "double": pa.float64(), "boolean": pa.bool_(), "binary": pa.binary()}

#: True for the bytes that separate words: blank, tab, LF, VT, FF, CR.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row falls in one fold of a split by the CRC-32 of its key."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds)) == fold


def map_texts(df: DataFrame, text: str, keep: Sequence[str], fields: dict[str, str],
              compute: Callable[..., Iterable[Sequence]], beside: Sequence[str] = ()) -> DataFrame:
    """Columns ``keep`` of ``df`` plus ``fields`` computed from whole texts.

    ``compute`` gets the texts of one Arrow batch, then the values of each
    column ``beside`` them as strings, and returns a list of values for each
    field. A kept column named like a field gives way to the field.
    """
    keep = [c for c in keep if c not in fields]
    source = df.select(*keep, *[F.col(c).cast("string").alias(f"__text{i}") for i, c in enumerate([text, *beside])])
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema[:len(keep)]]
    schema = ", ".join(kept + [f"`{n}` {t}" for n, t in fields.items()])
    names, types = [*keep, *fields], [ARROW_TYPES[t] for t in fields.values()]

    def run(batches):
        for batch in batches:
            made = compute(*[c.to_pylist() for c in batch.columns[len(keep):]])
            yield pa.RecordBatch.from_arrays(
                batch.columns[:len(keep)] + [pa.array(v, t) for v, t in zip(made, types)], names)

    return source.mapInArrow(run, schema)


def lower_ascii(text: str | None) -> bytes:
    """UTF-8 bytes of a text with A-Z lower-cased; a null text is empty."""
    return (text or "").encode("utf-8", "surrogatepass").lower()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def segment_hashes(data: bytes, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each segment of ``data``, equal on every machine.

    A segment's hash is a polynomial over its bytes, read off one running sum
    over the whole text.
    """
    codes = np.frombuffer(data, np.uint8)
    if len(codes) >= len(_powers[0]):
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(2 * len(codes) + 1, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[codes] * _powers[0][:len(codes)], out=total[1:])
    return mix((total[end] - total[start]) * _powers[1][start])


def word_hashes(data: bytes) -> np.ndarray:
    """The hash of each word of ``data``, in order."""
    edges = np.flatnonzero(np.diff(~IS_SPACE[np.frombuffer(data, np.uint8)], prepend=False, append=False))
    return segment_hashes(data, edges[::2], edges[1::2])


def shingles(data: bytes, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words = word_hashes(data)
    if not len(words):
        return words
    size = min(width, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        out = mix(out * np.uint64(_BASE) + words[i:len(words) - size + 1 + i])
    return np.unique(out)
