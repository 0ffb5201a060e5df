"""Self-join of documents on the Jaccard similarity of their word n-grams.

Documents link when their sets of word shingles overlap by ``percent`` of
their union or more. Linked documents are found by prefixes in one global
order of shingles, from rare to frequent (ties by hash):

1. One document stands for all copies of its text. A task drops the copies it
   meets itself, so that a text copied a million times counts a few times only.
2. Every shingle is counted over all documents. A shingle that occurs once
   can't be shared, so a document with too many of those has no link.
3. A linked pair agrees on all but a bounded number of shingles. Documents
   with enough rare shingles are indexed by single ones, taken from the rare
   end. Documents made mostly of frequent shingles get a longer prefix, indexed
   by pairs of shingles that are neighbours in the global order: the prefix is
   long enough for one pair to survive every disagreement the threshold allows.
4. Documents that share an index entry, directly or through others, form a
   candidate cluster. Clusters are compared exactly, in blocks of bounded size.

Only the links' connected components are returned, so a cluster of thousands
of copies costs one row per document, not one per pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from basketry.functions.lineage import materialize
from basketry.llm.components import connected_components
from basketry.llm.packing import by_hash_range, packed, unpacked
from basketry.llm.text import mix, shingles


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 4,
                      percent: int = 85, frequent: int = 64, block_shingles: int = 60_000) -> DataFrame:
    """(key, n_shingles, component_id) for every document.

    ``component_id`` is the smallest key that links lead to, the document's
    own included. Words are runs of non-blank characters with A-Z lower-cased;
    a text with fewer than ``width`` words is one shingle; a null or blank text
    has none and links with nothing, not even with another blank text. Rows
    without a key are left out; other columns are ignored. ``frequent`` is the
    number of documents from which a shingle counts as frequent;
    ``block_shingles`` bounds the shingles that one task compares. Neither
    changes the result. ``percent`` must be over 50: a single frequent shingle
    is then never all that two different sets share, so pairs suffice as index.
    """
    if not 50 < percent <= 100:
        raise ValueError(f"percent must be over 50 and at most 100, not {percent}")
    keyed = docs.filter(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("doc"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    copies = keyed.select("doc", F.md5(F.col("text").cast("binary")).alias("digest"))
    firsts = materialize(copies.groupBy("digest").agg(F.min("doc").alias("first")))
    copies = materialize(copies.join(firsts, "digest").select("doc", "first"))
    sets = _shared_shingles(keyed, width, percent)
    kept = materialize(sets.select("doc", "n").join(copies, "doc").groupBy("first").agg(
        F.min("doc").alias("doc"), F.max("n").alias("n")))
    candidates = sets.filter("keys IS NOT NULL").join(kept.select("doc", "first"), "doc").select(
        F.col("first").alias("doc"), "n", "keys", "counts")
    component = connected_components(_links(candidates, percent, frequent, block_shingles))
    classes = materialize(
        kept.join(component.withColumnRenamed("node", "first"), "first", "left")
        .select("first", "n", F.coalesce("component", "first").alias("component")))
    return copies.join(classes, "first").select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("n") == 0, F.col("doc")).otherwise(F.col("component")).alias("component_id"))


def _shared_shingles(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc, n, keys, counts): set size, the shingles that other documents have
    too, and the number of documents that have them.

    ``keys`` is null where too few shingles are shared for any link. Shingles
    travel packed, about seven bytes each: by hash range to be counted, then by
    document.
    """
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            docs, sets, held = [], [], 0
            for i, (doc, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1))):
                data = text.as_py().encode("utf-8", "surrogatepass")
                digest = hashlib.md5(data).digest()
                if digest not in seen:
                    seen.add(digest)
                    docs.append(doc)
                    sets.append(shingles(data.lower(), width))
                    held += len(sets[-1])
                if docs and (held > 2_000_000 or i == batch.num_rows - 1):
                    yield by_hash_range(np.array(docs, np.int64), sets, parts)
                    docs, sets, held = [], [], 0

    def count(pdf: pd.DataFrame) -> pd.DataFrame:
        entries = [np.frombuffer(b, np.int64).reshape(-1, 3) for b in pdf["docs"]]
        entries = np.concatenate(entries)
        keys = unpacked(b"".join(pdf["keys"]))
        order = np.argsort(keys, kind="stable")
        edges = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]], append=~keys[order[-1:]]))
        counts = np.empty(len(keys), np.uint16)
        counts[order] = np.repeat(np.minimum(np.diff(edges), 65_535), np.diff(edges))
        own = np.repeat(np.arange(len(entries)), entries[:, 2])
        kept = counts > 1
        keys, counts, own = keys[kept], counts[kept], own[kept]
        return _by_document(entries, np.bincount(own, minlength=len(entries)), keys, counts, parts)

    def assemble(pdf: pd.DataFrame) -> pd.DataFrame:
        entries = np.concatenate([np.frombuffer(b, np.int64).reshape(-1, 3) for b in pdf["docs"]])
        keys, counts = unpacked(b"".join(pdf["keys"])), np.frombuffer(b"".join(pdf["counts"]), np.uint16)
        docs, own = np.unique(entries[:, 0], return_inverse=True)
        sizes = np.full(len(docs), -1)
        np.maximum.at(sizes, own, entries[:, 1])
        order = np.argsort(np.repeat(own, entries[:, 2]), kind="stable")
        keys, counts = keys[order], counts[order]
        shared = np.bincount(own, entries[:, 2], len(docs)).astype(np.int64)
        ends = np.cumsum(shared)
        enough = (shared > 0) & (shared * 100 >= sizes * percent)
        return pd.DataFrame({
            "doc": docs, "n": sizes,
            "keys": [packed(keys[e - s:e]) if ok else None for s, e, ok in zip(shared, ends, enough)],
            "counts": [counts[e - s:e].tobytes() if ok else None for s, e, ok in zip(shared, ends, enough)]})

    dealt = texts.select("doc", "text").mapInArrow(pack, "part int, docs binary, keys binary")
    counted = dealt.groupBy("part").applyInPandas(count, "part int, docs binary, keys binary, counts binary")
    return materialize(counted.groupBy("part").applyInPandas(
        assemble, "doc long, n long, keys binary, counts binary"))


def _by_document(entries: np.ndarray, shared: np.ndarray, keys: np.ndarray, counts: np.ndarray,
                 parts: int) -> pd.DataFrame:
    """One row per range of documents: (document, set size or -1, shared shingles here), these and their counts."""
    part = entries[:, 0] % parts
    rows = np.argsort(part, kind="stable")
    order = np.argsort(np.repeat(part, shared), kind="stable")
    keys, counts = keys[order], counts[order]
    entries = np.stack([entries[:, 0], entries[:, 1], shared], 1)[rows]
    full, first = np.unique(part[rows], return_index=True)
    last = np.append(first[1:], len(rows))
    ends = np.concatenate([[0], np.cumsum(entries[:, 2])])
    return pd.DataFrame({
        "part": full, "docs": [entries[a:b].astype(np.int64).tobytes() for a, b in zip(first, last)],
        "keys": [packed(keys[ends[a]:ends[b]]) for a, b in zip(first, last)],
        "counts": [counts[ends[a]:ends[b]].tobytes() for a, b in zip(first, last)]})


def _index_entries(keys: np.ndarray, counts: np.ndarray, n: int, percent: int, frequent: int) -> np.ndarray:
    """The index entries of one document, from the shingles it shares and their counts."""
    def apart(size):  # shingles of a set of this size that a linked set may lack
        return size - -(-size * percent // 100)

    order = np.lexsort((keys, counts))
    keys, rare = keys[order], int((counts <= frequent).sum())
    spare = apart(n) - (n - len(keys))
    if rare > spare:
        return keys[:spare + 1]
    often = keys[rare:]
    reach = 2 + 2 * (spare - rare) + apart(n * 100 // percent)
    pairs = mix(often[:reach][:-1] * np.uint64(3) + mix(often[:reach][1:])) if len(often) > 1 else often
    return np.concatenate([keys[:rare], pairs])


def _links(candidates: DataFrame, percent: int, frequent: int, block_shingles: int) -> DataFrame:
    """Edges (a, b) that connect all linked documents, found among ``candidates``."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = [
                _index_entries(unpacked(keys), np.frombuffer(counts, np.uint16), n, percent, frequent).view(np.int64)
                for n, keys, counts in zip(*(c.to_pylist() for c in batch.columns[1:]))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(entries, pa.list_(pa.int64()))], ["doc", "n", "keys", "entries"])

    indexed = materialize(candidates.mapInArrow(
        index, "doc long, n long, keys binary, entries array<long>"))
    entries = indexed.select("doc", F.explode("entries").alias("entry"))
    heads = entries.groupBy("entry").agg(F.min("doc").alias("head"), F.count("*").alias("c")).filter("c > 1")
    clusters = connected_components(entries.join(heads, "entry").select(
        F.col("doc").alias("a"), F.col("head").alias("b")))
    members = materialize(indexed.drop("entries").join(
        clusters.withColumnRenamed("node", "doc"), "doc"))
    blocks = members.groupBy("component").agg(
        F.ceil(F.sum(F.length("keys")) / (6 * block_shingles)).cast("int").alias("blocks"))
    small = 4 * int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = F.pmod(F.xxhash64("doc"), "blocks")
    dealt = (members.join(blocks, "component").withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))
             .withColumn("task", F.when(F.col("blocks") > 1, F.col("component"))
                         .otherwise(-1 - F.pmod(F.xxhash64("component"), F.lit(small)))))

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        found = [_linked(group, percent) for _, group in pdf.groupby("component")]
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    return dealt.select("task", "i", "j", "component", "block", "doc", "n", "keys").groupBy(
        "task", "i", "j").applyInPandas(compare, "a long, b long")


def _linked(group: pd.DataFrame, percent: int) -> np.ndarray:
    """A spanning forest of the links among one or between two blocks of documents."""
    docs, sizes = group["doc"].to_numpy(), group["n"].to_numpy()
    sets = [unpacked(b) for b in group["keys"]]
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum([len(s) for s in sets])
    starts = ends - [len(s) for s in sets]
    between = group["i"].iloc[0] != group["j"].iloc[0]
    block = group["block"].to_numpy()
    marked = np.zeros(codes.max() + 1, np.int32)
    root = np.arange(len(docs))
    edges = []
    for x in range(len(docs)):
        own = codes[starts[x]:ends[x]]
        marked[own] = 1
        both = np.add.reduceat(marked[codes[starts[x]:]], starts[x:] - starts[x])
        marked[own] = 0
        near = x + np.flatnonzero(100 * both >= percent * (sizes[x] + sizes[x:] - both))
        if between:
            near = near[block[near] != block[x]]
        for r in np.unique(root[near]):
            if r != root[x]:
                edges.append((docs[x], docs[near[root[near] == r][0]]))
                root[root == r] = root[x]
    return np.array(edges, np.int64).reshape(-1, 2)
