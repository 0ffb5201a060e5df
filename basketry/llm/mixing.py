"""Mixing documents to target shares of sources, languages and topics.

Tokens are added up per combination of source, language and topic. Iterative
proportional fitting rakes these weights until each source, language and topic
has its target share, and every document is then kept with the probability
that its combination's weight implies. The fitting works on the table of
combinations, in one small job a pass, so it scales with their number and not
with that of documents.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from basketry.functions.lineage import materialize
from basketry.llm.text import lower_ascii, map_texts, mix, word_hashes

MARGINALS = ("source", "lang", "topic")
_WIDTH = 256
_SCALE = 65535


class TopicModel(NamedTuple):
    """Mean word profile of each language and of all texts, and topic centres around the languages' means."""

    means: dict[str | None, np.ndarray]
    overall: np.ndarray
    centres: np.ndarray

    def centred(self, langs: list[str | None], profiles: np.ndarray) -> np.ndarray:
        """Profiles relative to their language's mean; an unknown language has that of all texts."""
        return profiles - np.array([self.means.get(name, self.overall) for name in langs]).reshape(-1, _WIDTH)

    def nearest(self, centred: np.ndarray) -> np.ndarray:
        return (centred @ self.centres.T - (self.centres ** 2).sum(1) / 2).argmax(1)


def _profile(data: bytes) -> tuple[np.ndarray, int]:
    """Hashed word frequencies of a text, damped and scaled to length ``_SCALE``, and its words."""
    words = word_hashes(data)
    counts = np.bincount((words % np.uint64(_WIDTH)).astype(np.int64), minlength=_WIDTH)
    return np.rint(_SCALE * np.sqrt(counts / max(1, len(words)))).astype(np.uint16), len(words)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str | None], np.ndarray]]:
    """Languages and profiles of each batch that has rows."""
    for batch in batches:
        if batch.num_rows:
            data = b"".join(batch.column(1).to_pylist())
            yield batch.column(0).to_pylist(), np.frombuffer(data, np.uint16).reshape(-1, _WIDTH).astype(float)


def _sums_by(profiles: DataFrame, label: Callable[[list, np.ndarray], tuple[list, np.ndarray]]) -> dict:
    """(sum, number) of the rows under each label that ``label`` gives to languages and profiles."""
    def run(batches):
        sums = {}
        for langs, rows in _profiles(batches):
            labels, rows = label(langs, rows)
            places = {}
            codes = np.array([places.setdefault(name, len(places)) for name in labels])
            order = np.argsort(codes, kind="stable")
            rows = np.hstack([rows, np.ones((len(rows), 1))])[order]
            for name, total in zip(places, np.add.reduceat(rows, np.searchsorted(codes[order], range(len(places))))):
                sums[name] = sums.get(name, 0) + total
        for name, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(total), pa.string()), pa.array(range(len(total)), pa.int32()),
                 pa.array(total.astype(np.int64))], ["label", "bucket", "sum"])

    found: dict = {}
    for r in profiles.mapInArrow(run, "label string, bucket int, sum long").groupBy("label", "bucket").agg(
            F.sum("sum").alias("sum")).collect():
        found.setdefault(r["label"], np.zeros(_WIDTH + 1))[r["bucket"]] = r["sum"]
    return {name: (total[:-1], total[-1]) for name, total in found.items()}


def _first_centres(profiles: DataFrame, model: TopicModel, topics: int) -> np.ndarray:
    """Up to ``topics`` distinct centred profiles, those with the smallest hashes."""
    factors = np.random.default_rng(5).integers(1, 1 << 62, _WIDTH)

    def run(batches):
        best = {}
        for langs, rows in _profiles(batches):
            rows = model.centred(langs, rows).astype(np.int64)
            hashes, places = np.unique(mix((rows * factors).sum(1).view(np.uint64)) >> np.uint64(1), return_index=True)
            best |= {h: rows[i].tobytes() for h, i in zip(hashes[:topics].tolist(), places)}
            best = dict(sorted(best.items())[:topics])
        yield pa.RecordBatch.from_arrays([pa.array(list(best), pa.int64()), pa.array(list(best.values()), pa.binary())],
                                         ["hash", "profile"])

    rows = profiles.mapInArrow(run, "hash long, profile binary").groupBy("hash").agg(
        F.first("profile").alias("profile")).orderBy("hash").limit(topics).collect()
    return np.array([np.frombuffer(r["profile"], np.int64) for r in rows], float).reshape(-1, _WIDTH)


def fit_topics(docs: DataFrame, text: str = "text", lang: str = "lang", topics: int = 8,
               rounds: int = 20) -> TopicModel:
    """Group the word profiles of all texts into ``topics`` clusters, alike in every language.

    Profiles are taken relative to the mean of their language, so that topics
    don't just repeat the languages. K-means passes over the whole table end
    when no centre moves by more than a thousandth in any direction, or after
    ``rounds``. Profiles and centres are whole numbers, so sums are exact and
    the model doesn't depend on the layout of the table.
    """
    def profile(texts):
        found = [_profile(lower_ascii(t)) for t in texts]
        return [[p.tobytes() if n else None for p, n in found]]

    source = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
    profiles = materialize(map_texts(source, "text", ["lang"], {"profile": "binary"}, profile)
                           .filter("profile IS NOT NULL"))
    sums = _sums_by(profiles, lambda langs, rows: (langs, rows))
    zero = np.zeros((1, _WIDTH))
    if not sums:
        return TopicModel({}, zero[0], zero)
    overall = np.rint(sum(total for total, _ in sums.values()) / sum(n for _, n in sums.values()))
    model = TopicModel({name: np.rint(total / n) for name, (total, n) in sums.items()}, overall, zero)
    model = model._replace(centres=_first_centres(profiles, model, topics))
    for _ in range(rounds):
        def assign(langs, rows, model=model):
            rows = model.centred(langs, rows)
            return [str(t) for t in model.nearest(rows).tolist()], rows

        centres = model.centres.copy()
        for topic, (total, n) in _sums_by(profiles, assign).items():
            centres[int(topic)] = np.rint(total / n)
        step = np.abs(centres - model.centres).max()
        model = model._replace(centres=centres)
        if step <= _SCALE / 1000:
            break
    return model


def with_topics(docs: DataFrame, model: TopicModel, text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` with ``topic`` (0 up) and ``n_tokens``, its number of words, from whole texts."""
    def assign(texts, langs):
        found = [_profile(lower_ascii(t)) for t in texts]
        profiles = np.array([p for p, _ in found], float).reshape(-1, _WIDTH)
        return model.nearest(model.centred(langs, profiles)).tolist(), [n for _, n in found]

    return map_texts(docs, text, docs.columns, {"topic": "int", "n_tokens": "long"}, assign, beside=[lang])


def tempered_shares(cells: DataFrame, marginal: str, exponent: float) -> DataFrame:
    """Target shares that flatten the observed ones: their power of ``exponent``; only their ratios count."""
    return cells.groupBy(marginal).agg(F.pow(F.sum("mass"), F.lit(exponent)).alias("target"))


def _goals(masses: np.ndarray, shares: np.ndarray, total: float) -> np.ndarray:
    """Parts of ``total`` in the ratio of ``shares``, none above its mass; the rest takes what full ones can't."""
    scale, full = 0.0, np.zeros(len(masses), bool)
    while (open_shares := shares[~full].sum()) > 0:
        scale = (total - masses[full].sum()) / open_shares
        if not (over := ~full & (shares * scale > masses)).any():
            break
        full |= over
    return np.where(full, masses, shares * scale)


def _source_goals(sources: DataFrame, total: float) -> DataFrame:
    """:func:`_goals` for the table of sources (mass, share), which may be large: ``goal`` of each."""
    scale = 0.0
    full = F.col("share") * F.lit(scale) > F.col("mass")
    while True:
        r = sources.agg(F.sum(F.when(full, F.col("mass"))).alias("full"), F.sum(F.when(~full, F.col("share"))).alias("open")).first()
        if not r["open"] or (total - (r["full"] or 0)) / r["open"] <= scale * (1 + 1e-9):
            return sources.withColumn("goal", F.least(F.col("mass").cast("double"), F.col("share") * F.lit(scale)))
        scale = (total - (r["full"] or 0)) / r["open"]
        full = F.col("share") * F.lit(scale) > F.col("mass")


def _fill(masses: np.ndarray, factors: np.ndarray, owner: np.ndarray, goals: np.ndarray) -> np.ndarray:
    """Weights mass x factor x (a factor of the owner), at most the mass, that add up to each owner's goal."""
    wanted, full = masses * factors, np.zeros(len(masses), bool)
    while True:
        rest = goals - np.bincount(owner, masses * full, len(goals))
        open_sums = np.bincount(owner, wanted * ~full, len(goals))
        scale = np.divide(np.maximum(rest, 0), open_sums, out=np.zeros(len(goals)), where=open_sums > 0)
        over = ~full & (wanted * scale[owner] > masses)
        if not over.any():
            return np.where(full, masses, wanted * scale[owner])
        full |= over


def rake(cells: DataFrame, targets: dict[str, DataFrame], keep: float, max_passes: int = 500,
         tolerance: float = 0.001) -> DataFrame:
    """``cells`` with ``weight``: how much of their mass to keep, raked to the target shares.

    ``cells`` has one row per combination of ``source``, ``lang`` and ``topic``
    with its ``mass``; ``targets`` gives (value, target) per marginal, of which
    only the ratios count. The weights add up to ``keep`` of all mass and none
    exceeds its cell's mass. A value that can't fill its share is kept whole, and
    the others share what it leaves. Values without a target get weight 0.

    A weight is the mass times one factor per source, language and topic. Languages
    and topics are few, so the fit holds their factors, and those of sources follow
    from them. A pass is one job over the cells, grouped by source: it fits every
    source and adds up the weights by language and topic. Passes end when these sums
    are within ``tolerance`` of their goals. Targets that contradict each other
    never get there: then passes end once the distance stands still (or after
    ``max_passes``), and a warning tells how far off the shares are.
    """
    few = cells.groupBy("lang", "topic").agg(F.sum("mass").alias("mass")).collect()
    total = keep * sum(r["mass"] for r in few)
    langs, topics = (list(dict.fromkeys(r[m] for r in few)) for m in ("lang", "topic"))
    masses = np.zeros((len(langs), len(topics)))
    for r in few:
        masses[langs.index(r["lang"]), topics.index(r["topic"])] = r["mass"]
    wanted = [{r[0]: r[1] for r in targets[m].collect()} for m in ("lang", "topic")]
    goals = [_goals(masses.sum(1 - axis), np.array([float(wanted[axis].get(v) or 0) for v in values]), total)
             for axis, values in enumerate((langs, topics))]

    shares = targets["source"].toDF("value", "share")
    sources = materialize(cells.groupBy("source").agg(
        F.sum("mass").alias("mass"), F.collect_list(F.struct("lang", "topic", "mass")).alias("cells")).join(
        shares, F.col("source").eqNullSafe(F.col("value")), "left").select(
        "source", "mass", F.coalesce(F.col("share").cast("double"), F.lit(0.0)).alias("share"), "cells"))
    packed = materialize(_source_goals(sources, total).select("source", "goal", "cells"))

    def weigh(batch: pa.RecordBatch, factors: np.ndarray) -> tuple:
        flat = batch.column(2).flatten()
        lang = pc.index_in(flat.field("lang"), pa.array(langs, pa.string())).to_numpy()
        topic = pc.index_in(flat.field("topic"), pa.array(topics, pa.int32())).to_numpy()
        owner = pc.list_parent_indices(batch.column(2)).to_numpy()
        mass = flat.field("mass").to_numpy().astype(float)
        return flat, lang, topic, owner, _fill(mass, factors[lang, topic], owner, batch.column(1).to_numpy())

    def sums(factors: np.ndarray) -> np.ndarray:
        def run(batches):
            found = np.zeros(factors.size)
            for batch in batches:
                if batch.num_rows:
                    _, lang, topic, _, weight = weigh(batch, factors)
                    found += np.bincount(lang * len(topics) + topic, weight, factors.size)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(found)), pa.int32()), pa.array(found)], ["cell", "weight"])

        rows = packed.mapInArrow(run, "cell int, weight double").groupBy("cell").agg(F.sum("weight")).collect()
        return np.array([w for _, w in sorted(map(tuple, rows))]).reshape(factors.shape)

    factors, distance = np.ones(masses.shape), np.inf
    for _ in range(max_passes if few else 0):
        found = sums(factors)
        before, distance = distance, max(np.abs(found.sum(1 - axis) - goals[axis]).max() for axis in (0, 1)) / total
        if distance <= tolerance or distance > before * 0.999:
            break
        for axis in (0, 1):
            now = found.sum(1 - axis)
            step = np.divide(goals[axis], now, out=np.zeros(len(now)), where=now > 0)
            step = step[:, None] if axis == 0 else step
            factors, found = factors * step, found * step
    if few and distance > tolerance:
        logging.getLogger(__name__).warning(
            "The target shares contradict each other: the mixture is up to %.1f %% of all tokens off", 100 * distance)

    def finish(batches):
        for batch in batches:
            if batch.num_rows:
                flat, _, _, owner, weight = weigh(batch, factors)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner)), *[flat.field(c) for c in ("lang", "topic", "mass")], pa.array(weight)],
                    ["source", "lang", "topic", "mass", "weight"])

    return packed.mapInArrow(finish, "source string, lang string, topic int, mass long, weight double")


def mix_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                  lang: str = "lang", keep: float = 0.5, exponent: float = 0.7, targets: dict[str, DataFrame] | None = None,
                  seed: int = 0) -> DataFrame:
    """A sample of ``docs`` whose expected tokens follow the target shares.

    Adds ``topic``, ``n_tokens`` and ``probability``, the chance with which the
    document was kept; columns of these names are replaced. Without
    ``targets`` (one table of (value, target) for "source", "lang" and "topic"),
    shares are the observed ones to the power of ``exponent``, which favours
    rare values. About ``keep`` of all tokens stay. Null sources and languages are values of their own. A
    text without words carries no tokens and is never kept. The draw is a hash
    of key and text, so it repeats exactly.
    """
    model = fit_topics(docs, text, lang)
    known = with_topics(docs.drop("probability"), model, text, lang)
    cells = materialize(known.filter("n_tokens > 0").groupBy(
        F.col(source).cast("string").alias("source"), F.col(lang).cast("string").alias("lang"), "topic").agg(F.sum("n_tokens").alias("mass")))
    chosen = {m: (targets or {}).get(m, tempered_shares(cells, m, exponent)) for m in MARGINALS}
    chances = rake(cells, chosen, keep).select(*[F.col(m).alias(f"__{m}") for m in MARGINALS],
                                               (F.col("weight") / F.col("mass")).alias("probability"))
    draw = F.pmod(F.xxhash64(F.col(key).cast("string"), F.md5(F.col(text).cast("binary")), F.lit(seed)),
                  F.lit(1 << 52)) / float(1 << 52)
    match = (F.col(source).eqNullSafe(F.col("__source")) & F.col(lang).eqNullSafe(F.col("__lang"))
             & (F.col("topic") == F.col("__topic")))
    return (known.filter("n_tokens > 0").join(chances, match)
            .filter(draw < F.col("probability")).drop(*[f"__{m}" for m in MARGINALS]))
