"""Language identification with string kernels.

Two texts are as similar as their sets of byte n-grams (two to four bytes, the
blended spectrum, hashed to ``BUCKETS`` presence bits) overlap. A Nyström set
of landmark texts stands for the kernel, and one ridge regression per language
separates it from the rest. Because the kernel is linear in the presence bits,
landmarks and regressions fold into one weight matrix, and scoring a batch of
texts is one matrix product.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, functions as F

from basketry.llm.text import in_fold, map_texts

BUCKETS = 1 << 15
UNDETERMINED = "und"
_DROPPED = bytes(b for b in range(128) if not chr(b).isalpha() and not chr(b).isspace())
_BLANKS = bytes.maketrans(b"\t\n\v\f\r\x1c\x1d\x1e\x1f", b" " * 9)
_MULTIPLIERS = (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)


class LanguageModel(NamedTuple):
    labels: list[str]
    weights: np.ndarray


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def presence(texts: list[str]) -> np.ndarray:
    """One row of n-gram presence bits per whole text."""
    bits = np.zeros((len(texts), BUCKETS), np.float32)
    for row, text in zip(bits, texts):
        data = f" {text.lower()} ".encode("utf-8", "surrogatepass").translate(_BLANKS, _DROPPED)
        codes = np.frombuffer(data, np.uint8).astype(np.uint32)
        for n, multiplier in zip((1, 2, 3), _MULTIPLIERS):
            codes = codes[:-1] | (np.frombuffer(data, np.uint8)[n:].astype(np.uint32) << 8 * n)
            row[(codes * np.uint32(multiplier)) >> 17] = 1
    return bits


def fit(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
        max_rows: int = 600, max_landmarks: int = 200, ridge: float = 0.1) -> LanguageModel:
    """Learn from at most ``max_rows`` labelled texts, as many of each language.

    The sample is the rows with the smallest hash of their key within a
    language, so it doesn't depend on the layout of the table. Rows with a
    null text or label teach nothing; without any row the model knows no
    language.
    """
    rows = labelled.filter(F.col(text).isNotNull() & F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(F.col(label).cast("string")).count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    each = max(2, max_rows // len(counts))
    rank = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1 << 40)) / float(1 << 40)
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, 1.5 * each / n))])
    picked = (rows.select(F.col(label).cast("string").alias("label"), F.col(text).alias("text"),
                          rank.alias("rank"))
              .filter(F.col("rank") <= share[F.col("label")]).collect())
    taken: dict[str, list[str]] = {name: [] for name in sorted(counts)}
    for r in sorted(picked, key=lambda r: (r["rank"], r["text"])):
        if len(taken[r["label"]]) < each and has_letter(r["text"]):
            taken[r["label"]].append(r["text"])
    labels = [name for name in taken if taken[name]]
    if not labels:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    texts = [t for name in labels for t in taken[name]]
    owner = np.repeat(np.arange(len(labels)), [len(taken[name]) for name in labels])
    bits = presence(texts)
    bits /= np.sqrt(bits.sum(1, keepdims=True)) + 1e-6
    landmarks = bits[np.concatenate([np.flatnonzero(owner == i)[:max(1, max_landmarks // len(labels))]
                                     for i in range(len(labels))])]
    to_landmarks = (bits @ landmarks.T).astype(float)
    among = (landmarks @ landmarks.T).astype(float)
    target = np.where(owner[:, None] == np.arange(len(labels)), 1.0, -1.0)
    duals = np.linalg.solve(to_landmarks.T @ to_landmarks + ridge * among + 1e-6 * np.eye(len(among)),
                            to_landmarks.T @ target)
    return LanguageModel(labels, (landmarks.T @ duals).astype(np.float32))


def predict(model: LanguageModel, docs: DataFrame, text: str = "text",
            keep: list[str] | None = None, batch: int = 64) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from whole texts only.

    A null text, one without any letter, and every text under a model that
    knows no language get ``und`` and 0. Ties go to the language first in
    alphabetical order. ``keep`` names the columns to carry along (default
    all); one named like a result column is replaced.
    """
    labels = model.labels
    weights = np.hstack([model.weights, np.ones((BUCKETS, 1), np.float32)])

    def score(texts):
        found = [UNDETERMINED] * len(texts)
        sure = [0.0] * len(texts)
        known = [i for i, t in enumerate(texts) if labels and t and has_letter(t)]
        for at in range(0, len(known), batch):
            rows = known[at:at + batch]
            product = presence([texts[i] for i in rows]) @ weights
            margins = product[:, :-1] / np.sqrt(np.maximum(product[:, -1:], 1))
            for i, best, top in zip(rows, margins.argmax(1).tolist(), margins.max(1).tolist()):
                found[i], sure[i] = labels[best], min(1.0, max(0.0, (top + 1) / 2))
        return found, sure

    return map_texts(docs, text, keep or docs.columns,
                     {"lang_pred": "string", "score": "double"}, score)


def predict_held_out(docs: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, each half by a model learned from the other.

    So no label speaks for itself. Where the other half has no labels, the
    model learns from all rows.
    """
    first = F.coalesce(in_fold(key, 2, 0), F.lit(False))
    halves = []
    for own in (first, ~first):
        model = fit(docs.filter(~own), key, text, label)
        halves.append(predict(model if model.labels else fit(docs, key, text, label), docs.filter(own), text))
    return halves[0].unionByName(halves[1])


def usual_scores(predicted: DataFrame, label: str = "lang", least_right: float = 0.9,
                 least_rows: int = 10) -> dict[str, float]:
    """The score that three quarters of the rightly predicted texts of a language reach.

    Languages with fewer than ``least_rows`` right predictions, or with a
    smaller share of them than ``least_right``, are left out: there, a
    prediction says little against a label.
    """
    right = F.col(label) == F.col("lang_pred")
    found = predicted.filter(F.col(label).isNotNull() & (F.col("lang_pred") != UNDETERMINED))
    return {r["label"]: r["usual"] for r in found.groupBy(F.col(label).cast("string").alias("label")).agg(
        F.count_if(right).alias("right"), F.count("*").alias("all"),
        F.percentile_approx(F.when(right, F.col("score")), 0.25).alias("usual")).collect()
        if r["right"] >= max(least_rows, least_right * r["all"])}
