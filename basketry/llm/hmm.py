"""A hidden Markov language model over the words of a corpus.

The most frequent words are symbols of their own; every other word is a symbol
for its last two bytes, times its smoothed share among the words with that
ending. So each word has a probability of its own while the model's tables
keep a fixed size. Baum-Welch learns the states: every pass adds up expected
counts over all training texts, within tasks first, then across them. The
forward recursion over a whole text, scaled at every word, gives its exact
likelihood.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from basketry.functions.lineage import materialize
from basketry.llm.packing import by_hash_range, unpacked
from basketry.llm.text import lower_ascii, segment_hashes
from basketry.llm.vocabulary import frequent_words, word_counts

ENDINGS = 256
#: Longer texts are taken in stretches of so many words when expected counts are added up.
STRETCH = 2048
_BLOCK = 4096


class Symbols(NamedTuple):
    """What the training texts say about words, before any states.

    Symbol 0 is the end of a text, then come the frequent words, then the
    endings. ``counts`` and ``kinds`` give the tokens and the distinct words
    behind each symbol.
    """

    words: dict[bytes, int]
    counts: np.ndarray
    kinds: np.ndarray

    @property
    def tokens(self) -> int:
        return int(self.counts.sum())

    @property
    def distinct(self) -> int:
        return int(self.kinds.sum())


class HiddenMarkovModel(NamedTuple):
    """Probabilities of states at the start, of moves, and of symbols by state.

    Expected counts come in the same form, with the natural log ``likelihood`` of their texts.
    """

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray
    likelihood: float = 0.0


def _ending(word: bytes) -> int:
    return (word[-1] * 31 + (word[-2] if len(word) > 1 else 0)) % ENDINGS


def learn_symbols(training: DataFrame, text: str = "text", frequent: int = 50_000) -> Symbols:
    """Count all words of the training texts; at most ``frequent`` become symbols."""
    counts = materialize(word_counts(training, text))
    top = sorted(frequent_words(counts, frequent).collect(), key=lambda r: (-r["count"], r["word"]))
    words = {bytes(r["word"]): i + 1 for i, r in enumerate(top)}

    def rest(batches):
        sums = np.zeros((ENDINGS, 2), np.int64)
        for batch in batches:
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if word not in words:
                    sums[_ending(word)] += (n, 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(ENDINGS), pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1])],
            ["ending", "count", "kinds"])

    sums = np.zeros((ENDINGS, 2), np.int64)
    for r in counts.mapInArrow(rest, "ending long, count long, kinds long").groupBy("ending").agg(
            F.sum("count").alias("count"), F.sum("kinds").alias("kinds")).collect():
        sums[r["ending"]] = (r["count"], r["kinds"])
    ends = training.count()
    return Symbols(words, np.concatenate([[ends], [r["count"] for r in top], sums[:, 0]]).astype(np.int64),
                   np.concatenate([[ends > 0], np.ones(len(top)), sums[:, 1]]).astype(np.int64))


def encode(docs: DataFrame, symbols: Symbols, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` with ``row``, ``symbols`` of the text (16 bits each) and the hashes of its ``rare`` words."""
    words, first = symbols.words, 1 + len(symbols.words)

    def run(batches):
        for batch in batches:
            coded, rare = [], []
            for value in batch.column(batch.num_columns - 1):
                tokens = lower_ascii(value.as_py()).split()
                ids = [words.get(w, -1) for w in tokens]
                others = [w for w, i in zip(tokens, ids) if i < 0]
                ends = np.cumsum([len(w) for w in others], dtype=np.int64)
                rare.append(segment_hashes(b"".join(others), ends - [len(w) for w in others], ends).tobytes()
                            if others else b"")
                ids = np.array([*ids, 0], np.int64)
                ids[ids < 0] = [first + _ending(w) for w in others]
                coded.append(ids.astype(np.uint16).tobytes())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(coded, pa.binary()), pa.array(rare, pa.binary())],
                [*keep, "row", "symbols", "rare"])

    source = docs.select(*keep, F.monotonically_increasing_id().alias("row"),
                         F.col(text).cast("string").alias("__text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema[:-1])
    return materialize(source.mapInArrow(run, f"{kept}, symbols binary, rare binary"))


def _carried(model: HiddenMarkovModel, flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
             first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the rest of its text says about each stretch of long texts, given in order.

    By state: the probability of the first word's state from all words before,
    and how likely (to scale) all words after are from the state next to the last.
    """
    states, order = len(model.start), np.argsort(-lengths, kind="stable")
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")
    # For each stretch, the chance (to scale) of its words and of the next state, by the state it starts in.
    likeliest = np.ascontiguousarray((model.emits / model.emits.max(1, keepdims=True)).T)
    now, ordered = np.repeat(np.eye(states, dtype=np.float32)[:, :, None], len(starts), 2), starts[order]
    for t, n in enumerate(active):
        now[:, :, :n] = model.moves.T @ (now[:, :, :n] * likeliest[:, flat[ordered[:n] + t]])
        if t % 8 == 7:
            now[:, :, :n] /= now[:, :, :n].sum((0, 1))
    through = np.empty((len(starts), states, states), np.float32)
    through[order] = now.transpose(2, 0, 1)
    before, after = np.tile(model.start.astype(np.float32), (len(starts), 1)), np.ones((len(starts), states), np.float32)
    for i in np.flatnonzero(~first):
        before[i] = before[i - 1] @ through[i - 1]
        before[i] /= before[i].sum()
    for i in np.flatnonzero(~first)[::-1]:
        after[i - 1] = through[i] @ after[i]
        after[i - 1] /= after[i - 1].sum()
    return before, after


def expected_counts(model: HiddenMarkovModel, texts: list[np.ndarray]) -> HiddenMarkovModel:
    """Expected uses of every probability of ``model`` in some texts (forward-backward).

    Long texts are cut into stretches that advance together, each from the
    state probabilities that the rest of its text gives, so the counts are those of whole texts.
    """
    flat, sizes = np.concatenate(texts).astype(np.int64), np.array([len(t) for t in texts])
    pieces = -(-sizes // STRETCH)
    within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(np.cumsum(sizes) - sizes, pieces) + within * STRETCH
    lengths = np.minimum(np.repeat(sizes, pieces) - within * STRETCH, STRETCH)
    first, cut = within == 0, np.repeat(pieces > 1, pieces)
    before = np.tile(model.start.astype(np.float32), (len(starts), 1))
    after = np.ones_like(before)
    if cut.any():
        before[cut], after[cut] = _carried(model, flat, starts[cut], lengths[cut], first[cut])
    order = np.argsort(-lengths, kind="stable")
    starts, lengths, first = starts[order], lengths[order], first[order]
    before, after = before[order].T, after[order].T

    # One row a state; words are held by their place in a stretch, so each step works on a slice.
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    at = np.append(0, np.cumsum(active))
    ids = np.concatenate([flat[starts[:n] + t] for t, n in enumerate(active)])
    seen = np.stack([chances[ids] for chances in np.ascontiguousarray(model.emits.T)])
    forward, scale = np.empty_like(seen), np.empty(len(ids), np.float32)
    onward = np.ascontiguousarray(model.moves.T)
    for t, n in enumerate(active):
        here = slice(at[t], at[t + 1])
        now = before[:, :n] * seen[:, here]
        now /= now.sum(0, out=scale[here])
        forward[:, here] = now
        before = onward @ now
    seen /= scale
    ends = forward[:, at[lengths - 1] + np.arange(len(lengths))]
    backward = model.moves @ after
    fits = (ends * backward).sum(0)
    backward /= fits
    goes_on = (after != 1).any(0)
    moves = ends[:, goes_on] @ (after / fits)[:, goes_on].T
    for t in range(lengths[0] - 1, -1, -1):
        if t + 1 < lengths[0]:
            n = active[t + 1]
            later = seen[:, at[t + 1]:at[t + 2]] * backward[:, :n]
            moves = moves + forward[:, at[t]:at[t] + n] @ later.T
            backward[:, :n] = model.moves @ later
        forward[:, at[t]:at[t + 1]] *= backward[:, :active[t]]
    emits = np.stack([np.bincount(ids, weights, len(model.emits)) for weights in forward], 1)
    return HiddenMarkovModel(forward[:, :active[0]][:, first].sum(1), moves * model.moves, emits,
                             float(np.log(scale).sum(dtype=float)))


def train(encoded: DataFrame, symbols: Symbols, states: int = 8, gain: float = 0.005, seed: int = 3) -> HiddenMarkovModel:
    """Baum-Welch over all ``encoded`` texts, from a random start fixed by ``seed``.

    Passes end when one raises the log likelihood by less than ``gain`` a word.
    The first few hardly move before the states part, so they don't count.
    """
    rng = np.random.default_rng(seed)
    usual = (symbols.counts + symbols.kinds + 1) / (symbols.counts + symbols.kinds + 1).sum()
    emits = usual[:, None] * (0.1 + rng.exponential(size=(len(usual), states)))
    even = np.full(states, 1 / states)
    moves = np.eye(states) * 0.5 + rng.uniform(0.4, 0.6, (states, states)) / states
    model = _normalised(HiddenMarkovModel(even, moves, emits), usual, 0)
    before, done = -math.inf, 0
    while True:
        counts = _add_up(encoded, model)
        model, done = _normalised(counts, usual, 1.0), done + 1
        if done > 4 and counts.likelihood - before <= gain * counts.emits.sum():
            return model
        before = counts.likelihood


def _normalised(counts: HiddenMarkovModel, usual: np.ndarray, prior: float) -> HiddenMarkovModel:
    """Probabilities from counts; with a ``prior`` of 1, a hundredth of each state's words is usual text."""
    emits = counts.emits + prior * (0.01 * counts.emits.sum(0) + 1e-3) * usual[:, None]
    moves = counts.moves + 1e-3 * prior + 1e-9
    start = counts.start + 1e-3 * prior + 1e-9
    return HiddenMarkovModel(
        start / start.sum(), (moves / moves.sum(1, keepdims=True)).astype(np.float32), (emits / emits.sum(0)).astype(np.float32))


def _add_up(encoded: DataFrame, model: HiddenMarkovModel) -> HiddenMarkovModel:
    """Expected counts over a table: per task, then per group of tasks, then in all."""
    states, size = len(model.start), len(model.emits)

    def run(batches):
        total = np.zeros((2 + states + size, states))
        for batch in batches:
            texts, held = [], 0
            for i, value in enumerate(batch.column(0)):
                texts.append(np.frombuffer(value.as_py(), np.uint16))
                held += len(texts[-1])
                if held > 1_000_000 or i == batch.num_rows - 1:
                    found = expected_counts(model, texts)
                    total += np.vstack([np.full(states, found.likelihood / states), found.start, found.moves, found.emits])
                    texts, held = [], 0
        blocks = range(0, len(total), _BLOCK)
        yield pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId()] * len(blocks), pa.int32()), pa.array(blocks, pa.int32()),
             pa.array([total[b:b + _BLOCK].astype(np.float32).tobytes() for b in blocks], pa.binary())],
            ["task", "block", "counts"])

    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(b, np.float32).astype(float) for b in pdf["counts"])
        return pd.DataFrame({"block": pdf["block"][:1], "counts": [total.astype(np.float32).tobytes()]})

    texts = encoded.select("symbols")
    slots = math.isqrt(int(encoded.sparkSession.conf.get("spark.sql.shuffle.partitions"))) + 1
    sums = (texts.mapInArrow(run, "task int, block int, counts binary")
            .groupBy("block", F.col("task") % slots).applyInPandas(add, "block int, counts binary")
            .groupBy("block").applyInPandas(add, "block int, counts binary").orderBy("block").collect())
    total = np.concatenate([np.frombuffer(r["counts"], np.float32) for r in sums]).reshape(-1, states).astype(float)
    return HiddenMarkovModel(total[1], total[2:2 + states], total[2 + states:], total[0].sum())


def log_likelihoods(model: HiddenMarkovModel, texts: list[np.ndarray]) -> np.ndarray:
    """log10 likelihood of each whole symbol sequence, all texts advancing word by word together."""
    sizes = np.array([len(t) for t in texts])
    order = np.argsort(-sizes, kind="stable")
    flat = np.concatenate(texts).astype(np.int64)
    starts, lengths = (np.cumsum(sizes) - sizes)[order], sizes[order]
    total = np.zeros(len(texts))
    before = np.tile(model.start.astype(np.float32), (len(texts), 1))
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    for t, n in enumerate(active):
        now = before[:n] * model.emits[flat[starts[:n] + t]]
        scale = now.sum(1)
        total[:n] += np.log10(scale)
        before = (now / scale[:, None]) @ model.moves
    out = np.empty(len(texts))
    out[order] = total
    return out


def _rare_words(encoded: DataFrame, training: str) -> DataFrame:
    """(row, rare_log, rare_known): over the rare words of a text, the sum of
    log10(count + 1) in training texts, and how many occur there at all."""
    parts = int(encoded.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches):
        for batch in batches:
            rows = batch.column(0).to_numpy() * 2 + batch.column(1).to_numpy(zero_copy_only=False)
            texts = [np.frombuffer(b, np.uint64) for b in batch.column(2).to_pylist()]
            yield by_hash_range(rows, texts, parts)

    def count(pdf: pd.DataFrame) -> pd.DataFrame:
        entries = np.concatenate([np.frombuffer(b, np.int64).reshape(-1, 3) for b in pdf["docs"]])
        _, word = np.unique(unpacked(b"".join(pdf["keys"])), return_inverse=True)
        own = np.repeat(np.arange(len(entries)), entries[:, 2])
        times = np.bincount(word, entries[own, 0] % 2)[word] if len(word) else np.empty(0)
        rows = entries[:, 0] // 2
        sums = np.stack([rows, np.bincount(own, np.log10(times + 1), len(rows)),
                         np.bincount(own, times > 0, len(rows))], 1)
        part, order = rows % parts, np.argsort(rows % parts, kind="stable")
        full, first = np.unique(part[order], return_index=True)
        return pd.DataFrame({"part": full, "sums": [s.tobytes() for s in np.split(sums[order], first[1:])]})

    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        sums = np.frombuffer(b"".join(pdf["sums"]), float).reshape(-1, 3)
        rows, own = np.unique(sums[:, 0], return_inverse=True)
        return pd.DataFrame({"row": rows.astype(np.int64), "rare_log": np.bincount(own, sums[:, 1]),
                             "rare_known": np.bincount(own, sums[:, 2]).astype(np.int64)})

    return (encoded.select("row", F.col(training).alias("training"), "rare")
            .mapInArrow(deal, "part int, docs binary, keys binary")
            .groupBy("part").applyInPandas(count, "part int, sums binary")
            .groupBy("part").applyInPandas(add, "row long, rare_log double, rare_known long"))


def score_texts(docs: DataFrame, training: str, keep: list[str], text: str = "text", frequent: int = 50_000,
                states: int = 8, gain: float = 0.005) -> DataFrame:
    """``keep`` with the model's and the word counts' log10 probability of each text.

    Learns from the rows where the boolean column ``training`` is true. Words
    are runs of non-blank characters with A-Z lower-cased; the end of a text is
    a token too, so a null or empty text has one. ``n_tokens`` counts tokens,
    ``n_known`` those that occur in training texts, ``train_tokens`` all tokens
    there. ``base_score`` sums log10((c + 1) / (N + V + 1)) over the tokens, from
    a token's count c, all N tokens and V distinct ones; ``score`` is the hidden
    Markov model's. Kept columns named like a result column are replaced.
    """
    made = {"n_tokens", "n_known", "train_tokens", "base_score", "score", "row", "symbols", "rare", "__training"}
    keep = [c for c in keep if c not in made]
    flagged = docs.withColumn("__training", F.coalesce(F.col(training), F.lit(False)))
    symbols = learn_symbols(flagged.filter("__training"), text, frequent)
    encoded = encode(flagged, symbols, [*keep, "__training"], text)
    model = train(encoded.filter("__training"), symbols, states, gain)
    rare = 1 + len(symbols.words)
    known = np.log10(symbols.counts + 1.0)
    known[rare:] = 0
    shares = np.zeros(len(known))
    shares[rare:] = np.log10(symbols.counts[rare:] + symbols.kinds[rare:] + 1.0)
    everything = math.log10(symbols.tokens + symbols.distinct + 1)
    seen_end = int(symbols.counts[0] > 0)

    def run(batches):
        for batch in batches:
            texts = [np.frombuffer(b, np.uint16) for b in batch.column(batch.num_columns - 1).to_pylist()]
            if not texts:
                continue
            scores = log_likelihoods(model, texts) - [shares[t].sum() for t in texts]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([int((t < rare).sum()) - 1 + seen_end for t in texts], pa.int64()),
                 pa.array([known[t].sum() - len(t) * everything for t in texts]), pa.array(scores)],
                [*keep, "row", "n_tokens", "n_known", "base_score", "score"])

    source = encoded.select(*keep, "row", "symbols")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema[:-1])
    scored = source.mapInArrow(run, f"{kept}, n_tokens long, n_known long, base_score double, score double")
    return scored.join(_rare_words(encoded, "__training"), "row").select(
        *keep, "n_tokens", (F.col("n_known") + F.col("rare_known")).alias("n_known"),
        F.lit(symbols.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.col("rare_log")).alias("base_score"),
        (F.col("score") + F.col("rare_log")).alias("score"))
