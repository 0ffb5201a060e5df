"""Spelling variants of a vocabulary, by composition of finite-state machines.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Near words are the pairs accepted by the composition of the
vocabulary's minimal acceptor, a one-edit transducer and the acceptor again.
One edit leaves the first or the second half of a word as it is. So the
composition falls into independent parts, one per half that two words share:
its initial state is that which the acceptor reaches by the shared half, read
forwards or backwards. Spark deals the initial states out to tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from basketry.functions.lineage import materialize

#: Runs of Latin letters.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")


def letter_words(docs: DataFrame, text: str = "text", held_words: int = 500_000) -> DataFrame:
    """(word, n) over all texts; words are runs of Latin letters with A-Z lower-cased."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flush():
            rows = pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return rows

        for batch in batches:
            for value in batch.column(0).cast(pa.binary()).to_pylist():
                counts.update(LETTERS.findall((value or b"").lower().decode()))
                if len(counts) > held_words:
                    yield flush()
        yield flush()

    return docs.select(F.col(text).cast("string")).mapInArrow(count, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


class Acceptor:
    """A minimal automaton with one initial state for each set of words added to it.

    Equal states are shared between all sets, and so is what is known of the
    strings that two states have in common.
    """

    def __init__(self) -> None:
        self.known: dict[tuple, int] = {}
        self.edges: list[dict[str, int]] = []
        self.final: list[bool] = []
        self.shared: dict[tuple[int, int], list[str]] = {}

    def _state(self, edges: dict[str, int], final: bool) -> int:
        place = self.known.setdefault((final, *edges.items()), len(self.edges))
        if place == len(self.edges):
            self.edges.append(edges)
            self.final.append(final)
        return place

    def add(self, words: list[str]) -> int:
        """The initial state that accepts exactly ``words``, which are sorted and distinct."""
        path: list[tuple[dict[str, int], bool]] = [({}, False)]
        before = ""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                state = self._state(*path.pop())
                path[-1][0][before[len(path) - 1]] = state

        for word in words:
            same = 0
            while same < len(before) and word[same] == before[same]:
                same += 1
            close(same)
            path.extend(({}, False) for _ in word[same:])
            path[-1] = (path[-1][0], True)
            before = word
        close(0)
        return self._state(*path[0])

    def common(self, a: int, b: int) -> list[str]:
        """The strings accepted from both states."""
        key = (a, b) if a < b else (b, a)
        if key not in self.shared:
            label = ""
            while True:  # along unbranched stretches without a call for each letter
                both = [c for c in self.edges[a] if c in self.edges[b]]
                if len(both) != 1 or self.final[a] and self.final[b]:
                    break
                label += both[0]
                a, b = self.edges[a][both[0]], self.edges[b][both[0]]
            found = [label] if self.final[a] and self.final[b] else []
            for c in both:
                found += [label + c + rest for rest in self.common(self.edges[a][c], self.edges[b][c])]
            self.shared[key] = found
        return self.shared[key]

    def near(self, short: int, long: int) -> Iterator[tuple[str, str]]:
        """Pairs one edit apart: two words of ``short``, or one of ``short`` and one, a letter longer, of ``long``."""
        open_states = [("", short, long)]
        while open_states:
            path, a, b = open_states.pop()
            edges, longer = list(self.edges[a].items()), self.edges[b]
            for i, (x, s) in enumerate(edges):
                for y, t in edges[:i]:
                    for rest in self.common(s, t):
                        yield path + x + rest, path + y + rest
            for y, t in longer.items():
                for rest in self.common(a, t):
                    if rest[:1] != y:  # of a run of equal letters only the last is the inserted one
                        yield path + rest, path + y + rest
            open_states += [(path + x, s, longer[x]) for x, s in edges if x in longer]
            open_states += [(path + x, s, self._state({}, False)) for x, s in edges if x not in longer and self.edges[s]]


def _near_words(rows: pd.DataFrame) -> pd.DataFrame:
    """For the words of some shared halves: number of near words found there, and the most frequent one."""
    acceptor = Acceptor()
    counts = dict(zip(rows["word"], rows["n"]))
    best: dict[str, tuple[int, int, str]] = {}
    entries = sorted(zip(rows["backwards"], rows["size"], rows["half"], rows["word"]))
    for (backwards, size, half), group in groupby(entries, key=lambda e: e[:3]):
        words = [e[3] for e in group]
        if len(words) < 2:
            continue
        rest = sorted(w[:len(w) - len(half)][::-1] for w in words) if backwards else [w[len(half):] for w in words]
        short, long = (acceptor.add([r for r in rest if len(r) == size - len(half) + more]) for more in (0, 1))
        for pair in acceptor.near(short, long):
            pair = [r[::-1] + half if backwards else half + r for r in pair]
            if backwards and pair[0][:size // 2] == pair[1][:size // 2]:
                continue  # found by the first half, too
            for word, other in (pair, pair[::-1]):
                number, n, form = best.get(word, (0, 0, ""))
                if counts[other] > n or counts[other] == n and other < form:
                    n, form = counts[other], other
                best[word] = (number + 1, n, form)
    return pd.DataFrame([(w, *found) for w, found in best.items()], columns=["word", "n_near", "form_n", "form"])


def near_words(words: DataFrame, rows_at_once: int = 20_000) -> DataFrame:
    """(word, n_near, form_n, form): near words of each word that has any.

    ``words`` holds distinct (word, n). ``form`` is the near word with the largest n; of several the first in code-point order.
    """
    size = F.char_length("word")
    dealt = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("size")).filter("size > 0").select(
        "*", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards"))
    half = F.expr("CASE WHEN backwards THEN right(word, size - size div 2) ELSE left(word, size div 2) END")
    buckets = max(1, -(-4 * words.count() // rows_at_once))
    found = (dealt.withColumn("half", half)
             .withColumn("bucket", F.pmod(F.xxhash64("size", "backwards", "half"), F.lit(buckets)))
             .groupBy("bucket").applyInPandas(_near_words, "word string, n_near long, form_n long, form string"))
    return found.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.max("form_n").alias("form_n"),
        F.min(F.struct((-F.col("form_n")).alias("order"), "form"))["form"].alias("form"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of the chain of forms from each word that has a form.

    Every round doubles the length of the chains that are followed.
    """
    links = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                      F.col("next").isNotNull().alias("moved")))
        links = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return links


def spelling_variants(docs: DataFrame, text: str = "text", min_length: int = 5, min_count: int = 3,
                      dominance: int = 2) -> DataFrame:
    """The words of all texts with the more usual word that each is probably a variant of.

    Words are runs of Latin letters, lower-cased from A to Z, with at least
    ``min_length`` letters and ``min_count`` occurrences (``n``). ``n_near`` is the
    number of near words. ``form`` is the most frequent of them if it occurs at
    least ``dominance`` times as often as the word, else null; ``form_n`` is its
    count. ``root`` is where following the forms ends: the word itself if it has none.

    Null and empty texts have no words. Other columns are ignored.
    """
    words = materialize(letter_words(docs, text).filter((F.char_length("word") >= min_length) & (F.col("n") >= min_count)))
    joined = words.join(near_words(words), "word", "left")
    usual = F.col("form_n") >= dominance * F.col("n")
    known = materialize(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *[
        F.when(usual, F.col(c)).alias(c) for c in ("form", "form_n")]))
    return known.join(_roots(known.filter("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
