"""Secrets in texts: plain patterns, widened by how hard a value is to guess.

Patterns find assignments to telling names, cloud access keys and long
hexadecimal strings. Values that stand in other credential contexts ("pwd:",
"passphrase is") are secrets only if nobody would guess them soon. That is
measured by dynamic programming: the cheapest way to build the value from
words (by rank), dates, repeats, keyboard walks and characters tried by brute
force.
"""

from __future__ import annotations

import hashlib
import math
import re

from pyspark.sql import DataFrame, functions as F

from basketry.functions.lineage import materialize
from basketry.llm.text import map_texts
from basketry.llm.vocabulary import frequent_words, word_counts

KINDS = ("assign", "access", "hex", "password")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("[0-9a-f]{24,}")
_CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private)[_ -]?key)["']?"""
    r"""\s{0,3}(?:[:=]|=>|\bis\b)\s{0,3}["']?([^\s"'<>]{6,})""", re.IGNORECASE | re.ASCII)
_CONTEXT_NAMES = ("pass", "pwd", "secret", "token", "credential", "key")

#: Passwords that every guesser tries first, most common first.
FIRST_GUESSES = (
    "123456", "password", "12345678", "qwerty", "123456789", "12345", "111111", "1234567", "dragon", "123123",
    "baseball", "abc123", "football", "monkey", "letmein", "shadow", "master", "666666", "qwertyuiop", "123321",
    "mustang", "michael", "654321", "superman", "1qaz2wsx", "7777777", "welcome", "admin", "login", "princess",
    "secret", "changeme", "example", "required", "placeholder", "null", "none", "true", "false", "undefined")

_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?"
                   r"|(?:0?[1-9]|[12]\d|3[01])[-/.](?:0?[1-9]|1[0-2])[-/.](?:19|20)?\d\d")
_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
_PLACES = {c: (row, i) for row, keys in enumerate(_ROWS) for i, c in enumerate(keys)}
_DISGUISES = str.maketrans("@4031!$57", "aaoeiisst")


def _next_to(a: str, b: str) -> bool:
    """Whether two keys are neighbours on the keyboard or in the alphabet."""
    here, there = _PLACES.get(a), _PLACES.get(b)
    if here and there and here != there and abs(here[0] - there[0]) <= 1 and abs(here[1] - there[1]) <= 1:
        return True
    return a.isalpha() and b.isalpha() and abs(ord(a) - ord(b)) == 1


def guess_cost(value: str, ranks: dict[str, int], longest: int = 32) -> float:
    """log10 of the guesses that the cheapest segmentation of ``value`` takes.

    Words have at most ``longest`` characters, so the time grows in proportion to
    the value. Repeats and keyboard walks are priced at any length.
    """
    low, size = value.lower(), len(value)
    best = [0.0] + [math.inf] * size
    tries = {"digit": 1.0, "letter": math.log10(26), "other": math.log10(33)}
    walk, again = [size] * (size + 1), [[0] * (size + 1) for _ in range(9)]
    for i in range(size - 2, -1, -1):  # where a walk from i ends, and how far the text from i equals that some characters on
        walk[i] = walk[i + 1] if _next_to(low[i], low[i + 1]) else i + 1
        for unit in range(1, min(9, size - i)):
            again[unit][i] = again[unit][i + 1] + 1 if low[i] == low[i + unit] else 0
    for i in range(size):
        c = value[i]
        kind = "digit" if c.isdigit() else "letter" if c.isalpha() else "other"
        best[i + 1] = min(best[i + 1], best[i] + tries[kind] + (0.3 if c.isupper() else 0))
        end, limit = walk[i], min(size, i + longest)
        for j in {*range(i + 3, min(end, limit) + 1), max(end, i + 3)} if end >= i + 3 else ():
            best[j] = min(best[j], best[i] + math.log10(47 * (j - i)) + 0.1 * (j - i))
        for unit in range(1, 9):
            times = 1 + again[unit][i] // unit
            if times > 1 and unit * times > 2:
                cost = min(unit * tries["letter"], guess_cost(value[i:i + unit], ranks) if unit > 2 else 9)
                best[i + unit * times] = min(best[i + unit * times], best[i] + cost + math.log10(times))
        date = _DATE.match(value, i)
        if date:
            best[date.end()] = min(best[date.end()], best[i] + math.log10(120 * 365))
        for j in range(i + 3, limit + 1):
            word = low[i:j]
            for form, extra in ((word, 0.0), (word.translate(_DISGUISES), 0.3)):
                if form in ranks:
                    case = 0.0 if value[i:j].islower() else 0.3
                    best[j] = min(best[j], best[i] + math.log10(ranks[form] + 1) + extra + case)
    return best[size]


def common_words(docs: DataFrame, text: str = "text", words: int = 20_000) -> dict[str, int]:
    """Guessing ranks: the first guesses, then up to ``words`` words of the corpus, most frequent first."""
    counts = materialize(word_counts(docs, text).filter(F.length("word").between(3, 24)))
    rows = sorted(frequent_words(counts, words).collect(), key=lambda r: (-r["count"], r["word"]))
    found = [bytes(r["word"]).decode("utf-8", "replace").strip(".,;:!?\"'()") for r in rows]
    ranks: dict[str, int] = {}
    for word in [*FIRST_GUESSES, *(w for w in found if w.isalpha())]:
        ranks.setdefault(word, len(ranks) + 1)
    return ranks


def secret_spans(text: str | None, ranks: dict[str, int], least: float) -> tuple[list, list, float | None]:
    """(start, kind, end) of the patterns, of all secrets, and the hardest value's cost."""
    if not text:
        return [], [], None
    low = text.lower()
    base, values = [], []
    if any(name in low for name in _NAMES):
        for m in _ASSIGN.finditer(text):
            if len(m[2]) >= 6:
                base.append((m.start(), 0, m.end()))
                values.append(m[2])
    if "AKIA" in text:
        base += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    base += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    base.sort()
    costs, spans = [guess_cost(v, ranks) for v in values], list(base)
    if any(name in low for name in _CONTEXT_NAMES):
        for m in _CONTEXT.finditer(text):
            value = m[1].rstrip(".,;:!?)]}")
            start, end = m.start(1), m.start(1) + len(value)
            if len(value) < 6 or any(s <= start and end <= e for s, _, e in base):
                continue
            cost = guess_cost(value, ranks)
            if cost >= least:
                spans.append((start, 3, end))
                costs.append(cost)
    return base, sorted(spans), max(costs, default=None)


def find_secrets(docs: DataFrame, ranks: dict[str, int], text: str = "text", keep: list[str] | None = None,
                 least: float = 8.0) -> DataFrame:
    """``docs`` with counts, a digest and a list of the secrets in each text.

    ``n_assign``, ``n_access`` and ``n_hex`` count the spans of the patterns,
    ``base_sha256`` is the SHA-256 of their list, and ``spans`` lists these and
    the passwords found by guess cost as ``kind:start:end`` in code points, by
    start. ``hardest`` is the log10 guess cost of the hardest value, null
    without one; from ``least`` on, a value in a credential context counts as
    secret, reported whole unless a pattern's span covers it; it may overlap
    spans of patterns inside it. A null or empty text has none. ``keep`` names the columns to carry
    along (default all); one named like a result column is replaced.
    """
    def listed(spans):
        return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)

    def scan(texts):
        rows = [secret_spans(t, ranks, least) for t in texts]
        return ([[sum(s[1] == k for s in base) for base, _, _ in rows] for k in range(3)]
                + [[hashlib.sha256(listed(base).encode()).hexdigest() for base, _, _ in rows],
                   [listed(spans) for _, spans, _ in rows], [hardest for _, _, hardest in rows]])

    return map_texts(docs, text, keep or docs.columns,
                     {f"n_{k}": "long" for k in KINDS[:3]}
                     | {"base_sha256": "string", "spans": "string", "hardest": "double"}, scan)
