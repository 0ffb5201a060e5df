"""Personal data in texts: plain patterns, widened by a semi-Markov model.

Patterns find the well-formed e-mail addresses, IP addresses, card and phone
numbers. A semi-Markov conditional random field then reads the words around
every digit and at-sign: it scores whole candidate spans (number of digits,
separators, checksum, the word before), and dynamic programming over spans of
bounded length picks boundaries and kinds together. It adds what the patterns
miss, such as phone numbers without a country code or addresses written with
"at" and "dot".
"""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketry.llm.text import map_texts

KINDS = ("email", "ip", "card", "phone")
#: Longest span, in tokens, that the model considers.
MAX_TOKENS = 16

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_AROUND_AT = re.compile(r"[A-Za-z0-9._%+@-]*@[A-Za-z0-9._%+@-]*")
_NUMERIC = re.compile(r"[0-9+][ ().0-9+-]+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|[^\w\s]|_")
_TRIGGER = re.compile(r"[0-9@]")
_SPELLED_OUT = re.compile(r"\bdot\b", re.IGNORECASE)


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def luhn(digits: str) -> bool:
    """Whether a number passes the check-digit test of payment cards."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(re.findall("[0-9]", text))


def pattern_spans(text: str) -> list[Span]:
    """The well-formed entities of a text, leftmost and non-overlapping per kind."""
    spans = []
    if "@" in text:
        for run in _AROUND_AT.finditer(text):
            spans += [Span(m.start(), 0, m.end()) for m in _EMAIL.finditer(text, run.start(), run.end())]
    for run in _NUMERIC.finditer(text):
        low, high = run.span()
        if high - low < 7:
            continue
        for m in _IP.finditer(text, low, high):
            if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
                spans.append(Span(m.start(), 1, m.end()))
        for m in _CARD.finditer(text, low, high):
            digits = _digits(m[0])
            if 12 <= len(digits) <= 19 and luhn(digits):
                spans.append(Span(m.start(), 2, m.end()))
        for m in _PHONE.finditer(text, low, high):
            if 9 <= len(_digits(m[0])) <= 15:
                spans.append(Span(m.start(), 3, m.end()))
    return sorted(spans)


FEATURES = (
    "bias", "long", "at sign", "at word", "dot word", "other letters", "plus", "3 dots of 4 bytes", "checksum", "checksum fails",
    "0-6 digits", "7-8 digits", "9-11 digits", "12-15 digits", "16 digits", "17+ digits", "dashes", "blanks",
    "brackets", "odd signs", "after phone word", "after card word", "after address word", "after mail word",
    "cuts a number or word", "bad edge", "open bracket", "groups of 3-4", "blank before at")
_CUES = (
    {"phone", "tel", "telephone", "call", "mobile", "fax", "cell", "telefon", "teléfono", "téléphone"},
    {"card", "visa", "mastercard", "amex", "credit", "debit", "karte", "tarjeta", "carte"},
    {"ip", "address", "host", "server"},
    {"email", "mail", "contact", "write", "e"})


def _features(text: str, tokens: list[re.Match], i: int, j: int) -> list[int]:
    """Indices of the features that hold for the span of tokens i to j - 1."""
    start, end = tokens[i].start(), tokens[j - 1].end()
    span, words = text[start:end], [t[0].lower() for t in tokens[i:j]]
    numbers = [w for w in words if w.isdigit()]
    count = sum(map(len, numbers))
    letters = [w for w in words if w[0].isalpha()]
    before = [t[0].lower() for t in tokens[max(0, i - 3):i]]
    held = [
        True, j - i > 9, "@" in span, "at" in words[1:-1], "dot" in words[1:-1],
        bool(letters) and "@" not in span and not ("at" in words and "dot" in words), span[0] == "+",
        len(numbers) == 4 == len(words) - 3 and words[1::2] == ["."] * 3 and all(int(n) < 256 for n in numbers),
        12 <= count <= 19 and luhn("".join(numbers)), 12 <= count <= 19 and not luhn("".join(numbers)),
        count < 7, 7 <= count < 9, 9 <= count < 12, 12 <= count < 16, count == 16, count > 16,
        "-" in span, " " in span, "(" in span, any(c in span for c in ",;:/$%€=*#\n"),
        *(bool(cue.intersection(before)) for cue in _CUES),
        (i > 0 and tokens[i - 1].end() == start and text[start - 1] not in "(:=,;\"'<[")
        or (j < len(tokens) and tokens[j].start() == end and text[end] not in ").,:;!?\"'>]"),
        not (words[0][0].isalnum() or words[0] in "+(") or not words[-1][0].isalnum(),
        span.count("(") != span.count(")"),
        len(numbers) > 1 and all(3 <= len(n) <= 4 for n in numbers[-2:]),
        "at" in words and " " in text[start:tokens[i + words.index("at")].start()].strip()]
    return [k for k, holds in enumerate(held) if holds]


def _made_up_sentences(count: int, seed: int) -> list[tuple[str, list[Span]]]:
    """Labelled training sentences. All names and numbers in them are invented."""
    rng = random.Random(seed)

    def number(n):
        return "".join(rng.choice("0123456789") for _ in range(n))

    def word():
        return "".join(rng.choice(("ka", "lo", "mi", "ter", "an", "es", "du", "ri")) for _ in range(rng.randint(1, 3)))

    def card():
        digits = rng.choice("45") + number(14)
        digits += next(d for d in "0123456789" if luhn(digits + d))
        return rng.choice(("", " ", "-")).join(digits[i:i + 4] for i in range(0, 16, 4))

    def phone():
        a, b, c = number(3), number(3), number(4)
        return rng.choice((f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a} {b} {c}", f"+{number(1)} ({a}) {b}-{c}",
                           f"+{number(2)} {a} {b}{c}", f"{a}.{b}.{c}"))

    def email():
        host = f"{word()}{number(rng.randint(0, 1))}"
        return rng.choice((f"{word()}.{word()}@{host}.com", f"{word()}{number(2)}@{host}.org",
                           f"{word()} at {host} dot com", f"{word()}@{host}.co.uk"))

    def nothing():
        return rng.choice((number(rng.randint(2, 6)), f"{number(1)}.{number(2)}", f"20{number(2)}-{number(2)}-{number(2)}",
                           f"{number(2)}:{number(2)}", f"20{number(2)}-{number(2)}-{number(2)} {number(2)}:{number(2)}", f"{number(3)},{number(3)}", number(rng.randint(8, 20)), number(16),
                           f"{number(1)}.{number(1)}.{number(1)}", f"{number(2)} at {number(2)}",
                           f"{number(4)} {number(4)} {number(4)}", f"{number(3)}.{number(3)}.{number(3)}.999"))

    makers = (email, lambda: ".".join(str(rng.randrange(256)) for _ in range(4)), card, phone)
    out = []
    for n in range(count):
        text, spans = " ".join(word() for _ in range(rng.randint(0, 3))), []
        for kind in rng.choices(range(5), (2, 1, 2, 4, 6), k=rng.randint(1, 2)):
            cue = rng.choice(sorted((_CUES[3], _CUES[2], _CUES[1], _CUES[0])[kind])) if kind < 4 and rng.random() < 0.5 else rng.choice((word(), "at"))
            text += f" {cue}{rng.choice((' ', ': '))}"
            made = makers[kind]() if kind < 4 else nothing()
            if kind < 4:
                spans.append(Span(len(text), kind, len(text) + len(made)))
            text += made + rng.choice(("", "", ".", ",")) + f" {word()}"
        out.append((text, spans))
    return out


@lru_cache(maxsize=4)
def train(sentences: int = 300, rounds: int = 150, seed: int = 5) -> np.ndarray:
    """Feature weights per kind, by maximum likelihood over labelled sentences.

    The sentences are generated from ``seed``, so every run learns the same
    model. The gradient is exact: forward and backward sums over all
    segmentations of all sentences at once.
    """
    data = _made_up_sentences(sentences, seed)
    tokens = [list(_TOKEN.finditer(text)) for text, _ in data]
    longest = max(map(len, tokens))
    held = np.zeros((longest, MAX_TOKENS, len(data), len(FEATURES)), np.float32)
    exists = np.zeros((longest, MAX_TOKENS, len(data)), bool)
    gold = np.zeros((len(FEATURES), len(KINDS)))
    for s, (text, spans) in enumerate(data):
        wanted = {(a, b): kind for a, kind, b in spans}
        for i in range(len(tokens[s])):
            for j in range(i + 1, min(len(tokens[s]), i + MAX_TOKENS) + 1):
                on = _features(text, tokens[s], i, j)
                held[i, j - i - 1, s, on] = 1
                exists[i, j - i - 1, s] = True
                kind = wanted.get((tokens[s][i].start(), tokens[s][j - 1].end()))
                if kind is not None:
                    gold[on, kind] += 1
    last = np.array([len(t) for t in tokens])
    weights, speed = np.zeros_like(gold), np.full_like(gold, 1e-6)
    for _ in range(rounds):
        scores = np.where(exists[..., None], held @ weights, -np.inf)
        spans = np.logaddexp.reduce(scores, axis=3)
        forward = np.full((longest + 1, len(data)), -np.inf)
        forward[0] = 0
        for j in range(1, longest + 1):
            ways = [forward[j - 1]] + [forward[j - n - 1] + spans[j - n - 1, n] for n in range(min(j, MAX_TOKENS))]
            forward[j] = np.logaddexp.reduce(ways)
        backward = np.full((longest + 1, len(data)), -np.inf)
        backward[last, np.arange(len(data))] = 0
        for i in range(longest - 1, -1, -1):
            ways = [backward[i + 1]] + [backward[i + n + 1] + spans[i, n] for n in range(min(longest - i, MAX_TOKENS))]
            backward[i] = np.maximum(backward[i], np.logaddexp.reduce(ways))
        total = forward[last, np.arange(len(data))]
        expected = np.zeros_like(gold)
        for i in range(longest):
            for n in range(min(longest - i, MAX_TOKENS)):
                chance = np.exp(scores[i, n] + (forward[i] + backward[i + n + 1] - total)[:, None])
                expected += held[i, n].T @ np.nan_to_num(chance)
        slope = gold - expected - 0.05 * weights
        speed += slope ** 2
        weights += slope * 0.7 / np.sqrt(speed)
    return weights


def model_spans(text: str, weights: np.ndarray) -> list[Span]:
    """The most likely spans of a text under the model.

    Every kind holds a digit, an at-sign or the word "dot", so only the words
    near these are read.
    """
    zones: list[list[int]] = []
    marks = list(_TRIGGER.finditer(text))
    if "dot" in text.lower():
        marks = sorted([*marks, *_SPELLED_OUT.finditer(text)], key=re.Match.start)
    for m in marks:
        low, high = m.start() - 40, m.end() + 40
        if zones and low <= zones[-1][1]:
            zones[-1][1] = high
        else:
            zones.append([low, high])
    found = []
    for low, high in zones:
        low, high = max(0, low), min(len(text), high)
        while 0 < low and text[low - 1].isalnum():
            low -= 1
        while high < len(text) and text[high].isalnum():
            high += 1
        found += _decode(text, list(_TOKEN.finditer(text, low, high)), weights)
    return found


def _decode(text: str, tokens: list[re.Match], weights: np.ndarray) -> list[Span]:
    likely = [t[0].isdigit() or t[0] == "@" or t[0].lower() == "dot" for t in tokens]
    best = [0.0] + [-np.inf] * len(tokens)
    back: list[tuple[int, int]] = [(0, -1)] * (len(tokens) + 1)
    for i in range(len(tokens)):
        if best[i] >= best[i + 1]:
            best[i + 1], back[i + 1] = best[i], (i, -1)
        evidence = False
        for j in range(i + 1, min(len(tokens), i + MAX_TOKENS) + 1):
            evidence = evidence or likely[j - 1]
            if not evidence or not tokens[j - 1][0].isalnum():
                continue
            scores = weights[_features(text, tokens, i, j)].sum(0)
            kind = int(scores.argmax())
            if best[i] + scores[kind] > best[j]:
                best[j], back[j] = best[i] + scores[kind], (i, kind)
    spans, j = [], len(tokens)
    while j:
        i, kind = back[j]
        if kind >= 0:
            spans.append(Span(tokens[i].start(), kind, tokens[j - 1].end()))
        j = i
    return spans[::-1]


def personal_spans(text: str | None, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """Spans of the patterns, and these with the model's spans that overlap none."""
    if not text:
        return [], []
    base = pattern_spans(text)
    spans, at = list(base), 0
    for span in model_spans(text, weights):
        while at < len(base) and base[at].end <= span.start and at + 1 < len(base):
            at += 1
        if not any(b.start < span.end and span.start < b.end for b in base[max(0, at - 3):at + 8]):
            spans.append(span)
    return base, sorted(spans)


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with counts, a digest and a list of the personal data in each text.

    ``n_email`` to ``n_phone`` count the spans of the patterns,
    ``base_sha256`` is the SHA-256 of their list, and ``spans`` lists these and
    the model's additions as ``kind:start:end`` in code points, by start. A null
    or empty text has none. ``keep`` names the columns to carry along (default
    all); one named like a result column is replaced.
    """
    weights = train()

    def scan(texts):
        rows = [personal_spans(t, weights) for t in texts]
        return ([[sum(s.kind == k for s in base) for base, _ in rows] for k in range(len(KINDS))]
                + [[hashlib.sha256(listed(base).encode()).hexdigest() for base, _ in rows],
                   [listed(spans) for _, spans in rows]])

    return map_texts(docs, text, keep or docs.columns,
                     {f"n_{k}": "long" for k in KINDS} | {"base_sha256": "string", "spans": "string"}, scan)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind
    in brackets, such as ``[EMAIL]``; overlapping spans become one."""
    weights, column = train(), docs.columns.index(text)

    def masked(value):
        spans = personal_spans(value, weights)[1]
        if not spans:
            return value
        out, at = [], 0
        for start, kind, end in spans:
            if start >= at:
                out += [value[at:start], f"[{KINDS[kind].upper()}]"]
            at = max(at, end)
        return "".join(out) + value[at:]

    def run(batches):
        for batch in batches:
            texts = pa.array([masked(t) for t in batch.column(column).to_pylist()], batch.schema.field(column).type)
            yield batch.set_column(column, batch.schema.field(column), texts)

    return docs.mapInArrow(run, docs.schema)
