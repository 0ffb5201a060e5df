"""Personal data: patterns, the model's additions, masking. All data here is made up."""

from __future__ import annotations

import random
import re

from basketry.llm import pii


def _plainly(text):
    """The patterns searched one by one over the whole text."""
    spans = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = [int(d) for d in m[0] if d.isdigit()]
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        if 12 <= len(digits) <= 19 and total % 10 == 0:
            spans.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def test_patterns_match_a_plain_search():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choices("+0123456789 .-()@ax%\né", k=rng.randint(0, 50)))
        assert [tuple(s) for s in pii.pattern_spans(text)] == _plainly(text)


def test_model_adds_what_patterns_miss():
    weights = pii.train()
    text = "Call (555) 123-4567 or write to ann.lee at example dot com, order 1234 5678 9012 3456 of 2021-03-04."
    found = {text[s.start:s.end]: pii.KINDS[s.kind] for s in pii.model_spans(text, weights)}
    assert found == {"(555) 123-4567": "phone", "ann.lee at example dot com": "email"}


def test_report_and_masking(spark):
    rows = [(1, "mail a@b.co or +1 (555) 123-4567"), (2, None), (3, ""), (4, "nothing here"), (4, "nothing here"),
            (5, "x " * 50_000 + "10.0.0.1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = pii.find_personal_data(docs, keep=["doc_id"]).collect()
    first = next(r for r in found if r.doc_id == 1)
    assert (first.n_email, first.n_phone, first.spans) == (1, 1, "email:5:11,phone:15:32")
    assert len(found) == 6 and next(r for r in found if r.doc_id == 2).spans == ""
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(docs).collect()}
    assert masked[1] == "mail [EMAIL] or [PHONE]" and masked[2] is None and masked[4] == "nothing here"
    assert masked[5].endswith("x [IP]")
