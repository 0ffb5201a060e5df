"""Benchmark passages in documents, exact and edited."""

from __future__ import annotations

import random

from basketry.llm import decontamination


def _words(rng, count):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(count))


def test_finds_edited_passages_and_no_others(spark):
    rng = random.Random(5)
    items = [(i, _words(rng, rng.randint(20, 60))) for i in range(30)] + [(90, None), (91, "short"), (92, "")]
    rows, expected = [], {}
    for n in range(120):
        item, passage = rng.choice(items[:30])
        size = len(decontamination.normalised(passage))
        budget = size // 20
        edits = rng.choice((0, 0, budget, size // 3))
        letters = list(passage)
        places = [i for i, c in enumerate(letters) if c != " "]
        for at in sorted(rng.sample(places, edits), reverse=True):
            letters[at:at + 1] = rng.choice(("#x", "", "zz"))
        rows.append((n, f"{_words(rng, 9)} {''.join(letters).upper()}\n{_words(rng, 30)}"))
        if edits == 0:
            expected[n] = item
    rows += [(200, None), (201, ""), (202, _words(rng, 20_000))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: r.item_id for r in found if r.edits == 0} == expected
    texts = dict(rows)
    for r in found:
        assert len(decontamination.normalised(dict(items)[r.item_id])) >= 20 * r.edits
        assert texts[r.doc_id][r.start:r.end].strip() == texts[r.doc_id][r.start:r.end]
    clean = decontamination.drop_contaminated(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id for r in clean.collect()} == set(texts) - {r.doc_id for r in found}


def test_every_allowed_edit_is_found(spark):
    rng = random.Random(6)
    item = _words(rng, 50)
    rows = []
    for n in range(60):
        letters = list(item)
        for at in rng.sample([i for i, c in enumerate(letters) if c != " "], len(decontamination.normalised(item)) // 20):
            letters[at] = "z"
        rows.append((n, _words(rng, 5) + " " + "".join(letters)))
    found = decontamination.find_passages(spark.createDataFrame(rows, "doc_id long, text string"),
                                          spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert found.count() == 60


def test_no_items_find_nothing(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_passages(docs, none).count() == 0
    assert decontamination.drop_contaminated(docs, none).count() == 1


def test_no_match_runs_from_one_text_into_the_next(spark):
    item = "which of these seven rivers flows north through a desert before it meets the sea"
    rows = [(1, "some words before " + item[:40]), (2, item[41:] + " and some after"), (3, item[:40]), (4, item[40:]),
            (5, "x " + item + " y"), (6, item.replace("rivers", "river")), (7, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = decontamination.find_passages(docs, items).collect()
    assert {r.doc_id: r.edits for r in found} == {5: 0, 6: 1, 7: 0}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()} == {1, 2, 3, 4}
