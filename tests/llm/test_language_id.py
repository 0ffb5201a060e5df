"""Language identification on made-up languages."""

from __future__ import annotations

import random

from basketry.llm import language_id

SYLLABLES = {"aa": ["ka", "ro", "mi", "tu"], "bb": ["shen", "wel", "ght", "ou"], "cc": ["ção", "eir", "lha", "nhe"]}


def _texts(count, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        lang = rng.choice(sorted(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(3, 60))]
        rows.append((i + seed * 10_000, " ".join(words), lang))
    return rows


def test_held_out_texts_get_their_language(spark):
    columns = "doc_id long, text string, lang string"
    model = language_id.fit(spark.createDataFrame(_texts(300, 1), columns), max_rows=90, max_landmarks=30)
    assert model.labels == ["aa", "bb", "cc"]
    rows = language_id.predict(model, spark.createDataFrame(_texts(200, 2), columns)).collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 198
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_are_undetermined(spark):
    model = language_id.fit(spark.createDataFrame(_texts(60, 3), "doc_id long, text string, lang string"))
    odd = [(1, None), (2, ""), (3, "12 345 !?"), (4, "ka " * 100_000), (None, "kakaro mitu")]
    rows = {r.doc_id: r for r in language_id.predict(model, spark.createDataFrame(odd, "doc_id long, text string")).collect()}
    assert [rows[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3
    assert rows[4].lang_pred == "aa" and rows[None].lang_pred == "aa"


def test_no_labelled_rows_know_no_language(spark):
    model = language_id.fit(spark.createDataFrame([(1, "ka", None)], "doc_id long, text string, lang string"))
    rows = language_id.predict(model, spark.createDataFrame([(1, "karo")], "doc_id long, text string")).collect()
    assert [r.lang_pred for r in rows] == ["und"]


def test_fractions_and_powers_are_no_letters():
    assert not any(map(language_id.has_letter, ("½ ²", "③ 12", "_-", "")))
    assert all(map(language_id.has_letter, ("ª", "1é", "語")))
