"""The corpus pipeline end to end on a few documents. Personal data here is made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline

SYLLABLES = {"en": ["the", "ing", "ou", "sh"], "fr": ["eau", "ré", "qu", "les"]}


def _words(rng, lang, count):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count))


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(9)
    item = _words(rng, "en", 40)
    rows = [(i, f"{_words(rng, lang, 80)} call +1 (555) 123-4567", lang, f"s{i % 3}") for i, lang in
            enumerate(rng.choices(("en", "fr"), k=120))]
    rows += [(200, rows[0][1] + " again", "en", "s0"), (201, f"{_words(rng, 'en', 30)} {item}", "en", "s1"), (202, "123 456", "en", "s1")]
    spark.createDataFrame([(r[0], r[1], r[2], r[3], len(r[1])) for r in rows],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    every = {r[0] for r in rows}
    assert kept == [every - {202}, every - {202, 200}, every - {202, 200, 201}, every - {202, 200, 201}]
    assert all("[PHONE]" in r.text and r.n_chars == len(r.text) for r in docs.collect())
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert 20 < mixed.count() < 100


def test_one_row_of_each_document_stays(spark, tmp_path):
    rng = random.Random(10)
    texts = [_words(rng, "en", 60) for _ in range(6)]
    rows = [(1, texts[0], "a"), (2, texts[1], "a"), (2, texts[1], "a"), (3, texts[2], "a"), (3, texts[2], "b"),
            (4, texts[0], "a"), (5, texts[3], "a"), (5, texts[4], "a"), (None, texts[5], "a"), (None, texts[5], "a"),
            (None, texts[0] + " again", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 1, 2, 3, 5]
    assert [r.text for r in kept if r.doc_id is None] == [texts[5]]


def test_labels_are_mended_and_never_needed(spark, tmp_path):
    rng = random.Random(11)
    true = {i: rng.choice(("en", "fr")) for i in range(400)}
    wrong = set(range(0, 400, 40))
    rows = [(i, _words(rng, lang, 80), ("fr" if lang == "en" else "en") if i in wrong else lang) for i, lang in true.items()]
    rows += [(500, _words(rng, "en", 80), "rare"), (501, _words(rng, "fr", 80), None), (502, "12 34", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang for r in corpus_pipeline.identify_language(spark, docs, str(tmp_path)).collect()}
    assert found.pop(500) == "rare" and found.pop(501) == "fr"
    assert found.keys() == true.keys()
    assert all(found[i] == true[i] for i in true if i not in wrong)
    assert sum(found[i] == true[i] for i in wrong) >= 5
    bare = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify_language(spark, bare, str(tmp_path)).collect()
    assert {r.doc_id for r in kept} == {r[0] for r in rows} - {502} and not any(r.lang for r in kept)
