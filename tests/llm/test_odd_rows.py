"""Every operator on empty tables and on columns that clash with its own names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from basketry.llm import (
    chunk_dedup, decontamination, hmm, language_id, licenses, mixing, ngram_join, pii, secret_scan)

ITEMS = [(1, "one benchmark question that is long enough to be found again in some text")]


def _items(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


OPERATORS = {
    "licences": lambda s, d: licenses.recognise_licenses(d),
    "personal data": lambda s, d: pii.find_personal_data(d),
    "masking": lambda s, d: pii.mask_personal_data(d),
    "passages": lambda s, d: decontamination.find_passages(d, _items(s)),
    "clean documents": lambda s, d: decontamination.drop_contaminated(d, _items(s)),
    "repeats": lambda s, d: chunk_dedup.repeated_passages(d),
    "mixture": lambda s, d: mixing.mix_documents(d),
    "secrets": lambda s, d: secret_scan.find_secrets(d, secret_scan.common_words(d)),
    "language model": lambda s, d: hmm.score_texts(d.withColumn("training", F.lit(True)), "training", d.columns),
    "languages": lambda s, d: language_id.predict(language_id.fit(d), d),
    "near duplicates": lambda s, d: ngram_join.similar_documents(d),
}
CLASHES = ("score", "spans", "n_tokens", "topic", "doc", "n", "component", "digest", "row", "a", "start", "lang_pred",
           "item_id", "weight", "probability", "licenses", "value", "number")


def _documents(spark, count):
    rows = [(i % 40 if i % 9 else None, None if i % 7 == 0 else f"words of text {i % 5} " * (i % 13), None if i % 4 else "en",
             None if i % 5 == 0 else "src") for i in range(count)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return docs.select("*", F.length("text").cast("long").alias("n_chars"), *[F.lit("clash").alias(c) for c in CLASHES])


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_clashing_columns(spark, name):
    assert OPERATORS[name](spark, _documents(spark, 0)).collect() == []
    result = OPERATORS[name](spark, _documents(spark, 80))
    assert len(set(result.columns)) == len(result.columns)
    result.collect()


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_pipeline_stages(spark, tmp_path, stage):
    _items(spark).write.parquet(f"{tmp_path}/benchmark.parquet")
    apply = dict(corpus_pipeline.STAGES)[stage]
    for count in (0, 80):
        docs = _documents(spark, count)
        result = apply(spark, docs, str(tmp_path))
        if stage != corpus_pipeline.STAGES[-1][0]:
            assert result.columns == docs.columns
        assert result.count() <= count
