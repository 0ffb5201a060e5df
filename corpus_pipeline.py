"""The corpus pipeline: from raw documents to a training mixture.

Five stages, each a function of (spark, documents, folder of tables) that
returns what it keeps. Every stage's result is saved before the next one
starts, so a stage that is interrupted begins again from saved documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from basketry.functions.lineage import materialize
from basketry.llm import decontamination, language_id, mixing, ngram_join, pii
from basketry.llm.text import read_table


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a letter in their text, labelled with their language where it can be told.

    A missing label is predicted. A label gives way to a prediction that is as
    certain as right ones usually are, if the model tells both languages well on
    held-out rows. Without any label to learn from, all labels stay missing.
    """
    lettered = F.col("text").rlike(r"\p{L}")
    if docs.filter(F.col("lang").isNotNull() & lettered).isEmpty():
        return docs.filter(lettered)
    known = language_id.predict_held_out(docs.drop("lang_pred", "score")).filter(
        F.col("lang_pred") != language_id.UNDETERMINED)
    usual = language_id.usual_scores(known)
    least = F.lit(None).cast("double")
    for name, score in usual.items():
        least = F.when(F.col("lang_pred") == name, F.lit(score)).otherwise(least)
    wrong = F.col("lang").isin(list(usual)) & (F.col("lang") != F.col("lang_pred")) & (F.col("score") >= least)
    return known.withColumn("lang", F.when(wrong, F.col("lang_pred")).otherwise(
        F.coalesce("lang", "lang_pred"))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates.

    Documents are near duplicates when they share 80 % of their runs of five words.
    Of rows with the same id one stays; where they differ, that with the smallest
    hash. A row without an id is compared like any other, under a key made from
    its text that comes after usual ids.
    """
    made = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    version = F.xxhash64(*[name for name, kind in docs.dtypes if "map<" not in kind and kind != "variant"])
    keyed = docs.withColumn("__key", F.coalesce(F.col("doc_id").cast("long"), made))
    several = materialize(keyed.groupBy("__key").agg(F.min(version).alias("__first"), F.max(version).alias("last"))
                          .filter("__first < last").drop("last"))
    keyed = keyed.join(several, "__key", "left").filter(F.col("__first").isNull() | (version == F.col("__first")))
    groups = ngram_join.similar_documents(keyed, key="__key", width=5, percent=80)
    first = groups.filter("__key = component_id").select("__key")
    return keyed.join(first, "__key", "left_semi").dropDuplicates(["__key"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return pii.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents drawn for the training mixture, with topic, tokens and probability."""
    return mixing.mix_documents(docs)


STAGES = [
    ("language identification", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mixture made from the documents table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
