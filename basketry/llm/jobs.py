"""Ready-made corpus jobs over a folder of tables, one function each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from basketry.llm import (
    chunk_dedup, decontamination, filter_audit, hamming_search, hmm, language_id, licenses, mixing, ngram_join, pii, repeat_removal,
    secret_scan)
from basketry.llm.text import in_fold, read_table


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", in_fold("doc_id", 4, 2))
    model = language_id.fit(docs.filter("not held_out"))
    return language_id.predict(model, docs, keep=["doc_id", "held_out"])


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near-identical documents it belongs to."""
    return ngram_join.similar_documents(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document contains, exactly or with few edits."""
    return decontamination.find_passages(read_table(spark, folder, "documents"),
                                         read_table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers."""
    return pii.find_personal_data(read_table(spark, folder, "documents"), keep=["doc_id"])


def balanced_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents drawn for a training mixture with flattened source, language and topic shares."""
    return mixing.mix_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that a document shares with an earlier one."""
    return chunk_dedup.repeated_passages(read_table(spark, folder, "documents"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states, with the sentences that show them."""
    return licenses.recognise_licenses(read_table(spark, folder, "documents")).select(
        "doc_id", "sentence_ids", "licenses", "unmatched")


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens."""
    docs = read_table(spark, folder, "documents")
    return secret_scan.find_secrets(docs, secret_scan.common_words(docs), keep=["doc_id"])


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable a language model, learned from six sevenths of the documents, finds each one."""
    held_out = in_fold("doc_id", 7, 2)
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out).withColumn("training", ~held_out)
    return hmm.score_texts(docs, "training", ["doc_id", "held_out"])


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings nearest to every twentieth one, by their sign bits."""
    codes = hamming_search.sign_codes(read_table(spark, folder, "embeddings"))
    return hamming_search.nearest_codes(codes, codes.filter(F.col("id") % 20 == 0))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each language's documents, in every order of the filters."""
    failed = filter_audit.failed_filters(read_table(spark, folder, "documents"))
    return filter_audit.removals_by_order(filter_audit.mask_counts(failed, read_table(spark, folder, "labels")))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes and digest of every document's text less all strings of 200 bytes that occur elsewhere."""
    return repeat_removal.cut_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
