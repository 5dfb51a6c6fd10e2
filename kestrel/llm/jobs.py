"""Runnable corpus jobs taking ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import (class_model, collocations, contamination, packing, pages, passages, personal_data, quality,
                         repetition, resampling, secrets, similarity, substrings)
from kestrel.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """Path of a public vocabulary file in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents packed into sequences of at most 2048 tokens,
    with the CRC-32 of each piece's ids in their place."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    pieces = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "context_size", "step_group")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least 0.85 over
    their distinct four-word shingles."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return similarity.similar_documents(docs, words=4, percent=85)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules per document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang", "source"])
    return quality.judge(docs, carry=["doc_id"]).select(
        F.col("row.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return contamination.find_items(docs, read_table(spark, data_dir, "benchmark", ["item_id", "text"]))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data found in each document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"]).withColumn("text", F.coalesce("text", F.lit("")))
    found = personal_data.find_personal_data(docs)
    counts = [personal_data.count_kind(F.col("fixed"), k).alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select(F.col("row.doc_id").alias("doc_id"), *counts,
                        F.sha2(personal_data.span_list(F.col("fixed")), 256).alias("base_sha256"),
                        personal_data.span_list(F.col("spans")).alias("spans"))


def remove_repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from each document because they occur earlier, and a digest
    of those left."""
    return substrings.remove_repeated(read_table(spark, data_dir, "documents", ["doc_id", "text"])).drop("kept")


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a class-based model that learns from six in seven."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return class_model.score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, with its length."""
    found = pages.page_texts(read_table(spark, data_dir, "pages", ["page_id", "url", "html"]))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words and more that documents share with earlier ones."""
    return passages.shared_passages(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents sampled by their likeness to those labelled good and not toxic,
    as large a share as is so labelled."""
    labels = read_table(spark, data_dir, "labels", ["doc_id", "quality", "toxic"])
    good = labels.filter("quality = 1 and toxic = 0")
    share = good.count() / max(1, labels.count())
    return resampling.resample(read_table(spark, data_dir, "documents", ["doc_id", "text"]), good, share)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations.collocations(read_table(spark, data_dir, "documents", ["lang", "text"]))


def repetition_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of its periodic runs, the greatest one, and digests of
    all runs and of the text without repeats."""
    found = repetition.periodic_runs(docs)
    greatest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("run", greatest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "run.start", (-F.col("run.less")).alias("length"), "run.period",
        F.expr("-1000 * run.less div run.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the secrets found in each document."""
    found = secrets.scan_secrets(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    counts = [personal_data.count_kind(F.col("plain"), k).alias(f"n_{k}") for k in secrets.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.span_list(F.col("plain")), 256).alias("base_sha256"),
                        personal_data.span_list(F.col("spans")).alias("spans"))
