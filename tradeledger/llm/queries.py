"""The corpus jobs over a folder of tables: functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeledger.llm import (decontamination, fingerprints, language, line_dedup, mixing, personal_data,
                             quality, quality_rules, secret_scan, shingle_join)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, a digest and all spans."""
    return personal_data.personal_data_report(_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with alike shingle sets."""
    return shingle_join.alike_documents(_table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    return decontamination.contamination_report(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts, a digest and all spans."""
    return secret_scan.secrets_report(_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of the sources takes of each document."""
    return mixing.mixture_report(_table(spark, folder, "documents"))


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how near they are."""
    return fingerprints.edit_report(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score and decision for every document."""
    return quality.quality_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every document that repeat another, exactly or nearly."""
    return line_dedup.repeats_report(_table(spark, folder, "documents"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The likeliest language of every document."""
    return language.language_report(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, fixed limits and a classifier's verdict for every document."""
    return quality_rules.rules_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
