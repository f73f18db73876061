"""The corpus jobs over a folder of tables, each returning its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsentry.llm import (decontaminate, fingerprints, language, licenses, mixing, near_copies, ngram_model, phrases,
                            quality, toxicity, warc)

#: The date that archived pages carry, as the tables have none.
ARCHIVE_DATE = "2020-01-01T00:00:00Z"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    return language.document_languages(_table(spark, folder, "documents"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    return toxicity.document_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of each document under a model of the corpus."""
    return ngram_model.document_scores(_table(spark, folder, "documents"))


def find_benchmark_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much text of benchmark items each document holds."""
    return decontaminate.overlap_digests(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to WARC archives and lists what the archives hold."""
    return warc.read_archives(warc.write_archives(_table(spark, folder, "pages"), ARCHIVE_DATE))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, distance from its language and verdict for each document."""
    return quality.quality_report(_table(spark, folder, "documents"))


def mix_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The rate of each document in a mix with equal shares of all languages."""
    return mixing.mixing_rates(_table(spark, folder, "documents"))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies.near_copy_groups(_table(spark, folder, "documents"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in each document."""
    return licenses.license_scan(_table(spark, folder, "documents"))


def group_near_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, and the group of documents with nearly equal ones."""
    return fingerprints.fingerprint_groups(_table(spark, folder, "documents"))


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, folder, "documents"))
