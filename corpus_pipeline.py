"""From raw documents to a training mix, in five stages.

Each stage takes (spark, documents, folder of tables) and returns the documents
it keeps.  ``run`` writes each stage's result and reads it again, so a failure
costs one stage and the next one plans over a plain table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsentry.llm.decontaminate import drop_contaminated
from cardsentry.llm.language import keep_identified
from cardsentry.llm.mixing import mix
from cardsentry.llm.near_copies import keep_one_of_each
from cardsentry.llm.quality import keep_good
from cardsentry.llm.shared import store


def language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents in none of the learned languages."""
    return keep_identified(docs)


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that fail a quality rule."""
    return keep_good(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents with too much benchmark text and cuts it out of the others."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draws documents so that all languages have equal shares of tokens."""
    return mix(docs)


STAGES = [
    ("language", language),
    ("quality", quality),
    ("near_copies", near_copies),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), f"corpus-{name}")
    return docs
