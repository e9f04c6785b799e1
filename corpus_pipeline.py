"""The corpus pipeline: from raw documents to token ids.

``STAGES`` names each stage and its function of ``(spark, docs, tables_dir)``.
``run`` applies them in order; every stage's result is written to the shared
scratch folder, and the next one starts from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milepost.llm import encoding, mixing, quality, similarity, suffixes
from milepost.session import saved
from milepost.tables import load


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return similarity.one_of_each(docs)


def repeated_substrings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove long strings that stand in several places."""
    return suffixes.strip_repeats(docs)


def source_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights."""
    return mixing.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts, and decode them again."""
    return encoding.encode_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("repeated substrings", repeated_substrings),
    ("source weights", source_weights),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of the documents that the stages keep."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
