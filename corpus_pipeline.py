"""Preparing the documents for training, from quality rules to packed sequences.

Each stage takes the session, the documents that the stage before kept, and the
folder with the other tables. All but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxstar.llm import near_duplicates, packing, paragraphs, quality, secrets
from fxstar.llm.bpe import vocabulary
from fxstar.llm.tables import read
from fxstar.session import work_root
from fxstar.storage import new_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, whose cutoffs come from the labels."""
    return quality.good_documents(docs, read(spark, sf_dir, "labels"))


def near_duplicate_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def seen_paragraphs(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the paragraphs that an earlier one holds."""
    return paragraphs.without_seen_paragraphs(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with credentials blanked out."""
    return secrets.redact_secrets(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in training sequences."""
    return packing.pack(docs, vocabulary())


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate join", near_duplicate_join),
    ("paragraph dedup", seen_paragraphs),
    ("secret scan", secret_scan),
    ("packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written to the shared folder and read again."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_folder(work_root(spark), name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
