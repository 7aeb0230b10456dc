"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents.  All stages but the last return
the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.llm.exact_dedup import drop_exact_duplicates
from tickflow.llm.packing import pack_documents
from tickflow.llm.quality import drop_low_quality
from tickflow.llm.secrets import drop_secret_holders
from tickflow.llm.shingle_join import drop_near_duplicates
from tickflow.params import new_work_dir
from tickflow.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_low_quality(docs, read_table(spark, folder, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of identical texts."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a secret."""
    return drop_secret_holders(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", quality),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return the packed sequences."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
