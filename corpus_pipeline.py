"""Corpus preparation from raw documents to packed training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridewatch.llm import queries
from ridewatch.session import scratch_path

STAGES = [
    ("drop toxic documents", queries.drop_toxic),
    ("keep one of similar documents", queries.drop_similar),
    ("drop benchmark leaks", queries.drop_leaks),
    ("mask personal data", queries.mask_personal),
    ("pack sequences", queries.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each reads what the one before has written."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "stage")
        stage(spark, documents, sf_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
