"""Cleaning a corpus for language-model training, from raw documents to packed sequences.

Each stage takes the documents that the stage before kept, with all their
columns, and returns those it keeps in turn; the last returns the packed
pieces. Between stages the documents are written as Parquet and read again, so
a stage can be repeated after a failure without repeating those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from decanter.llm import queries
from decanter.session import new_run_dir
from decanter.sources.tables import read_table

STAGES = [
    ("quality_rules", queries.keep_good_quality),
    ("exact_dedup", queries.keep_one_of_equal_texts),
    ("near_dedup", queries.keep_one_of_similar_texts),
    ("repeated_passages", queries.drop_repeated_passages),
    ("packing", queries.pack_for_training),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the packed pieces."""
    folder = new_run_dir(spark, "corpus")
    documents = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, documents, tables_dir).write.parquet(f"{folder}/{name}")
        documents = spark.read.parquet(f"{folder}/{name}")
    return documents
