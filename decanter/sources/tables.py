"""Reading the sales tables.

Tables live as Parquet under one folder, one ``<name>.parquet`` each. Reads
are lazy and name no columns, so Catalyst prunes the columns a job does not
use and pushes its filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STAGING = "invoice_lines"
TARGET = "target_lines"
PENDING_CHANGES = "pending_changes"
LANDING_LINES = "landing_lines"
LANDING_FILES = "landing_files"
COPY_HISTORY = "copy_history"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Every row and column of table ``name`` under ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STAGING)


def target(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TARGET)


def pending_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PENDING_CHANGES)


def copy_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, COPY_HISTORY)


def landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LANDING_FILES)


def landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LANDING_LINES)
