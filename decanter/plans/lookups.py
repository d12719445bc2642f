"""Row-level reads: scans, projections and exact lookups.

These jobs never shuffle. Their filters are equality or range predicates on
plain columns, so Parquet receives them as pushed filters and skips row
groups whose statistics rule them out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.operators import analytics as A
from decanter.plans.summaries import REPORT_YEAR
from decanter.schemas import KEY
from decanter.session import ensure_utc
from decanter.sources import tables

# Output name to staging column, in report order.
REPORT_COLUMNS = {
    "invoice": KEY,
    "sale_date": "date",
    "store_name": "store_name",
    "dollars": "sale_dollars",
    "bottles": "bottles_sold",
}


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row and column of the target table."""
    ensure_utc(spark)
    return tables.target(spark, tables_dir)


TABLE_SCAN_SQL = "SELECT * FROM target_lines"


def year_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, date and calendar year of every staging line."""
    ensure_utc(spark)
    return A.year_column(tables.staging(spark, tables_dir))


YEAR_OF_SQL = "SELECT invoice_and_item_number, date, CAST(year(date) AS INTEGER) AS yearly FROM invoice_lines"


def filter_year(spark: SparkSession, tables_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Staging lines of one calendar year."""
    ensure_utc(spark)
    return A.filter_year(tables.staging(spark, tables_dir), year)


FILTER_YEAR_SQL = f"""
SELECT * FROM invoice_lines WHERE date >= DATE '{REPORT_YEAR}-01-01' AND date < DATE '{REPORT_YEAR + 1}-01-01'
"""


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging lines with report column names and order."""
    ensure_utc(spark)
    return A.project_columns(tables.staging(spark, tables_dir), REPORT_COLUMNS)


PROJECT_COLUMNS_SQL = """
SELECT invoice_and_item_number AS invoice, date AS sale_date, store_name, sale_dollars AS dollars,
       bottles_sold AS bottles
FROM invoice_lines
"""


def busiest_store_name(staging) -> str | None:
    """The store name with the most staging lines; ties go to the smallest name."""
    row = (
        staging.filter(F.col("store_name").isNotNull())
        .groupBy("store_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("store_name"))
        .first()
    )
    return row["store_name"] if row else None


BUSIEST_STORE_SQL = """(SELECT store_name FROM invoice_lines WHERE store_name IS NOT NULL
    GROUP BY store_name ORDER BY count(*) DESC, store_name LIMIT 1)"""


def store_sales_lookup(spark: SparkSession, tables_dir: str, store_name: str | None = None) -> DataFrame:
    """Sale lines of one store by exact name; the busiest store when none is named."""
    ensure_utc(spark)
    staging = tables.staging(spark, tables_dir)
    name = store_name if store_name is not None else busiest_store_name(staging)
    return A.store_sales_lookup(staging, name)


STORE_SALES_LOOKUP_SQL = f"""
SELECT store_name, sale_dollars, date, bottles_sold FROM invoice_lines
WHERE store_name = {BUSIEST_STORE_SQL}
"""


def first_target_key(target) -> str | None:
    """The smallest non-null invoice key of the target."""
    return target.agg(F.min(KEY).alias("k")).first()["k"]


FIRST_TARGET_KEY_SQL = "(SELECT min(invoice_and_item_number) FROM target_lines)"


def invoice_lookup(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Every target row of one key; the smallest key when none is given."""
    ensure_utc(spark)
    target = tables.target(spark, tables_dir)
    k = key if key is not None else first_target_key(target)
    return A.invoice_lookup(target, k)


INVOICE_LOOKUP_SQL = f"SELECT * FROM target_lines WHERE invoice_and_item_number = {FIRST_TARGET_KEY_SQL}"
