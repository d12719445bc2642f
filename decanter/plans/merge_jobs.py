"""Merge, change and load-report jobs over the tables folder.

Staging (``invoice_lines``) is the merge source and ``target_lines`` the
target. Clock-dependent jobs take ``as_of``; by default they use the end of
the data's load period, so reruns agree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.operators import changes as C
from decanter.operators import merge as M
from decanter.operators import reports as R
from decanter.functions.columns import add_days, current_time, format_load_time
from decanter.plans.lookups import BUSIEST_STORE_SQL, busiest_store_name
from decanter.schemas import SALES_COLUMNS
from decanter.session import ensure_utc
from decanter.plans.warehouse import Warehouse
from decanter.sources import tables

# The run time the jobs use unless told otherwise: just after the last load day.
AS_OF = "2024-07-01 00:00:00"

_COLS = ", ".join(SALES_COLUMNS)

INSERTED_ROWS_SQL = f"""
SELECT {_COLS} FROM invoice_lines s
WHERE s.invoice_and_item_number IS NULL
   OR NOT EXISTS (SELECT 1 FROM target_lines t WHERE t.invoice_and_item_number = s.invoice_and_item_number)
"""


def merge_insert_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging lines a merge into the target inserts."""
    ensure_utc(spark)
    return M.merge_insert_new(tables.staging(spark, tables_dir), tables.target(spark, tables_dir))


MERGE_INSERT_NEW_SQL = INSERTED_ROWS_SQL


def merge_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows one merge of staging into the target inserts."""
    ensure_utc(spark)
    return M.merge_row_count(tables.staging(spark, tables_dir), tables.target(spark, tables_dir))


MERGE_ROW_COUNT_SQL = f"SELECT count(*) AS rows_inserted FROM ({INSERTED_ROWS_SQL})"


def merge_audit_columns(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Inserted rows with created and updated time set to the run time."""
    ensure_utc(spark)
    return M.merge_audit_columns(tables.staging(spark, tables_dir), tables.target(spark, tables_dir), as_of)


MERGE_AUDIT_COLUMNS_SQL = f"""
SELECT *, TIMESTAMP '{AS_OF}' AS created_time, TIMESTAMP '{AS_OF}' AS updated_time FROM ({INSERTED_ROWS_SQL})
"""


def merge_update_matched(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The whole target after copying the latest staging store names onto matched keys."""
    ensure_utc(spark)
    return M.merge_update_matched(tables.target(spark, tables_dir), tables.staging(spark, tables_dir), as_of)


_LATEST_ORDER = "loaded_at DESC, store_name DESC NULLS LAST, " + ", ".join(
    f"{c} DESC NULLS LAST" for c in SALES_COLUMNS if c not in ("invoice_and_item_number", "store_name")
)
_LATEST_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT {_COLS}, row_number() OVER (PARTITION BY invoice_and_item_number ORDER BY {_LATEST_ORDER}) AS rn
  FROM invoice_lines WHERE invoice_and_item_number IS NOT NULL) WHERE rn = 1
"""
_TARGET_UPDATED = f"""
SELECT {", ".join(f"CASE WHEN l.invoice_and_item_number IS NOT NULL THEN l.store_name ELSE t.store_name END AS {c}"
                  if c == "store_name" else f"t.{c}" for c in SALES_COLUMNS)},
       t.created_time,
       CASE WHEN l.invoice_and_item_number IS NOT NULL THEN TIMESTAMP '{AS_OF}' ELSE t.updated_time END
         AS updated_time
FROM target_lines t LEFT JOIN ({_LATEST_SQL}) l ON t.invoice_and_item_number = l.invoice_and_item_number
"""

MERGE_UPDATE_MATCHED_SQL = _TARGET_UPDATED


def target_upsert_rows(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The whole target after updating matched keys and inserting the rest."""
    ensure_utc(spark)
    return M.target_upsert(tables.target(spark, tables_dir), tables.staging(spark, tables_dir), as_of)


TARGET_UPSERT_SQL = f"""
{_TARGET_UPDATED}
UNION ALL
SELECT {_COLS}, TIMESTAMP '{AS_OF}', TIMESTAMP '{AS_OF}' FROM ({_LATEST_SQL}) l
WHERE NOT EXISTS (SELECT 1 FROM target_lines t WHERE t.invoice_and_item_number = l.invoice_and_item_number)
UNION ALL
SELECT {_COLS}, TIMESTAMP '{AS_OF}', TIMESTAMP '{AS_OF}' FROM invoice_lines WHERE invoice_and_item_number IS NULL
"""


def delete_where(spark: SparkSession, tables_dir: str, store_name: str | None = None) -> DataFrame:
    """The target without the rows of one exact store name (the busiest store by default)."""
    ensure_utc(spark)
    name = store_name if store_name is not None else busiest_store_name(tables.staging(spark, tables_dir))
    return M.delete_where(tables.target(spark, tables_dir), F.col("store_name") == F.lit(name))


DELETE_WHERE_SQL = f"SELECT * FROM target_lines WHERE (store_name = {BUSIEST_STORE_SQL}) IS NOT TRUE"


def concat_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The notification line stating the merge's insert count."""
    ensure_utc(spark)
    return R.notification_line(merge_row_count(spark, tables_dir))


CONCAT_TEXT_SQL = f"""
SELECT 'no. of rows inserted are' || ' ' || CAST(rows_inserted AS VARCHAR) AS message FROM ({MERGE_ROW_COUNT_SQL})
"""


def scalar_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merge's insert count captured as a single value and reused in another query.

    ``DataFrame.scalar()`` turns the one-row, one-column count into a scalar
    subquery; Spark raises if it ever yields more than one row.
    """
    ensure_utc(spark)
    count = merge_row_count(spark, tables_dir)
    if len(count.columns) != 1:
        raise ValueError("a captured result must have exactly one column")
    return spark.range(1).select(count.scalar().cast("long").alias("value"))


SCALAR_RESULT_SQL = f"SELECT count(*) AS value FROM ({INSERTED_ROWS_SQL})"


def table_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net changes from the target (before) to staging (after) as INSERT and DELETE rows."""
    ensure_utc(spark)
    return C.table_changes(tables.target(spark, tables_dir), tables.staging(spark, tables_dir))


TABLE_CHANGES_SQL = f"""
SELECT 'INSERT' AS change_action, * FROM (SELECT {_COLS} FROM invoice_lines EXCEPT ALL SELECT {_COLS} FROM target_lines)
UNION ALL
SELECT 'DELETE' AS change_action, * FROM (SELECT {_COLS} FROM target_lines EXCEPT ALL SELECT {_COLS} FROM invoice_lines)
"""


def pending_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return C.pending_change_summary(tables.pending_changes(spark, tables_dir))


PENDING_CHANGE_SUMMARY_SQL = """
SELECT change_action, is_update, count(*) AS change_rows, count(DISTINCT invoice_and_item_number) AS keys,
       min(change_time) AS first_change_time, max(change_time) AS last_change_time
FROM pending_changes GROUP BY 1, 2
"""


# ---------------------------------------------------------------- load reports

_CUTOFF = f"TIMESTAMPTZ '{AS_OF}+00' - INTERVAL 1 DAY"
_FMT = "strftime(timezone('UTC', last_load_time), '%d-%m-%Y %H:%M:%S')"


def _recent_sql(status: str, with_error: bool) -> str:
    err = ", first_error_message" if with_error else ""
    return f"""
SELECT file_name, {_FMT} AS last_load_time, status{err} FROM copy_history
WHERE status = '{status}' AND last_load_time > {_CUTOFF}
"""


def recent_loaded_files(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    ensure_utc(spark)
    return R.recent_loaded_files(tables.copy_history(spark, tables_dir), as_of)


def recent_partial_files(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    ensure_utc(spark)
    return R.recent_partial_files(tables.copy_history(spark, tables_dir), as_of)


def recent_failed_files(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    ensure_utc(spark)
    return R.recent_failed_files(tables.copy_history(spark, tables_dir), as_of)


RECENT_LOADED_FILES_SQL = _recent_sql("Loaded", False)
RECENT_PARTIAL_FILES_SQL = _recent_sql("Partially loaded", True)
RECENT_FAILED_FILES_SQL = _recent_sql("Load failed", True)


def _digest_sql(count_sql: str) -> str:
    parts = [f"SELECT 'rows_inserted' AS section, CAST(({count_sql}) AS BIGINT) AS rows_inserted, "
             "NULL::VARCHAR AS file_name, NULL::VARCHAR AS last_load_time, NULL::VARCHAR AS status, "
             "NULL::VARCHAR AS first_error_message"]
    for section, status in R.SECTIONS:
        err = "NULL::VARCHAR" if status == "Loaded" else "first_error_message"
        parts.append(f"SELECT '{section}', NULL::BIGINT, file_name, {_FMT}, status, {err} FROM copy_history "
                     f"WHERE status = '{status}' AND last_load_time > {_CUTOFF}")
    return "\nUNION ALL\n".join(parts)


def run_digest(spark: SparkSession, tables_dir: str, rows_inserted: int | None = None,
               as_of: str = AS_OF) -> DataFrame:
    """A given insert count (null unless given) and the last day's file lists as one table."""
    ensure_utc(spark)
    return R.run_digest(rows_inserted, tables.copy_history(spark, tables_dir), as_of)


RUN_DIGEST_SQL = _digest_sql("SELECT NULL")


def status_report(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Writes the merge's insert count and the last day's file lists to one digest table, and returns it."""
    ensure_utc(spark)
    digest = R.run_digest(merge_row_count(spark, tables_dir), tables.copy_history(spark, tables_dir), as_of)
    return Warehouse.fresh(spark, "status-report").replace("status_digest", digest)


STATUS_REPORT_SQL = _digest_sql(f"SELECT count(*) FROM ({INSERTED_ROWS_SQL})")


def format_load_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every load's id and its load time as day-first text."""
    ensure_utc(spark)
    return tables.copy_history(spark, tables_dir).select(
        "load_id", format_load_time("last_load_time").alias("load_time_text")
    )


FORMAT_LOAD_TIME_SQL = f"SELECT load_id, {_FMT} AS load_time_text FROM copy_history"


def add_days_job(spark: SparkSession, tables_dir: str, n: int = -1) -> DataFrame:
    """Every load time shifted by ``n`` whole days, keeping the time of day."""
    ensure_utc(spark)
    return tables.copy_history(spark, tables_dir).select(
        "load_id", "last_load_time", add_days("last_load_time", n).alias("shifted")
    )


ADD_DAYS_SQL = "SELECT load_id, last_load_time, last_load_time - INTERVAL 1 DAY AS shifted FROM copy_history"


def current_time_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str | None = AS_OF) -> DataFrame:
    """Every load with the run's clock reading, which is the same on all rows: ``as_of``, or the start of the query."""
    ensure_utc(spark)
    return tables.copy_history(spark, tables_dir).select("load_id", "last_load_time", current_time(as_of).alias("run_time"))


CURRENT_TIME_SQL = f"SELECT load_id, last_load_time, TIMESTAMP '{AS_OF}' AS run_time FROM copy_history"


def daily_load_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return R.daily_load_status(tables.copy_history(spark, tables_dir))


DAILY_LOAD_STATUS_SQL = """
WITH u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY load_id) rn FROM copy_history) WHERE rn = 1)
SELECT CAST(timezone('UTC', last_load_time) AS DATE) AS load_date, status, count(*) AS loads,
       count(DISTINCT file_name) AS files, sum(row_count) AS rows_loaded, sum(row_parsed) AS rows_parsed
FROM u GROUP BY 1, 2
"""


def reloaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return R.reloaded_files(tables.copy_history(spark, tables_dir))


RELOADED_FILES_SQL = """
WITH u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY load_id) rn FROM copy_history) WHERE rn = 1)
SELECT file_name, count(*) AS loads, min(last_load_time) AS first_load_time, max(last_load_time) AS last_load_time,
       arg_max(status, (last_load_time, load_id)) AS last_status
FROM u GROUP BY 1 HAVING count(*) > 1
"""


def ingest_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return R.ingest_backlog(tables.landing_files(spark, tables_dir), tables.copy_history(spark, tables_dir))


INGEST_BACKLOG_SQL = """
SELECT count(*) AS pending_files, CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS pending_bytes,
       (SELECT max(last_load_time) FROM copy_history) AS last_load_time
FROM landing_files f
WHERE size_bytes > 0 AND NOT EXISTS (SELECT 1 FROM copy_history h WHERE h.file_name = f.file_path)
"""
