"""Load-status reports over the copy log.

The log holds one row per load of a file; a record may be repeated, and
copies share their ``load_id``. The status report lists the last day's loads
by status with day-first load times, and the digest puts the merge's insert
count and the three file lists into one table for delivery.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decanter.functions.columns import add_days, current_time, format_load_time
from decanter.schemas import LOAD_FAILED, LOADED, PARTIALLY_LOADED

# Digest sections in delivery order, with the copy-log status each one lists.
SECTIONS = [("loaded", LOADED), ("partially_loaded", PARTIALLY_LOADED), ("load_failed", LOAD_FAILED)]
DIGEST_COLUMNS = ["section", "rows_inserted", "file_name", "last_load_time", "status", "first_error_message"]


def loads_since(history: DataFrame, status: str, as_of: dt.datetime | str | None, days: int = 1) -> DataFrame:
    """Loads of ``status`` strictly after ``as_of`` minus ``days``; no upper bound."""
    cutoff = add_days(current_time(as_of), -days)
    return history.filter((F.col("status") == F.lit(status)) & (F.col("last_load_time") > cutoff))


def recent_files(history: DataFrame, status: str, as_of=None, with_error: bool = True) -> DataFrame:
    """File name, day-first load time and status of the last day's loads of ``status``.

    The filter runs on the timestamp before it is formatted, because the
    formatted text reuses the column name ``last_load_time``.
    """
    cols = [F.col("file_name"), format_load_time("last_load_time").alias("last_load_time"), F.col("status")]
    if with_error:
        cols.append(F.col("first_error_message"))
    return loads_since(history, status, as_of).select(*cols)


def recent_loaded_files(history: DataFrame, as_of=None) -> DataFrame:
    return recent_files(history, LOADED, as_of, with_error=False)


def recent_partial_files(history: DataFrame, as_of=None) -> DataFrame:
    return recent_files(history, PARTIALLY_LOADED, as_of)


def recent_failed_files(history: DataFrame, as_of=None) -> DataFrame:
    return recent_files(history, LOAD_FAILED, as_of)


def run_digest(count: DataFrame | Column | int | None, history: DataFrame, as_of=None) -> DataFrame:
    """The insert count and the last day's three file lists as one table.

    ``count`` is a one-row DataFrame with a ``rows_inserted`` column (such as
    the merge count), or a plain value. The count stays a DataFrame, so the
    digest is built without collecting anything to the driver.
    """
    spark = history.sparkSession
    if isinstance(count, DataFrame):
        counted = count.select(F.col("rows_inserted").cast("long").alias("rows_inserted"))
    else:
        value = count if isinstance(count, Column) else F.lit(count)
        counted = spark.range(1).select(value.cast("long").alias("rows_inserted"))
    parts = [counted.select(F.lit("rows_inserted").alias("section"), "rows_inserted")]
    for section, status in SECTIONS:
        listed = recent_files(history, status, as_of)
        if status == LOADED:
            listed = listed.withColumn("first_error_message", F.lit(None).cast("string"))
        parts.append(listed.select(F.lit(section).alias("section"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select(*DIGEST_COLUMNS)


def notification_line(count: DataFrame) -> DataFrame:
    """The message stating how many rows a merge inserted; a null count gives a null message."""
    return count.select(
        F.concat(F.lit("no. of rows inserted are"), F.lit(" "), F.col("rows_inserted").cast("string")).alias("message")
    )


def unique_loads(history: DataFrame) -> DataFrame:
    """One row per load: repeated log records share a load id and are copies."""
    return history.dropDuplicates(["load_id"])


def daily_load_status(history: DataFrame) -> DataFrame:
    """Loads per UTC day and status with files, rows loaded and rows parsed."""
    return (
        unique_loads(history)
        .groupBy(F.to_date("last_load_time").alias("load_date"), "status")
        .agg(
            F.count(F.lit(1)).alias("loads"),
            F.count_distinct("file_name").alias("files"),
            F.sum("row_count").alias("rows_loaded"),
            F.sum("row_parsed").alias("rows_parsed"),
        )
    )


def reloaded_files(history: DataFrame) -> DataFrame:
    """Files loaded more than once, with first and last load and the latest status."""
    return (
        unique_loads(history)
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("loads"),
            F.min("last_load_time").alias("first_load_time"),
            F.max("last_load_time").alias("last_load_time"),
            F.max(F.struct("last_load_time", "load_id", "status"))["status"].alias("last_status"),
        )
        .filter(F.col("loads") > 1)
    )


def ingest_backlog(files: DataFrame, history: DataFrame) -> DataFrame:
    """Listed non-empty files never loaded: count, bytes, and the latest load time.

    The log names files by ``file_path``, or, where it has no such column, by
    full paths in ``file_name``. The pending files and the log are stacked and aggregated once, so the two
    one-row answers come out of a single aggregate instead of a join.
    """
    named = "file_path" if "file_path" in history.columns else "file_name"
    logged = history.select(F.col(named).alias("file_path")).filter(F.col("file_path").isNotNull()).distinct()
    pending = files.filter(F.col("size_bytes") > 0).join(logged, "file_path", "left_anti")
    stacked = pending.select(F.col("size_bytes"), F.lit(None).cast("timestamp").alias("t")).unionByName(
        history.select(F.lit(None).cast("long").alias("size_bytes"), F.col("last_load_time").alias("t"))
    )
    return stacked.agg(
        F.count("size_bytes").alias("pending_files"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("pending_bytes"),
        F.max("t").alias("last_load_time"),
    )
