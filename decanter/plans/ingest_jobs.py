"""Reading, checking and recording the CSV files of a landing folder.

Every data line is checked once. From that one pass, accepted lines go to the
staging table, rejected lines to the quarantine table, and one outcome per file
to the load history. :mod:`decanter.streaming.jobs` finds the new files.

Accepted lines are also recorded as pending changes, which the next refresh takes up.
All these writes belong to one run (:mod:`decanter.plans.runs`), so a load
becomes visible in all its tables at once, and a load that stopped half-way is simply
done again.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from decanter.functions.columns import current_time
from decanter.operators import ingest as I
from decanter.plans import runs
from decanter.plans.warehouse import Warehouse
from decanter.schemas import LOAD_HISTORY_SCHEMA, QUARANTINE_SCHEMA, SALES_COLUMNS, SALES_SCHEMA
from decanter.session import ensure_utc
from decanter.sources import landing

STAGING = "staging"
QUARANTINE = "quarantine"
HISTORY = "load_history"
CHANGES = "staging_changes"
_OUTCOME = LOAD_HISTORY_SCHEMA.fieldNames()


def read_csv(spark: SparkSession, landing_dir: str, recorded_root: str | None = None) -> DataFrame:
    """Data lines of every landing file as 24 text fields, by position."""
    ensure_utc(spark)
    return I.parse_lines(landing.read_lines(spark, landing_dir, recorded_root))


def copy_into(spark: SparkSession, landing_dir: str, recorded_root: str | None = None) -> DataFrame:
    """Every data line typed, with its accepted flag; rejected lines carry null columns."""
    ensure_utc(spark)
    return I.typed_lines(I.checked_lines(landing.read_lines(spark, landing_dir, recorded_root)))


def coerce_types(spark: SparkSession, landing_dir: str, recorded_root: str | None = None) -> DataFrame:
    """Every data line converted to the typed schema; unconvertible fields become null."""
    ensure_utc(spark)
    return I.coerced_lines(landing.read_lines(spark, landing_dir, recorded_root))


def reject_reasons_by_column(spark: SparkSession, landing_dir: str, recorded_root: str | None = None) -> DataFrame:
    """Rejected lines per file and first bad column."""
    ensure_utc(spark)
    return I.reject_reasons(I.checked_lines(landing.read_lines(spark, landing_dir, recorded_root)))


def list_files(spark: SparkSession, landing_dir: str, recorded_root: str | None = None) -> DataFrame:
    """The non-empty files of the landing folder with their sizes and modification times."""
    return landing.list_files(spark, landing_dir, recorded_root)


def quarantine_bad_lines(spark: SparkSession, landing_dir: str, warehouse: Warehouse,
                         recorded_root: str | None = None) -> DataFrame:
    """Write every rejected line that is not there yet, with its reason, to the quarantine table and return the table."""
    ensure_utc(spark)
    ensure_tables(warehouse)
    rejects = I.rejected_lines(I.checked_lines(landing.read_lines(spark, landing_dir, recorded_root)))
    known = runs.rows_of(warehouse, QUARANTINE).select("source_file", "line_number")
    run = runs.new_number()
    runs.add_rows(warehouse, QUARANTINE, rejects.join(known, ["source_file", "line_number"], "left_anti"), run)
    runs.finish(warehouse, [run], "quarantine")
    return runs.rows_of(warehouse, QUARANTINE).drop(runs.RUN)


def record_load_history(spark: SparkSession, landing_dir: str, warehouse: Warehouse,
                        load_time: dt.datetime | str | None = None,
                        recorded_root: str | None = None) -> DataFrame:
    """Check every non-empty landing file without an outcome, record one for it, and return all outcomes.

    Nothing is loaded: such an outcome names no destination, and later loads still take the file.
    """
    ensure_utc(spark)
    ensure_tables(warehouse)
    known = runs.rows_of(warehouse, HISTORY).select("file_path")
    lines = landing.read_lines(spark, landing_dir, recorded_root).join(known, "file_path", "left_anti")
    run = runs.new_number()
    runs.add_rows(warehouse, HISTORY, _outcomes(I.load_history(I.annotated_lines(lines), current_time(load_time))), run)
    runs.finish(warehouse, [run], "check")
    return load_history(warehouse)


def _outcomes(history: DataFrame, destination: str | None = None, version: str = "NULL") -> DataFrame:
    return history.select(
        *_OUTCOME, F.lit(destination).cast("string").alias("destination"), F.expr(version).cast("timestamp").alias("file_version")
    )


def ensure_tables(warehouse: Warehouse) -> None:
    """Create the staging, quarantine, history and change tables that do not exist yet."""
    field = T.StructField
    text, number, time = T.StringType(), T.LongType(), T.TimestampType()
    schemas = {
        STAGING: [field("source_file", text), field("line_number", number), *SALES_SCHEMA.fields, field("loaded_at", time)],
        QUARANTINE: QUARANTINE_SCHEMA.fields,
        HISTORY: [*LOAD_HISTORY_SCHEMA.fields, field("destination", text), field("file_version", time)],
        CHANGES: [field("change_action", text), *SALES_SCHEMA.fields],
    }
    for name, fields in schemas.items():
        if not warehouse.exists(name):
            warehouse.create_empty(name, T.StructType([*fields, field(runs.RUN, number)]), partition_by=[runs.RUN])


def new_files(warehouse: Warehouse, files: DataFrame, destination: str = STAGING) -> DataFrame:
    """Those of ``files`` that no load has brought to ``destination`` yet.

    The history grows with every load, so it is not broadcast.
    """
    loaded = runs.rows_of(warehouse, HISTORY).filter(F.col("destination") == destination).select("file_path")
    return files.join(loaded.hint("merge"), "file_path", "left_anti")


def write_load(warehouse: Warehouse, lines: DataFrame, load_id: int, load_time: Column,
               data_files_only: bool = False, destination: str = STAGING) -> None:
    """Check the lines once and write the accepted ones to ``destination``, with rejects, outcomes and changes.

    With ``data_files_only`` a file with no data line (header only) gets no
    history row and stays pending. Only lines that go to staging are pending
    changes. A load that has finished is not repeated.
    """
    if runs.finished(warehouse, "load", load_id):
        return
    run = runs.new_number()
    annotated = I.annotated_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        checked = I.data_lines(annotated)
        times = {name: load_time.cast("timestamp") for name in ("loaded_at", "created_time", "updated_time")}
        accepted = I.accepted_lines(checked)
        loaded = runs.add_rows(warehouse, destination, accepted.withColumns(times), run)
        if destination == STAGING:
            runs.add_rows(warehouse, CHANGES, accepted.withColumn("change_action", F.lit("INSERT")), run)
        runs.add_rows(warehouse, QUARANTINE, I.rejected_lines(checked), run)
        history = I.load_history(annotated, load_time)
        if data_files_only:
            history = history.filter(F.col("rows_parsed") > 0)
        runs.add_rows(warehouse, HISTORY, _outcomes(history, destination), run)
    finally:
        annotated.unpersist()
    runs.finish(warehouse, [run], "load", load_id, loaded)


def replay_quarantine(spark: SparkSession, corrected_dir: str, warehouse: Warehouse,
                      load_time: dt.datetime | str | None = None, recorded_root: str | None = None) -> DataFrame:
    """Load the quarantined lines that ``corrected_dir`` holds in a corrected file of the same path; returns them.

    Each quarantined line is checked again in the wording of the corrected file, at the
    same line number. Accepted lines move to staging; lines that are still bad, or
    are missing now, stay. Every corrected file with quarantined lines gets a further
    outcome over these lines. Lines that were never quarantined are not loaded
    again. A version of a file, told by its modification time, is replayed once.
    """
    ensure_utc(spark)
    ensure_tables(warehouse)
    place = ["source_file", "line_number"]
    history = runs.rows_of(warehouse, HISTORY)
    files = landing.list_files(spark, corrected_dir, recorded_root).select(
        F.col("path").alias("source_file"), F.col("modification_time").alias("file_version")
    )
    replayed = history.select(F.col("file_path").alias("source_file"), "file_version")
    versions = files.join(replayed, ["source_file", "file_version"], "left_anti")
    waiting = runs.rows_of(warehouse, QUARANTINE).select(*place).distinct().join(versions, "source_file")
    corrected = landing.read_lines(spark, corrected_dir, recorded_root).withColumnRenamed("file_path", "source_file")
    lines = waiting.join(corrected, place, "left").persist(StorageLevel.MEMORY_AND_DISK)
    run, now = runs.new_number(), current_time(load_time)
    try:
        present = lines.filter(F.col("line").isNotNull())
        checked = I.checked_lines(present.select(F.col("source_file").alias("file_path"), "line_number", "line"))
        accepted = I.accepted_lines(checked)
        loaded = runs.add_rows(warehouse, STAGING, accepted.withColumn("loaded_at", now), run)
        runs.add_rows(warehouse, CHANGES, accepted.withColumn("change_action", F.lit("INSERT")), run)

        verdicts = lines.select(*place).join(checked.select(*place, "accepted", "error_column", "error_value"), place, "left")
        missing = {"accepted": False, "error_column": "line", "error_value": "missing"}
        outcome = I.load_history(verdicts.withColumns(
            {c: F.when(F.col("accepted").isNull(), F.lit(v)).otherwise(F.col(c)) for c, v in missing.items()}), now)
        runs.add_rows(warehouse, HISTORY, _outcomes(
            outcome.join(versions.withColumnRenamed("source_file", "file_path"), "file_path"), STAGING, "file_version"), run)

        moved = runs.rows_of(warehouse, STAGING, run).filter(F.col(runs.RUN) == run).select(*place)
        quarantine = runs.rows_of(warehouse, QUARANTINE)
        held = runs.rewrite(warehouse, QUARANTINE, quarantine.join(moved, place, "left_semi"),
                            lambda rows: rows.join(moved, place, "left_anti"), run)
    finally:
        lines.unpersist()
    runs.finish(warehouse, [run], "replay", rows_inserted=loaded, replaced={QUARANTINE: held})
    return runs.rows_of(warehouse, STAGING).filter(F.col(runs.RUN) == run).select(*place, *SALES_COLUMNS)


def load_history(warehouse: Warehouse) -> DataFrame:
    """The load outcomes, one for each load, check or replay of a file."""
    return runs.rows_of(warehouse, HISTORY).select(*_OUTCOME)


def staging_rows(warehouse: Warehouse) -> DataFrame:
    """The staging table's rows: source_file, line_number and the 24 typed sales columns."""
    return runs.rows_of(warehouse, STAGING).drop("loaded_at", runs.RUN)
