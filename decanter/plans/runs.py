"""Runs: writes to several tables that count together, or not at all.

Plain Parquet tables have no transactions. A job therefore writes its rows under
a new run number, to as many tables as it needs, and adds one row to the run
log last. Only rows whose run the log names count, so a job that stopped half-way
left nothing that anyone sees and can simply be done again.

A run can also take the place of earlier runs in a table. To change or delete rows, a
job writes what stays of the runs that hold them and names those runs in the log.
The rest of the table is not touched.

Jobs of one warehouse run one after another.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from decanter.plans.warehouse import Warehouse, small_parts

RUN_LOG = "run_log"
#: The partition column that holds the run number of every row.
RUN = "run"
#: The run of rows that were there before any job ran.
SEED = 0
_LOG_SCHEMA = (
    "run long, job string, run_id long, rows_inserted long, replaced map<string, array<long>>, finished_at timestamp"
)


def new_number() -> int:
    """A run number that no earlier run has; later runs have greater ones."""
    return time.time_ns()


def log(wh: Warehouse) -> DataFrame:
    """One row per finished run: its job, the job's own number for it, what it inserted and what it replaced."""
    if not wh.exists(RUN_LOG):
        wh.create(RUN_LOG, wh.spark.createDataFrame([], _LOG_SCHEMA))
    return wh.read(RUN_LOG)


def finished(wh: Warehouse, job: str, run_id: int) -> Row | None:
    """The log row of run ``run_id`` of ``job``, if it has finished."""
    return log(wh).filter((F.col("job") == job) & (F.col("run_id") == run_id)).first()


def finish(wh: Warehouse, numbers: list[int], job: str, run_id: int | None = None, rows_inserted: int | None = None,
           replaced: dict[str, list[int]] | None = None) -> None:
    """Make the rows of runs ``numbers`` count, and those that they replace count no longer, in one write of one file."""
    log(wh)
    rows = [(n, job, run_id, rows_inserted, replaced if n == numbers[0] else None) for n in numbers]
    entries = wh.spark.createDataFrame(rows, _LOG_SCHEMA.removesuffix(", finished_at timestamp")).coalesce(1)
    wh.append(RUN_LOG, entries.withColumn("finished_at", F.current_timestamp()))


def rows_of(wh: Warehouse, table: str, with_run: int = SEED) -> DataFrame:
    """The rows of ``table`` that count, those of the unfinished run ``with_run`` included.

    The log has one short row per run. It is broadcast, so rows stay where they are
    read: dealt out by their run, all rows of a large run would meet in one task.
    """
    runs, rows = log(wh), wh.read(table)
    named = runs.select(RUN).union(wh.spark.createDataFrame([(SEED,), (with_run,)], "run long"))
    replaced = runs.select(F.explode(F.col("replaced")[table]).alias(RUN))
    counting = named.join(F.broadcast(replaced), RUN, "left_anti")
    return rows.join(F.broadcast(counting), RUN, "left_semi").select(rows.columns)


def add_rows(wh: Warehouse, table: str, rows: DataFrame, run: int) -> int:
    """Write ``rows`` under ``run`` and return how many there are; columns are matched by name."""
    return wh.append(table, rows, {RUN: run})


def rewrite(wh: Warehouse, table: str, touched: DataFrame, changed: Callable[[DataFrame], DataFrame], run: int) -> list[int]:
    """Write the runs that hold ``touched`` rows anew under ``run``, as ``changed`` returns them; returns these runs."""
    with small_parts(wh.spark):
        held = [r[RUN] for r in touched.select(RUN).distinct().collect()]
    if held:
        add_rows(wh, table, changed(rows_of(wh, table).filter(F.col(RUN).isin(held))), run)
    return held


def fold(wh: Warehouse, table: str, order: list[str], rows_per_run: int = 1_000_000) -> None:
    """Store all rows that count in a few large runs, sorted by ``order``; what does not count is left behind.

    The new version takes the place of the old one in a single step, so readers see
    every row once throughout. The log keeps the folded runs: one that is repeated
    later still finds itself finished. Rows with close values of ``order`` share
    a run, so that a later change of one key rewrites little. One task sorts and writes
    one run, so ``rows_per_run`` bounds its memory.
    """
    rows = rows_of(wh, table)
    parts = max(1, -(-rows.count() // rows_per_run))
    first = new_number()
    number = (F.lit(first) + F.spark_partition_id()).cast("long")
    # The new numbers count before any row has them.
    finish(wh, list(range(first, first + parts)), "fold")
    # Sorted by run as well, rows are in the order that a partitioned write needs, and are not sorted again.
    folded = rows.repartitionByRange(parts, *order).withColumn(RUN, number).sortWithinPartitions(RUN, *order)
    wh.replace(table, folded.select(rows.columns), partition_by=[RUN])
    wh.replace(RUN_LOG, log(wh).coalesce(1))
