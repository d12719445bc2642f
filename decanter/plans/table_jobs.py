"""Jobs that write tables: create, replace, insert, yearly tables, the refresh and its run log.

Writes go through :class:`decanter.plans.warehouse.Warehouse`. A refresh appends
only the rows that it inserts, and everything that it writes belongs to one run
(:mod:`decanter.plans.runs`). A refresh that has finished is not repeated: it
returns the insert count that the run log holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from decanter.functions.columns import current_time, year_of
from decanter.functions.conversion import coerce_types
from decanter.operators import analytics as A
from decanter.operators import changes as C
from decanter.operators import merge as M
from decanter.operators import reports as R
from decanter.plans import ingest_jobs as IJ
from decanter.plans import runs
from decanter.plans.runs import RUN, RUN_LOG
from decanter.plans.summaries import REPORT_YEAR, YEARLY_TABLE_YEARS
from decanter.plans.warehouse import TableExistsError, Warehouse
from decanter.schemas import KEY, SALES_COLUMNS, SALES_SCHEMA, STAGING_SCHEMA, TARGET_COLUMNS
from decanter.session import ensure_utc, shared_dir
from decanter.sources import tables

TARGET = "target"
STAGING = "staging"
SUMMARY = "annual_summary"
CONSUMED = "consumed_changes"
DIGEST = "status_digest"
RESTATEMENT = "restated_sales"
BATCH = "batch_id"


# ---------------------------------------------------------------- create / replace / insert


def create_table_as(spark: SparkSession, tables_dir: str, year: int = 2019) -> DataFrame:
    """Save one year's store totals from staging as a new table and return its rows."""
    ensure_utc(spark)
    wh = Warehouse.fresh(spark, "create-table-as")
    return wh.create(f"sales_{year}", A.year_store_totals(tables.staging(spark, tables_dir), year))


def create_sales_table(wh: Warehouse, name: str, replace: bool = False) -> DataFrame:
    """Create an empty table of the 24 sales columns and describe it, one row per column.

    An existing table is an error and stays as it is, unless ``replace`` is set.
    """
    write = wh.replace if replace else wh.create
    table = write(name, wh.spark.createDataFrame([], SALES_SCHEMA))
    columns = [(i + 1, f.name.lower(), f.dataType.simpleString(), f.nullable) for i, f in enumerate(table.schema)]
    described = wh.spark.createDataFrame(columns, "position int, column_name string, column_type string, nullable boolean")
    return described.withColumn("table_rows", F.lit(table.count()).cast("long"))


def replace_annual_summary(wh: Warehouse, target: DataFrame) -> DataFrame:
    """Replace the annual summary table in full with the summary of ``target``."""
    return wh.replace(SUMMARY, A.annual_store_sales(target))


def materialize_yearly_tables(wh: Warehouse, staging: DataFrame, years: list[int], table: str = "yearly_sales"):
    """Write store totals for ``years`` as one partition per year; an existing year is an error.

    The totals of all years come from one scan and one aggregate, and one
    write creates every year's partition.
    """
    totals = A.yearly_store_totals(staging, years).select("store_name", "total_sales", "total_bottles_sold", "yearly")
    if wh.exists(table):
        present = [r["yearly"] for r in wh.partitions(table, "yearly").filter(F.col("yearly").isin(years)).collect()]
        if present:
            raise TableExistsError(f"years already materialised: {sorted(present)}")
        wh.append(table, totals)
    else:
        wh.create(table, totals, partition_by=["yearly"])
    return wh.read(table).select("yearly", "store_name", "total_sales", "total_bottles_sold")


def yearly_store_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store totals of each year 2019 to 2023, materialised as year partitions."""
    ensure_utc(spark)
    wh = Warehouse.fresh(spark, "yearly-tables")
    return materialize_yearly_tables(wh, tables.staging(spark, tables_dir), YEARLY_TABLE_YEARS)


def register_year_results(spark: SparkSession, staging: DataFrame, view: str = "decanter_staging",
                          function: str = "year_results") -> str:
    """Register ``function(sale_year)``: a SQL table function of one year's store totals.

    The body is plain SQL, so Catalyst inlines it into the calling query and
    pushes the year range into the scan.
    """
    staging.createOrReplaceTempView(view)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {function}(sale_year INT)
        RETURNS TABLE (store_name STRING, total_sales DOUBLE, total_bottles_sold BIGINT)
        RETURN SELECT store_name, sum(sale_dollars) AS total_sales, sum(bottles_sold) AS total_bottles_sold
               FROM {view}
               WHERE date >= make_date(sale_year, 1, 1) AND date < make_date(sale_year + 1, 1, 1)
               GROUP BY store_name
    """)
    return function


def year_results(spark: SparkSession, tables_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Call the table function for ``year``, save the call's result as a new table, return it ordered."""
    ensure_utc(spark)
    fn = register_year_results(spark, tables.staging(spark, tables_dir))
    call = spark.sql(f"SELECT * FROM {fn}({int(year)})")
    wh = Warehouse.fresh(spark, "year-results")
    wh.create(f"sales_{year}", call)
    return call.orderBy(F.col("total_sales").desc_nulls_first())


def insert_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the pending changes' sales columns, by position, to a new empty consume table."""
    ensure_utc(spark)
    wh = Warehouse.fresh(spark, "insert-select")
    wh.create_empty(CONSUMED, SALES_SCHEMA)
    wh.append(CONSUMED, C.change_data(tables.pending_changes(spark, tables_dir)))
    return wh.read(CONSUMED)


def insert_values(wh: Warehouse, table: str, rows: list[tuple]) -> None:
    """Append literal rows to ``table``, converting each value to its column's type.

    Values may be given as text or numbers, as in a SQL ``INSERT ... VALUES``;
    each column is converted explicitly, because Spark refuses to insert text
    into a date column implicitly.
    """
    spark = wh.spark
    schema = wh.read(table).schema
    loose = T.StructType([T.StructField(f.name, _loose_type(rows, i), True) for i, f in enumerate(schema.fields)])
    literal = spark.createDataFrame([tuple(r) for r in rows], loose)
    wh.append(table, coerce_types(literal, schema))


def _loose_type(rows: list[tuple], i: int) -> T.DataType:
    values = [r[i] for r in rows if r[i] is not None]
    if values and all(isinstance(v, bool) for v in values):
        return T.BooleanType()
    if values and all(isinstance(v, int) for v in values):
        return T.LongType()
    if values and all(isinstance(v, (int, float)) for v in values):
        return T.DoubleType()
    return T.StringType()


def add_lines(wh: Warehouse, rows: list[tuple], as_of: dt.datetime | str | None = None) -> None:
    """Append literal sale lines to staging, as :func:`insert_values` converts them, and record them as pending changes."""
    IJ.ensure_tables(wh)
    loose = T.StructType([T.StructField(f.name, _loose_type(rows, i), True) for i, f in enumerate(SALES_SCHEMA)])
    lines = coerce_types(wh.spark.createDataFrame([tuple(r) for r in rows], loose), SALES_SCHEMA)
    places = {"source_file": F.lit(None).cast("string"), "line_number": F.lit(None).cast("long"), "loaded_at": current_time(as_of)}
    run = runs.new_number()
    added = runs.add_rows(wh, STAGING, lines.withColumns(places), run)
    runs.add_rows(wh, IJ.CHANGES, lines.withColumn("change_action", F.lit("INSERT")), run)
    runs.finish(wh, [run], "insert", rows_inserted=added)


# ---------------------------------------------------------------- merge refresh and run log


def seed_target(wh: Warehouse, target: DataFrame) -> DataFrame:
    """Create the target table with ``target``'s rows."""
    return wh.create(TARGET, target.select(*TARGET_COLUMNS, F.lit(runs.SEED).cast("long").alias(RUN)), partition_by=[RUN])


def seed_staging(wh: Warehouse, staging: DataFrame) -> DataFrame:
    """Create the staging table with ``staging``'s rows, none of which is a pending change."""
    lines = staging.select(*STAGING_SCHEMA.fieldNames(), F.lit(None).cast("long").alias("line_number"))
    IJ.ensure_tables(wh)
    return wh.replace(STAGING, lines.withColumn(RUN, F.lit(runs.SEED).cast("long")).select(wh.read(STAGING).columns), [RUN])


def target_rows(wh: Warehouse) -> DataFrame:
    """The target table's 26 columns."""
    return runs.rows_of(wh, TARGET).select(*TARGET_COLUMNS)


def _merge(wh: Warehouse, staging: DataFrame, run: int, as_of: dt.datetime | str | None) -> int:
    return runs.add_rows(wh, TARGET, M.merge_audit_columns(staging, runs.rows_of(wh, TARGET), as_of), run)


def refresh_target(wh: Warehouse, staging: DataFrame, run_id: int, as_of: dt.datetime | str | None = None) -> int:
    """Merge staging into the target as refresh ``run_id``; log and return the insert count."""
    done = runs.finished(wh, "refresh", run_id)
    if done:
        return done["rows_inserted"]
    run = runs.new_number()
    count = _merge(wh, staging, run, as_of)
    runs.finish(wh, [run], "refresh", run_id, count)
    return count


def refresh(wh: Warehouse, staging: DataFrame, changes: DataFrame, history: DataFrame, run_id: int,
            as_of: dt.datetime | str | None = None, taken_up: list[int] | None = None) -> int:
    """Merge, rebuild the summary, consume ``changes`` and report, as refresh ``run_id``; returns the insert count.

    The inserted and the consumed rows count once everything is written, and the
    recorded changes of the runs ``taken_up`` are then no longer pending. A
    refresh that stopped half-way is done again from the start.
    """
    done = runs.finished(wh, "refresh", run_id)
    if done:
        return done["rows_inserted"]
    run = runs.new_number()
    count = _merge(wh, staging, run, as_of)
    _consume(wh, changes, run_id, run)
    replace_annual_summary(wh, runs.rows_of(wh, TARGET, run))
    wh.replace(DIGEST, R.run_digest(count, history, as_of))
    runs.finish(wh, [run], "refresh", run_id, count, {IJ.CHANGES: taken_up or []})
    return count


def pending_changes(wh: Warehouse) -> DataFrame:
    """The net changes of staging that no refresh has consumed: ``change_action`` and the 24 sales columns."""
    return C.net_changes(runs.rows_of(wh, IJ.CHANGES))


def refresh_if_changed(wh: Warehouse, run_id: int, as_of: dt.datetime | str | None = None) -> int | None:
    """Refresh from the warehouse's own staging if changes are pending; returns the insert count, or None without a refresh."""
    recorded = runs.rows_of(wh, IJ.CHANGES).select(RUN).distinct()
    taken_up = [r[RUN] for r in recorded.collect()]
    changes = pending_changes(wh)
    if not taken_up or not changes.take(1):
        return None
    return refresh(wh, runs.rows_of(wh, STAGING), changes, IJ.load_history(wh), run_id, as_of, taken_up)


def run_log(wh: Warehouse) -> DataFrame:
    """The insert count of every refresh."""
    return runs.log(wh).filter("job = 'refresh'").select("run_id", "rows_inserted")


def _rewrite_target(wh: Warehouse, rows: DataFrame, job: str) -> DataFrame:
    run = runs.new_number()
    runs.finish(wh, [run], job)
    return wh.replace(TARGET, rows.select(*TARGET_COLUMNS, F.lit(run).alias(RUN)), partition_by=[RUN])


def upsert_target(wh: Warehouse, staging: DataFrame, as_of=None) -> DataFrame:
    """Replace the target with its upsert: matched keys renamed and stamped, the rest inserted."""
    return _rewrite_target(wh, M.target_upsert(target_rows(wh), staging, as_of), "upsert")


def restate_target(wh: Warehouse, staging: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Bring corrected amounts of redelivered lines into the target; returns annual sales as published and as restated.

    Only the runs that hold a corrected line are written anew. Restating again changes nothing.
    """
    run = runs.new_number()
    restated = M.restated(runs.rows_of(wh, TARGET), staging, as_of)
    published, sales = F.sum("published_dollars").alias("published_sales"), F.sum("sale_dollars").alias("restated_sales")
    by_year = restated.groupBy("store_name", "city", year_of("date").alias("yearly")).agg(published, sales)
    wh.replace(RESTATEMENT, by_year)
    held = runs.rewrite(wh, TARGET, restated.filter("corrected"), lambda rows: M.restated(rows, staging, as_of), run)
    runs.finish(wh, [run], "restate", replaced={TARGET: held})
    return wh.read(RESTATEMENT)


def rebuild_target(wh: Warehouse, staging: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Replace the whole target with the first delivery of every line in ``staging``, then the annual summary."""
    run = runs.new_number()
    held = [r[RUN] for r in runs.rows_of(wh, TARGET).select(RUN).distinct().collect()]
    runs.add_rows(wh, TARGET, M.first_deliveries(staging, as_of), run)
    runs.finish(wh, [run], "rebuild", replaced={TARGET: held})
    replace_annual_summary(wh, target_rows(wh))
    return target_rows(wh)


def backfill_target(wh: Warehouse, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Fill missing store and item attributes of the target from its other lines, then replace the annual summary.

    Only the runs that hold a filled line are written anew. Filling again changes nothing.
    """
    run, lines = runs.new_number(), runs.rows_of(wh, TARGET)
    shared_dir(wh.spark)
    usual = {number: M.usual_values(lines, number, columns).checkpoint() for number, columns in M.ATTRIBUTES.items()}
    filled = M.backfilled(lines, usual, as_of).filter("filled")
    held = runs.rewrite(wh, TARGET, filled, lambda rows: M.backfilled(rows, usual, as_of), run)
    runs.finish(wh, [run], "backfill", replaced={TARGET: held})
    replace_annual_summary(wh, target_rows(wh))
    return target_rows(wh)


def purge_key(wh: Warehouse, key_value: str, table_names: tuple[str, ...] = (TARGET, STAGING)) -> None:
    """Delete every row of one invoice key from each table, so a later merge cannot bring it back.

    Of a table with runs, only the runs that hold the key are written anew, and
    their old partitions are cleared. Rows that leave staging become pending changes.
    Null keys stay.
    """
    run, replaced = runs.new_number(), {}
    purged = F.col(KEY) == F.lit(key_value)
    for name in table_names:
        if RUN not in wh.read(name).columns:
            wh.replace(name, M.purge_key(wh.read(name), key_value, KEY))
            continue
        gone = runs.rows_of(wh, name).filter(purged)
        if name == STAGING:
            IJ.ensure_tables(wh)
            runs.add_rows(wh, IJ.CHANGES, gone.withColumn("change_action", F.lit("DELETE")), run)
        replaced[name] = runs.rewrite(wh, name, gone, lambda rows: M.purge_key(rows, key_value, KEY), run)
    runs.finish(wh, [run], "purge", replaced=replaced)
    for name, held in replaced.items():
        wh.clear_partitions(name, RUN, held)


def compact_target(wh: Warehouse, as_of: dt.datetime, retention: dt.timedelta) -> DataFrame:
    """Fold the target's runs into few large ones, and remove versions that were replaced before ``as_of - retention``."""
    runs.fold(wh, TARGET, [KEY, "date", "store_number", "item_number", "sale_dollars"])
    wh.remove_versions(as_of - retention)
    return target_rows(wh)


# ---------------------------------------------------------------- fan-out of one change batch


def _consume(wh: Warehouse, changes: DataFrame, batch_id: int, run: int) -> None:
    if not wh.exists(CONSUMED):
        numbers = [T.StructField(c, T.LongType()) for c in (BATCH, RUN)]
        wh.create_empty(CONSUMED, T.StructType(SALES_SCHEMA.fields + numbers), partition_by=[RUN])
    runs.add_rows(wh, CONSUMED, C.change_data(changes).withColumn(BATCH, F.lit(int(batch_id)).cast("long")), run)


def fan_out_batch(batch: DataFrame, batch_id: int, wh: Warehouse, target: DataFrame) -> None:
    """Feed one batch of changes into the annual summary and the consume table, once for each batch id."""
    if runs.finished(wh, "fan-out", batch_id):
        return
    run = runs.new_number()
    replace_annual_summary(wh, target)
    _consume(wh, batch, batch_id, run)
    runs.finish(wh, [run], "fan-out", batch_id)


def consumed_rows(wh: Warehouse) -> DataFrame:
    return runs.rows_of(wh, CONSUMED).select(BATCH, *SALES_COLUMNS)


def fan_out_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch 0 holding every pending change, written twice: the replay changes nothing."""
    ensure_utc(spark)
    wh = Warehouse.fresh(spark, "fan-out")
    changes = tables.pending_changes(spark, tables_dir)
    target = tables.target(spark, tables_dir)
    fan_out_batch(changes, 0, wh, target)
    fan_out_batch(changes, 0, wh, target)
    return consumed_rows(wh)


# ---------------------------------------------------------------- SQL statements of the results

_SALES = ", ".join(SALES_COLUMNS)


def _totals_sql(year: int) -> str:
    return (f"SELECT store_name, sum(sale_dollars) AS total_sales, sum(bottles_sold) AS total_bottles_sold "
            f"FROM invoice_lines WHERE date >= DATE '{year}-01-01' AND date < DATE '{year + 1}-01-01' "
            f"GROUP BY store_name")


CREATE_TABLE_AS_SQL = _totals_sql(2019)
YEAR_RESULTS_SQL = _totals_sql(REPORT_YEAR)
YEARLY_STORE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT {y}::INTEGER AS yearly, * FROM ({_totals_sql(y)})" for y in YEARLY_TABLE_YEARS)
INSERT_SELECT_SQL = f"SELECT {_SALES} FROM pending_changes"
FAN_OUT_BATCH_SQL = f"SELECT 0::BIGINT AS batch_id, {_SALES} FROM pending_changes"
