"""Structured Streaming jobs.

Progress lives in a checkpoint under the shared folder, so a stopped job
restarts where it left off, and every sink is idempotent per micro-batch:
what a ``foreachBatch`` writer adds belongs to one run, which is not repeated once it
has finished, and the Parquet file sink commits through its own log. A
replayed batch therefore writes nothing twice. By default a job takes what has arrived and
stops; a run that finds nothing new runs no batch at all. With ``every``, such
as ``"3 minutes"``, it stands instead and looks for new files at that interval.

No watermark is set anywhere: a late sale line still counts, because the
summaries are rebuilt or kept as running totals rather than closed windows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from decanter.functions.columns import current_time
from decanter.operators import analytics as A
from decanter.operators import changes as C
from decanter.plans import ingest_jobs as IJ
from decanter.plans import runs
from decanter.plans import table_jobs as TJ
from decanter.plans.warehouse import Warehouse, setting
from decanter.schemas import SALES_SCHEMA, STAGING_SCHEMA
from decanter.session import ensure_utc, new_run_dir
from decanter.sources import landing
from decanter.sources import tables

# Files older than this are still loaded: backfills arrive with old modification times.
NO_AGE_LIMIT = "36500d"

# Files that one load takes at most; the next load follows at once.
FILES_PER_LOAD = 10_000


def file_glob(path: str) -> str:
    """A glob matching exactly one file, as the file stream source wants a folder or a glob."""
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/[{name[0]}]{name[1:]}"


def _file_stream(spark: SparkSession) -> DataStreamReader:
    """A reader of new files that takes every file, however old its modification time is."""
    return spark.readStream.option("maxFileAge", NO_AGE_LIMIT)


def _start(writer: DataStreamWriter, checkpoint: str, every: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def run_number(spark: SparkSession, batch_id: int) -> int:
    """A number for the current batch of a stream, to be called while the batch runs.

    It stays the same when the batch is repeated. It is made from the id that
    the stream keeps in its checkpoint, so no two streams share numbers, and
    numbers below 2**24 stay free for runs started by hand.
    """
    stream = uuid.UUID(spark.sparkContext.getLocalProperty("sql.streaming.queryId"))
    return (1 + stream.int % 2**38 << 24) + int(batch_id)


# ---------------------------------------------------------------- consume pending changes


def consume_changes(spark: SparkSession, changes_path: str, out_path: str, checkpoint: str,
                    every: str | None = None) -> StreamingQuery:
    """Append the sales columns of every new change row to the consume table at ``out_path``."""
    stream = _file_stream(spark).schema(_changes_schema(spark, changes_path)).parquet(changes_path)
    return _start(C.change_data(stream).writeStream.format("parquet").option("path", out_path), checkpoint, every)


def _changes_schema(spark: SparkSession, changes_path: str):
    return spark.read.parquet(changes_path).schema


def consume_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume every pending change, then restart on the same checkpoint: nothing is appended twice."""
    ensure_utc(spark)
    run = new_run_dir(spark, "consume")
    source = file_glob(tables.table_path(tables_dir, tables.PENDING_CHANGES))
    for _ in range(2):
        consume_changes(spark, source, f"{run}/consumed", f"{run}/_checkpoint")
    return spark.read.schema(SALES_SCHEMA).parquet(f"{run}/consumed")


# ---------------------------------------------------------------- running annual summary


def running_annual_sales(spark: SparkSession, staging_path: str, wh: Warehouse, checkpoint: str,
                         max_files_per_trigger: int | None = None, every: str | None = None) -> StreamingQuery:
    """Keep the annual summary current as staging files stream in.

    A streaming aggregation keeps the running sums in the state store; after
    each batch the complete result replaces the summary table. Restarting on
    the checkpoint resumes the state, so no row is counted twice.
    """
    reader = _file_stream(spark).schema(STAGING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    summary = A.annual_store_sales(reader.parquet(staging_path))

    def publish(batch: DataFrame, batch_id: int) -> None:
        wh.replace(TJ.SUMMARY, batch)

    return _start(summary.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, every)


def running_annual_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    wh = Warehouse.fresh(spark, "running-summary")
    source = file_glob(tables.table_path(tables_dir, tables.STAGING))
    for _ in range(2):
        running_annual_sales(spark, source, wh, f"{wh.root}/_checkpoint")
    return wh.read(TJ.SUMMARY)


# ---------------------------------------------------------------- standing file ingest


def auto_ingest(spark: SparkSession, landing_dir: str, wh: Warehouse, checkpoint: str,
                recorded_root: str | None = None, load_time: dt.datetime | str | None = None,
                every: str | None = None, data_files_only: bool = True, destination: str = IJ.STAGING,
                after_load: Callable[[int], object] | None = None) -> StreamingQuery:
    """Load each file arriving in the landing folder into table ``destination`` of ``wh``, once.

    The file source remembers every path it has seen in its checkpoint, so a
    rewritten path is not reloaded and a restart skips loaded files; there is
    no age limit, so a file with an old modification time still loads. Files
    that another load has brought to the same table are left out, so several
    loads may share a warehouse if they run one after another. By default, files with
    only a header add no history row and remain in the backlog, as no data line
    of theirs arrived. ``after_load`` is called with the load's number whenever one has finished.
    """
    IJ.ensure_tables(wh)
    # The file's content is not selected here, so this stream only finds the files.
    arrivals = (
        _file_stream(spark).format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", FILES_PER_LOAD)
        .load(landing_dir)
        .select("path", "length")
    )

    def load(batch: DataFrame, batch_id: int) -> None:
        run = run_number(spark, batch_id)
        named = batch.withColumn("file_path", landing.recorded_path(F.col("path"), landing_dir, recorded_root))
        files = IJ.new_files(wh, named, destination).collect()
        if files:
            large = [row["path"] for row in files if row["length"] > landing.WHOLE_BYTES]
            lines = landing.read_lines(spark, landing_dir, recorded_root, [row["path"] for row in files], large)
            IJ.write_load(wh, lines, run, current_time(load_time), data_files_only, destination)
        if after_load:
            after_load(run)

    # A task reads many small files, so where each of them lies is of no use, and listings are half as long without it.
    with setting(spark, "spark.sql.sources.ignoreDataLocality", "true"):
        return _start(arrivals.writeStream.foreachBatch(load), checkpoint, every)


def _checkpoint_for(wh: Warehouse, landing_dir: str) -> str:
    return f"{wh.root}/_loads/{uuid.uuid5(uuid.NAMESPACE_URL, landing_dir).hex[:12]}"


def load_batch(spark: SparkSession, landing_dir: str, wh: Warehouse, load_time: dt.datetime | str | None = None,
               recorded_root: str | None = None) -> int:
    """Load every waiting file of the landing folder now; returns how many files were loaded.

    This is one pass of :func:`auto_ingest` whose checkpoint lies in the
    warehouse. Files with only a header are recorded as loaded too.
    """
    ensure_utc(spark)
    IJ.ensure_tables(wh)
    before = IJ.load_history(wh).count()
    auto_ingest(spark, landing_dir, wh, _checkpoint_for(wh, landing_dir), recorded_root, load_time, data_files_only=False)
    return IJ.load_history(wh).count() - before


def landing_to_summary(spark: SparkSession, landing_dir: str, wh: Warehouse, as_of: dt.datetime | str | None = None,
                       recorded_root: str | None = None, every: str | None = None) -> StreamingQuery:
    """Take arriving files all the way: load them, merge them into the target, rebuild the summary and report.

    All waiting files are loaded, in as many loads as it takes, before one refresh takes up the
    changes of staging, be they loaded or made by hand. With ``every`` each load is followed by a
    refresh. A refresh that an earlier process left open is done first. Without new files or
    changes nothing is written.
    """
    ensure_utc(spark)
    IJ.ensure_tables(wh)
    TJ.refresh_if_changed(wh, runs.new_number(), as_of)
    query = auto_ingest(
        spark, landing_dir, wh, _checkpoint_for(wh, landing_dir), recorded_root, as_of, every, data_files_only=False,
        after_load=(lambda run: TJ.refresh_if_changed(wh, run, as_of)) if every else None,
    )
    if not every:
        try:
            TJ.refresh_if_changed(wh, runs.new_number(), as_of)
        except Exception as err:
            raise RuntimeError(f"the files are loaded, but their refresh failed and is left to the next run: {err!r}") from err
    return query


# ---------------------------------------------------------------- gated refresh


def gated_refresh(spark: SparkSession, changes_path: str, staging: DataFrame, history: DataFrame, wh: Warehouse,
                  checkpoint: str, as_of: dt.datetime | str | None = None, every: str | None = None) -> StreamingQuery:
    """Refresh only when files of changes arrive under ``changes_path``: merge, summarise, consume, log and report.

    Each micro-batch of changes triggers one refresh with a number of its own.
    Without new changes no batch runs.
    """
    stream = _file_stream(spark).schema(_changes_schema(spark, changes_path)).parquet(changes_path)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        TJ.refresh(wh, staging, batch, history, run_number(spark, batch_id), as_of)

    return _start(stream.writeStream.foreachBatch(refresh), checkpoint, every)


CONSUME_CHANGES_SQL = "SELECT " + ", ".join(SALES_SCHEMA.fieldNames()) + " FROM pending_changes"
RUNNING_ANNUAL_SALES_STREAM_SQL = """
SELECT store_name, city, sum(sale_dollars) AS sales, CAST(year(date) AS INTEGER) AS yearly
FROM invoice_lines GROUP BY year(date), store_name, city
"""
