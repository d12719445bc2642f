"""Tables in the session catalog, stored as Parquet under one shared folder.

Parquet tables cannot be changed in place, so the writes the jobs need map
onto what plain Spark offers:

* **create** a table from a query: ``saveAsTable``, which refuses an
  existing table;
* **append** rows by position: ``insertInto``. :mod:`decanter.plans.runs` makes
  appends to several tables count together;
* **replace** a table in full: write the new content to a fresh version
  folder, then repoint the table with ``ALTER TABLE ... SET LOCATION``.
  Readers resolve either the old or the new folder, never a mix, and the old
  folder stays readable for queries already running.

All tables are external (they carry an explicit path), so replacing one never
deletes the files a concurrent reader may be scanning. Partitions are found from
the folders of the current version, not from entries in the catalog, so that
repointing a table moves all its partitions in the same statement.

The folder also lists the versions of its tables. Where the session catalog does
not outlive the process, a new process finds the tables again from that list.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from decanter.session import ensure_grouped_files, new_run_dir


class TableExistsError(RuntimeError):
    """Raised when a create would overwrite an existing table or partition."""


VERSIONS = "name string, path string, columns string, partitions string, saved_at timestamp"
#: Parts that a shuffle deals its rows out to at least; more than 200 would make Spark sort rows before it writes them.
SHUFFLE_PARTS = 200


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """A session setting for the duration of a statement."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if previous is None else spark.conf.set(key, previous)


def small_parts(spark: SparkSession) -> AbstractContextManager[None]:
    """Let the shuffles of a statement deal rows out to many parts, whatever ``spark.sql.shuffle.partitions`` says.

    A task that joins sorted rows holds its whole part in memory, so with few parts its memory grows
    with the tables. Adaptive execution puts small parts together again, up to a size that suits a task.
    """
    parts = max(SHUFFLE_PARTS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return setting(spark, "spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(parts))


class Warehouse:
    """A catalog database whose tables live under ``root``; the same folder always gets the same database."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()
        ensure_grouped_files(spark)
        self.database = database or f"decanter_{uuid.uuid5(uuid.NAMESPACE_URL, self.root).hex[:12]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/_catalog'")
        self._find_tables()

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse in its own folder under the shared folder."""
        return cls(spark, new_run_dir(spark, label))

    # ------------------------------------------------------------- naming

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def _version_path(self, table: str) -> str:
        path = f"{self.root}/{table}/v-{uuid.uuid4().hex[:12]}"
        self._written.add(path)
        return path

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def location(self, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").collect()
        return next(r["data_type"] for r in rows if r["col_name"] == "Location")

    def _find_tables(self) -> None:
        """Register the latest version of every table that the folder lists and the catalog lacks."""
        try:
            versions = self.spark.read.schema(VERSIONS).parquet(f"{self.root}/versions")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return
        latest = Window.partitionBy("name").orderBy(F.col("saved_at").desc())
        for row in versions.withColumn("_n", F.row_number().over(latest)).filter("_n = 1").collect():
            if not self.exists(row["name"]):
                partitions = f"PARTITIONED BY ({row['partitions']})" if row["partitions"] else ""
                with setting(self.spark, "spark.sql.hive.manageFilesourcePartitions", "false"):
                    self.spark.sql(
                        f"CREATE TABLE {self.name(row['name'])} ({row['columns']}) USING parquet {partitions} "
                        f"LOCATION '{row['path']}'"
                    )

    def _list_version(self, table: str, path: str, partition_by: list[str] | None) -> None:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.read(table).schema)
        partitions = ", ".join(f"`{c}`" for c in partition_by or [])
        row = self.spark.range(1).select(
            F.lit(table).alias("name"), F.lit(path).alias("path"), F.lit(columns).alias("columns"),
            F.lit(partitions).alias("partitions"), F.current_timestamp().alias("saved_at"),
        )
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/versions")

    # ------------------------------------------------------------- writes

    def create(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Save ``df`` as a new table; an existing table is an error and stays unchanged."""
        if self.exists(table):
            raise TableExistsError(f"table {self.name(table)} already exists")
        path = self._version_path(table)
        writer = df.write.format("parquet").option("path", path)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with setting(self.spark, "spark.sql.hive.manageFilesourcePartitions", "false"), small_parts(self.spark):
            writer.saveAsTable(self.name(table))
        self._list_version(table, path, partition_by)
        return self.read(table)

    def create_empty(self, table: str, schema: T.StructType, partition_by: list[str] | None = None) -> DataFrame:
        return self.create(table, self.spark.createDataFrame([], schema), partition_by)

    def append(self, table: str, df: DataFrame, partition: dict[str, int] | None = None) -> int:
        """Append rows, keeping duplicates; returns how many there were.

        Columns go by position. Rows for one ``partition`` go by name and take its
        values: as Spark then knows that these are constant, it need not sort the rows by them.
        """
        written = Observation()
        rows = df.observe(written, F.count(F.lit(1)).alias("rows"))
        if partition:
            rows = rows.withColumns({c: F.lit(v) for c, v in partition.items()}).select(self.read(table).columns)
        with small_parts(self.spark):
            rows.write.insertInto(self.name(table))
        self.spark.catalog.refreshTable(self.name(table))
        return written.get["rows"]

    def clear_partitions(self, table: str, column: str, values: list[int]) -> None:
        """Remove the rows of whole partitions at once, by overwriting each with no rows."""
        others = [f"CAST(NULL AS {f.dataType.simpleString()})" for f in self.read(table).schema if f.name != column]
        for value in values:
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self.name(table)} PARTITION ({column} = {value}) SELECT {', '.join(others)} WHERE false"
            )
        self.spark.catalog.refreshTable(self.name(table))

    def replace(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Replace the table's content in full with ``df``, atomically for readers.

        ``df`` may read the table itself: the new version goes to a folder of its own.
        """
        if not self.exists(table):
            return self.create(table, df, partition_by)
        path = self._version_path(table)
        writer = df.write.format("parquet").mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with small_parts(self.spark):
            writer.save(path)
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{path}'")
        self.spark.sql(f"REFRESH TABLE {self.name(table)}")
        self._list_version(table, path, partition_by)
        return self.read(table)

    def superseded_versions(self, before: dt.datetime) -> DataFrame:
        """``name`` and ``path`` of the versions that another one replaced before that time; never the current one."""
        following = F.lead("saved_at").over(Window.partitionBy("name").orderBy("saved_at"))
        versions = self.spark.read.schema(VERSIONS).parquet(f"{self.root}/versions")
        return versions.withColumn("replaced_at", following).filter(F.col("replaced_at") < F.lit(before)).select("name", "path")

    def remove_versions(self, before: dt.datetime) -> list[str]:
        """Delete those of the superseded versions that this object wrote itself; returns their paths.

        Versions of earlier processes are only listed by :meth:`superseded_versions`.
        """
        removed = []
        for row in self.superseded_versions(before).collect():
            if row["path"] in self._written:
                folder = self.spark._jvm.org.apache.hadoop.fs.Path(row["path"])
                folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
                self._written.discard(row["path"])
                removed.append(row["path"])
        return removed

    def partitions(self, table: str, column: str) -> DataFrame:
        """Distinct values of a partition column (answered from file paths, not data)."""
        return self.read(table).select(column).distinct()
