"""Session settings the jobs rely on.

* All clock and calendar math is in UTC, so every job pins the session time
  zone before it builds a plan.
* Jobs that write tables, checkpoints or run logs put them under the shared
  folder the cluster names in ``spark.checkpoint.dir``. In local mode, when
  no folder is configured, a fresh temporary folder is used instead; on a
  cluster an unset folder is an error, because a machine-local folder would
  not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Tasks that list the files of one read.
LISTING_TASKS = 64
#: Bytes that a file counts for besides its own when files are dealt out to tasks.
FILE_COST = 1 << 20


def ensure_utc(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def ensure_grouped_files(spark: SparkSession) -> None:
    """Let few tasks list and read folders of many small files.

    By default Spark lists every folder or path in a task of its own, and reads some 30 files
    in one. Each task reports to Spark's driver, which then gets more reports than file names.
    """
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", LISTING_TASKS)
    spark.conf.set("spark.sql.files.openCostInBytes", FILE_COST)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints written by the jobs."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="decanter-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
