"""Global ordering with an explicit position column.

A position over the whole result is computed without a window that has no
partition (which would pull every row into one task). Rows are range
partitioned and sorted within their partition, each row gets its index
within the partition, and a tiny table of per-partition counts (one row per
partition, so its size is bounded by the partition count, not by the data)
turns those into global offsets.

The sorted rows are checkpointed to the shared folder first, so the counts
and the indexes come from the same materialised partitions even if a task is
retried or the input is not deterministic in its order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id() puts the partition index in the upper bits and
# the row index within the partition in the lower 33 bits.
_ROW_BITS = 33


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add a 1-based position following ``order``; tied rows take tied slots in any order."""
    from decanter.session import shared_dir

    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id().cast("long"))
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_row") - F.shiftleft(F.col("_pid"), _ROW_BITS)
    return (
        ranked.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + local + F.lit(1))
        .drop("_pid", "_row", "_offset")
    )
