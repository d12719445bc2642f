"""Changes between two snapshots of a sales table, and summaries of pending changes.

A snapshot is a bag of rows. The net change is the multiset difference both
ways: each copy a row has in *after* beyond its copies in *before* is an
``INSERT``; each surplus copy in *before* is a ``DELETE``. An update shows as
one of each. Rows compare on all 24 sales columns with nulls equal to nulls.

Plan shape: both snapshots are tagged +1 / -1 and grouped once on the full
row, with partial aggregation, so a row repeated many times collapses to one
count per partition before the shuffle. The surplus is then expanded back
into rows in bounded chunks, so even a row with a huge surplus never builds
one huge array in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.schemas import KEY, SALES_COLUMNS

# Rows expanded per generated array when a surplus count is turned back into rows.
_CHUNK = 100_000


def _repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times without materialising more than one chunk per row."""
    n = F.col(count_col)
    chunked = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / _CHUNK))))
    size = F.least(F.lit(_CHUNK).cast("long"), n - F.col("_chunk") * _CHUNK)
    return (
        chunked.withColumn("_one", F.explode(F.array_repeat(F.lit(1), size.cast("int"))))
        .drop("_chunk", "_one", count_col)
    )


def table_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Net inserted and deleted rows between two snapshots: ``change_action`` plus the sales columns."""
    inserts, deletes = after.withColumn("change_action", F.lit("INSERT")), before.withColumn("change_action", F.lit("DELETE"))
    columns = ["change_action", *SALES_COLUMNS]
    return net_changes(inserts.select(columns).union(deletes.select(columns)))


def net_changes(changes: DataFrame) -> DataFrame:
    """What remains of recorded inserts and deletes: a row that was added and deleted leaves no trace."""
    tagged = changes.select(*SALES_COLUMNS, F.when(F.col("change_action") == "INSERT", 1).otherwise(-1).alias("_d"))
    net = tagged.groupBy(*SALES_COLUMNS).agg(F.sum("_d").alias("_net")).filter(F.col("_net") != 0)
    rows = net.select(
        F.when(F.col("_net") > 0, F.lit("INSERT")).otherwise(F.lit("DELETE")).alias("change_action"),
        *SALES_COLUMNS,
        F.abs(F.col("_net")).alias("_copies"),
    )
    return _repeat_rows(rows, "_copies")


def pending_change_summary(changes: DataFrame) -> DataFrame:
    """Per action and update flag: rows, distinct keys, first and last change time."""
    return changes.groupBy("change_action", "is_update").agg(
        F.count(F.lit(1)).alias("change_rows"),
        F.count_distinct(KEY).alias("keys"),
        F.min("change_time").alias("first_change_time"),
        F.max("change_time").alias("last_change_time"),
    )


def change_data(changes: DataFrame) -> DataFrame:
    """The 24 sales columns of change rows, inserts and deletes alike."""
    return changes.select(*SALES_COLUMNS)
