"""A whole number of its own for every row, also where ids are repeated or missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.session import new_run_dir


def with_row_keys(rows: DataFrame, id_col: str = "doc_id", key_col: str = "_key") -> DataFrame:
    """``rows`` with ``key_col``, in the order of the whole numbers in ``id_col``; rows without an id come last.

    Ids that are all present and different are the keys themselves. Otherwise
    the rows are sorted, numbered and written to the shared folder, so that a
    row has the same key whenever it is read. Rows with equal ids are told apart
    before they are sorted, so that many of them do not meet in one task.
    """
    unclear = rows.groupBy(id_col).count().filter((F.col("count") > 1) | F.col(id_col).isNull())
    if not unclear.take(1):
        return rows.withColumn(key_col, F.col(id_col).cast("long"))
    folder = new_run_dir(rows.sparkSession, "rows")
    numbered = (
        rows.withColumn(key_col, F.monotonically_increasing_id())
        .orderBy(F.col(id_col).asc_nulls_last(), key_col)
        .withColumn(key_col, F.monotonically_increasing_id())
    )
    numbered.write.parquet(folder)
    return rows.sparkSession.read.schema(numbered.schema).parquet(folder)
