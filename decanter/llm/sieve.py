"""Dropping or finding rows by key without shuffling the rows themselves.

A set of keys, however large, is folded into a bitmap of fixed size (16 MB at
most), which is safe to broadcast. A row whose bit is clear is surely not in
the set. The few rows whose bit is set, true members and accidental ones, get
an exact test. When a set is so large that most bits are set, more rows take
the exact path; the result is the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 27


def _slot(keys: list[Column]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(SLOTS))


def bitmap_of(keys: DataFrame) -> DataFrame:
    """The rows of ``keys`` as a bitmap: at most 4,097 rows of 4 KB."""
    slot = _slot([F.col(c) for c in keys.columns])
    return keys.groupBy(F.bitmap_bucket_number(slot).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_bits")
    )


def with_maybe(rows: DataFrame, bitmap: DataFrame, *keys: Column) -> DataFrame:
    """``rows`` with a boolean ``_maybe``: false only where the key is surely not in the set."""
    slot = _slot(list(keys))
    position = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.pmod(F.floor(byte / F.pow(F.lit(2), F.pmod(position, F.lit(8)))), F.lit(2)) == 1
    return (
        rows.withColumn("_bucket", F.bitmap_bucket_number(slot))
        .join(F.broadcast(bitmap), "_bucket", "left")
        .withColumn("_maybe", F.coalesce(is_set, F.lit(False)))
        .drop("_bucket", "_bits")
    )


def without_ids(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Rows of ``rows`` whose id is not in the one-column ``ids``; rows with a null id stay."""
    ids = ids.select(F.col(ids.columns[0]).alias(id_col))
    tested = with_maybe(rows, bitmap_of(ids), F.col(id_col))
    clear = tested.filter(~F.col("_maybe"))
    unsure = tested.filter("_maybe").join(ids, id_col, "left_anti")
    return clear.select(rows.columns).union(unsure.select(rows.columns))


def ids_apart(ids: DataFrame, every: DataFrame, id_col: str) -> DataFrame:
    """Those of ``ids`` that share their bit with no other id of ``every``: a clear or set bit tells their rows from all others.

    Both have ``id_col`` only. Where it does no harm if a few rows with an id of ``ids`` stay, a
    bitmap of the result drops the others without an exact test, so that no row has to move.
    """
    unsure = with_maybe(every, bitmap_of(ids), F.col(id_col)).filter("_maybe").select(id_col)
    taken = unsure.join(ids, id_col, "left_anti").select(_slot([F.col(id_col)]).alias("_slot"))
    return ids.withColumn("_slot", _slot([F.col(id_col)])).join(taken, "_slot", "left_anti").select(id_col)
