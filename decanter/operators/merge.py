"""Merging staging lines into the target by invoice line key.

The merge follows SQL ``MERGE ... WHEN NOT MATCHED THEN INSERT`` on the key:

* a staging row is new when its key is null or equals no target key exactly;
* every new row is inserted, repeats and shared new keys included: nothing is
  deduplicated silently;
* target rows are never changed by the insert-only merge.

Plan shape. One scan of the source is anti-joined with the bare key column of
the target. An anti join keeps null keys by itself, and adaptive execution
splits a key that holds a large share of the source over several tasks. It
could not do that if the target's keys were made distinct first. The join sorts and
merges: judged by their compressed files, millions of keys look small enough to broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decanter.functions.columns import current_time
from decanter.schemas import KEY, SALES_COLUMNS, TARGET_COLUMNS

#: What a later delivery of a line may correct.
AMOUNTS = ["bottles_sold", "sale_dollars", "volume_sold_liters", "volume_sold_gallons"]
#: What a store number or an item number says about a line.
ATTRIBUTES = {
    "store_number": ["city", "county_number", "county"],
    "item_number": ["category", "category_name", "vendor_number", "vendor_name"],
}


def _as_of(as_of: dt.datetime | str | None) -> Column:
    return current_time(as_of)


def merge_insert_new(source: DataFrame, target: DataFrame, key: str = KEY) -> DataFrame:
    """The source rows a merge inserts, as a multiset of the 24 sales columns."""
    return source.select(*SALES_COLUMNS).join(target.select(key).hint("merge"), key, "left_anti").select(*SALES_COLUMNS)


def merge_row_count(source: DataFrame, target: DataFrame, key: str = KEY) -> DataFrame:
    """One row: how many rows the merge inserts (0 when none)."""
    return merge_insert_new(source, target, key).agg(F.count(F.lit(1)).alias("rows_inserted"))


def with_audit(rows: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Stamp created and updated time with the run time."""
    t = _as_of(as_of)
    return rows.select(*SALES_COLUMNS, t.alias("created_time"), t.alias("updated_time"))


def merge_audit_columns(source: DataFrame, target: DataFrame, as_of=None, key: str = KEY) -> DataFrame:
    """The inserted rows with both audit columns set to the run time."""
    return with_audit(merge_insert_new(source, target, key), as_of)


def merged_target(source: DataFrame, target: DataFrame, as_of=None, key: str = KEY) -> DataFrame:
    """The whole target after an insert-only merge: old rows unchanged plus stamped new rows."""
    return target.select(*TARGET_COLUMNS).unionByName(merge_audit_columns(source, target, as_of, key))


def latest_per_key(staging: DataFrame, key: str = KEY) -> DataFrame:
    """One staging row per non-null key: the latest ``loaded_at``.

    Ties go to the greatest store name, with null lowest, then to the greatest
    remaining columns, so the choice is deterministic. ``max`` over a struct
    is an ordinary aggregate, so it runs partially on each executor.
    """
    rest = [c for c in SALES_COLUMNS if c not in (key, "store_name")]
    pick = F.max(F.struct("loaded_at", "store_name", *rest)).alias("_latest")
    return (
        staging.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(pick)
        .select(*[F.col(key)] + [F.col(f"_latest.{c}").alias(c) for c in SALES_COLUMNS if c != key])
        .select(*SALES_COLUMNS)
    )


def merge_update_matched(target: DataFrame, staging: DataFrame, as_of=None, key: str = KEY) -> DataFrame:
    """Copy the latest staging store name onto matching target rows and stamp their update time.

    Every other column and every unmatched row stays as it is; nothing is
    inserted. Several target rows with one key are all updated.
    """
    t = _as_of(as_of)
    latest = F.max(F.struct("loaded_at", "store_name"))["store_name"]
    updates = (
        staging.filter(F.col(key).isNotNull()).groupBy(key)
        .agg(latest.alias("_new_name")).withColumn("_matched", F.lit(True))
    )
    keyed = target.filter(F.col(key).isNotNull()).join(updates, key, "left")
    updated = keyed.select(
        *[
            F.when(F.col("_matched"), F.col("_new_name")).otherwise(F.col("store_name")).alias(c)
            if c == "store_name"
            else F.when(F.col("_matched"), t).otherwise(F.col(c)).alias(c)
            if c == "updated_time"
            else F.col(c)
            for c in TARGET_COLUMNS
        ]
    )
    return updated.unionByName(target.filter(F.col(key).isNull()).select(*TARGET_COLUMNS))


def target_upsert(target: DataFrame, staging: DataFrame, as_of=None, key: str = KEY) -> DataFrame:
    """Update store names of matched keys and insert the rest, in one join.

    The staging side is the latest row per key plus every null-key row. One
    full outer join on the key gives matched rows (updated), target-only rows
    (unchanged) and staging-only rows (inserted with audit times).
    """
    t = _as_of(as_of)
    latest = latest_per_key(staging, key)
    src = latest.select(*[F.col(c).alias(f"_s_{c}") for c in SALES_COLUMNS], F.lit(True).alias("_in_source"))
    tgt = target.filter(F.col(key).isNotNull()).select(*TARGET_COLUMNS, F.lit(True).alias("_in_target"))
    joined = tgt.join(src, tgt[key] == src[f"_s_{key}"], "full_outer")
    in_t, in_s = F.col("_in_target").isNotNull(), F.col("_in_source").isNotNull()

    def pick(c: str) -> Column:
        if c == "store_name":
            return F.when(in_s, F.col("_s_store_name")).otherwise(F.col(c))
        if c == "created_time":
            return F.when(in_t, F.col(c)).otherwise(t)
        if c == "updated_time":
            return F.when(in_s, t).otherwise(F.col(c))
        return F.when(in_t, F.col(c)).otherwise(F.col(f"_s_{c}"))

    merged = joined.select(*[pick(c).alias(c) for c in TARGET_COLUMNS])
    null_target = target.filter(F.col(key).isNull()).select(*TARGET_COLUMNS)
    null_source = with_audit(staging.filter(F.col(key).isNull()), as_of)
    return merged.unionByName(null_target).unionByName(null_source)


def restated(target: DataFrame, staging: DataFrame, as_of=None, key: str = KEY) -> DataFrame:
    """``target`` with the amounts of each key's latest delivery, their old ``published_dollars``, and whether a row was ``corrected``.

    The latest delivery has the latest ``loaded_at``, then the greatest sale
    dollars. An amount that it lacks stays as it is, and so does a row whose key is null
    or not in staging. Corrected rows are stamped with the run time.
    """
    newest = F.max(F.struct("loaded_at", "sale_dollars", *[c for c in AMOUNTS if c != "sale_dollars"])).alias("_newest")
    latest = staging.filter(F.col(key).isNotNull()).groupBy(key).agg(newest)
    amounts = {c: F.coalesce(F.col("_newest")[c], F.col(c)) for c in AMOUNTS}
    corrected = F.lit(False)
    for name, value in amounts.items():
        corrected = corrected | ~value.eqNullSafe(F.col(name))
    joined = target.join(latest, key, "left").withColumn("corrected", corrected)
    changed = amounts | {"updated_time": F.when(F.col("corrected"), _as_of(as_of)).otherwise(F.col("updated_time"))}
    return joined.select(
        *[changed[c].alias(c) if c in changed else F.col(c) for c in target.columns],
        F.col("sale_dollars").alias("published_dollars"), "corrected",
    )


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is not true: rows where it is unknown (null) stay."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def purge_key(df: DataFrame, key_value: str, key: str = KEY) -> DataFrame:
    """Rows whose key is not ``key_value``; null keys stay."""
    return delete_where(df, F.col(key) == F.lit(key_value))



def first_deliveries(staging: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """A target with every keyed line once, as it was first delivered; lines without a key all stay.

    Of deliveries at the same time the greatest row counts, column by column. The
    greatest row is kept inside tasks first, so a line that came very often is no burden.
    """
    earliest = F.max(F.struct((-F.unix_micros("loaded_at")).alias("age"), *SALES_COLUMNS)).alias("line")
    keyed = staging.filter(F.col(KEY).isNotNull()).groupBy(F.col(KEY).alias("same_key")).agg(earliest)
    rows = keyed.select(*[F.col("line")[c].alias(c) for c in SALES_COLUMNS]).union(staging.filter(F.col(KEY).isNull()).select(*SALES_COLUMNS))
    return rows.select("*", _as_of(as_of).alias("created_time"), _as_of(as_of).alias("updated_time"))


def usual_values(lines: DataFrame, number: str, columns: list[str]) -> DataFrame:
    """For each ``number``, the most frequent value of every column, as ``usual_<column>``; ties go to the smallest."""
    counts = lines.filter(F.col(number).isNotNull()).groupBy(number, *columns).agg(F.count("*").alias("n"))
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])).alias("held")
    sums = counts.select(number, "n", values).filter("held.value IS NOT NULL").groupBy(number, "held").agg(F.sum("n").alias("n"))
    best = F.struct((-F.col("n")).alias("n"), F.col("held.value").alias("value"))
    return sums.groupBy(number).agg(
        *[F.min(F.when(F.col("held.column") == c, best))["value"].alias(f"usual_{c}") for c in columns]
    )


def backfilled(rows: DataFrame, usual: dict[str, DataFrame], as_of: dt.datetime | str | None = None) -> DataFrame:
    """``rows`` with missing store and item attributes taken from the usual values of each number, and ``filled``.

    ``filled`` tells whether a row changed; such rows get a new ``updated_time``. Values
    that are there never change, empty text included.
    """
    joined = rows
    for number, values in usual.items():
        joined = joined.join(values, number, "left")
    attributes = [c for columns in ATTRIBUTES.values() for c in columns]
    filled = F.lit(False)
    for c in attributes:
        filled = filled | (F.col(c).isNull() & F.col(f"usual_{c}").isNotNull())
    new = {c: F.coalesce(c, f"usual_{c}") for c in attributes}
    new["updated_time"] = F.when(filled, _as_of(as_of)).otherwise(F.col("updated_time"))
    return joined.select(*[new.get(c, F.col(c)).alias(c) for c in rows.columns], filled.alias("filled"))
