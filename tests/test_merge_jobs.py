"""Merge, change and load-report jobs against SQL run in DuckDB, plus small hand-built cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from decanter.operators import changes as C
from decanter.operators import merge as M
from decanter.plans import merge_jobs as J
from decanter.schemas import SALES_SCHEMA, TARGET_SCHEMA
from tests.conftest import assert_same_rows, duck

CASES = [
    (J.merge_insert_new, J.MERGE_INSERT_NEW_SQL),
    (J.merge_row_count, J.MERGE_ROW_COUNT_SQL),
    (J.merge_audit_columns, J.MERGE_AUDIT_COLUMNS_SQL),
    (J.merge_update_matched, J.MERGE_UPDATE_MATCHED_SQL),
    (J.target_upsert_rows, J.TARGET_UPSERT_SQL),
    (J.delete_where, J.DELETE_WHERE_SQL),
    (J.concat_text, J.CONCAT_TEXT_SQL),
    (J.scalar_result, J.SCALAR_RESULT_SQL),
    (J.table_changes, J.TABLE_CHANGES_SQL),
    (J.pending_change_summary, J.PENDING_CHANGE_SUMMARY_SQL),
    (J.recent_loaded_files, J.RECENT_LOADED_FILES_SQL),
    (J.recent_partial_files, J.RECENT_PARTIAL_FILES_SQL),
    (J.recent_failed_files, J.RECENT_FAILED_FILES_SQL),
    (J.run_digest, J.RUN_DIGEST_SQL),
    (J.status_report, J.STATUS_REPORT_SQL),
    (J.format_load_time_job, J.FORMAT_LOAD_TIME_SQL),
    (J.add_days_job, J.ADD_DAYS_SQL),
    (J.current_time_job, J.CURRENT_TIME_SQL),
    (J.daily_load_status, J.DAILY_LOAD_STATUS_SQL),
    (J.reloaded_files, J.RELOADED_FILES_SQL),
    (J.ingest_backlog, J.INGEST_BACKLOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), duck(tables_dir), sql)


def _rows(spark, keys, schema=SALES_SCHEMA):
    rows = []
    for k in keys:
        r = [None] * len(schema.fields)
        r[0] = k
        rows.append(tuple(r))
    return spark.createDataFrame(rows, schema)


def test_first_merge_and_rerun(spark):
    target = _rows(spark, ["A"], TARGET_SCHEMA)
    source = _rows(spark, ["A", "B", "B", None])
    inserted = M.merge_insert_new(source, target)
    assert sorted(r[0] or "" for r in inserted.collect()) == ["", "B", "B"]
    after = M.merged_target(source, target, "2024-01-01 00:00:00")
    assert after.count() == 4
    # Merging the same source again inserts only the null-key row.
    assert M.merge_row_count(source, after).first()["rows_inserted"] == 1


def test_merge_count_is_zero_when_nothing_is_new(spark):
    target = _rows(spark, ["A", "B"], TARGET_SCHEMA)
    assert M.merge_row_count(_rows(spark, ["A"]), target).first()["rows_inserted"] == 0


def test_delete_keeps_unknown_rows(spark):
    df = _rows(spark, ["A", "B", "B", None])
    kept = M.purge_key(df, "B")
    assert sorted(r[0] or "" for r in kept.collect()) == ["", "A"]


def test_changes_law_before_plus_inserts_minus_deletes(spark):
    before = _rows(spark, ["A", "B", "B", None])
    after = _rows(spark, ["A", "C", "B", None, None])
    ch = C.table_changes(before, after)
    got = sorted((r["change_action"], r[1] or "") for r in ch.collect())
    assert got == [("DELETE", "B"), ("INSERT", ""), ("INSERT", "C")]


def test_changes_expand_large_surplus(spark):
    after = spark.range(250_001).select(F.lit("K").alias("invoice_and_item_number"))
    for f in SALES_SCHEMA.fields[1:]:
        after = after.withColumn(f.name, F.lit(None).cast(f.dataType))
    ch = C.table_changes(_rows(spark, ["K"]), after)
    assert ch.count() == 250_000


def test_upsert_updates_and_inserts(spark):
    t0 = dt.datetime(2024, 1, 1)
    target = spark.createDataFrame(
        [("A",) + (None,) * 2 + ("old",) + (None,) * 20 + (t0, t0), (None,) * 24 + (t0, t0)], TARGET_SCHEMA)
    staging_schema = "invoice_and_item_number string, store_name string, loaded_at timestamp"
    staging = spark.createDataFrame(
        [("A", "new1", t0), ("A", "new2", dt.datetime(2024, 2, 1)), ("B", "b", t0), (None, "n", t0)], staging_schema)
    for f in SALES_SCHEMA.fields:
        if f.name not in staging.columns:
            staging = staging.withColumn(f.name, F.lit(None).cast(f.dataType))
    out = M.target_upsert(target, staging, "2024-03-01 00:00:00").collect()
    by_key = sorted((r[0] or "", r["store_name"] or "", r["updated_time"].month) for r in out)
    assert by_key == [("", "", 1), ("", "n", 3), ("A", "new2", 3), ("B", "b", 3)]
