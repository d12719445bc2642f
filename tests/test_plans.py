"""Physical plans: column pruning, pushed filters, partial aggregation, and no Python evaluation."""

from __future__ import annotations

import contextlib

import pytest
from pyspark.sql import functions as F

from decanter.operators.stores import sales_line_anomalies
from decanter.plans import lookups as L
from decanter.plans import merge_jobs as J
from decanter.plans import summaries as S
from decanter.plans.warehouse import setting


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [S.annual_store_sales, S.year_store_totals, S.monthly_store_sales, S.top_items_by_year,
        S.store_yoy_growth, S.duplicate_invoice_keys, S.staging_target_reconciliation,
        S.sale_dollars_quantiles_by_year, S.late_line_report, J.merge_insert_new, J.merge_update_matched,
        J.target_upsert_rows, J.table_changes, J.status_report, J.ingest_backlog, L.store_sales_lookup]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_annual_summary_reads_four_columns(spark, sf_dir):
    plan = _plan(S.annual_store_sales(spark, sf_dir))
    assert "ReadSchema: struct<date:date,store_name:string,city:string,sale_dollars:double>" in plan
    assert "partial_sum" in plan


def test_merge_reads_only_the_target_key(spark, sf_dir):
    plan = _plan(J.merge_insert_new(spark, sf_dir))
    assert "ReadSchema: struct<invoice_and_item_number:string>" in plan
    assert "LeftAnti" in plan


def test_store_lookup_pushes_the_name(spark, sf_dir):
    plan = _plan(L.store_sales_lookup(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(store_name), EqualTo(store_name," in plan


def test_median_prices_leave_tasks_as_counts(spark, sf_dir):
    """The lines of an item are never gathered: what is shuffled first are partial counts for each price."""
    plan = _plan(S.vendor_price_drift(spark, sf_dir))
    first_exchange = plan[plan.rindex("Exchange"):]
    assert "partial_count" in first_exchange and "state_bottle_retail" in first_exchange


def test_lines_meet_usual_prices_in_one_join_that_can_be_split(spark, sf_dir):
    """A store and item with most of the lines: adaptive execution deals them over several tasks."""
    big = S.tables.staging(spark, sf_dir).withColumns({"store_number": F.lit("1"), "item_number": F.lit("1")})
    small = {"autoBroadcastJoinThreshold": "-1", "adaptive.advisoryPartitionSizeInBytes": "64k",
             "adaptive.autoBroadcastJoinThreshold": "-1", "adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k"}
    with contextlib.ExitStack() as stack:
        for name, value in small.items():
            stack.enter_context(setting(spark, f"spark.sql.{name}", value))
        flagged = sales_line_anomalies(big.union(S.tables.staging(spark, sf_dir)))
        flagged.collect()
        assert "SortMergeJoin(skew=true)" in _plan(flagged)
