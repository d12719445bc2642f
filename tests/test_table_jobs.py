"""Table-writing and streaming jobs: results against SQL, refusals, and restarts."""

from __future__ import annotations

import pytest

from decanter.operators import analytics as A
from decanter.plans import table_jobs as TJ
from decanter.plans.warehouse import TableExistsError, Warehouse
from decanter.sources import tables
from decanter.streaming import jobs as SJ
from tests.conftest import assert_same_rows, duck

CASES = [
    (TJ.create_table_as, TJ.CREATE_TABLE_AS_SQL),
    (TJ.yearly_store_tables, TJ.YEARLY_STORE_TABLES_SQL),
    (TJ.year_results, TJ.YEAR_RESULTS_SQL),
    (TJ.insert_select, TJ.INSERT_SELECT_SQL),
    (TJ.fan_out_batch_job, TJ.FAN_OUT_BATCH_SQL),
    (SJ.consume_changes_job, SJ.CONSUME_CHANGES_SQL),
    (SJ.running_annual_sales_job, SJ.RUNNING_ANNUAL_SALES_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), duck(tables_dir), sql)


def test_create_refuses_existing_table(spark, small_dir):
    wh = Warehouse.fresh(spark, "t-create")
    totals = A.year_store_totals(tables.staging(spark, small_dir), 2019)
    wh.create("sales_2019", totals)
    before = wh.read("sales_2019").count()
    with pytest.raises(TableExistsError):
        wh.create("sales_2019", totals.union(totals))
    assert wh.read("sales_2019").count() == before


def test_yearly_tables_refuse_an_existing_year(spark, small_dir):
    wh = Warehouse.fresh(spark, "t-yearly")
    staging = tables.staging(spark, small_dir)
    TJ.materialize_yearly_tables(wh, staging, [2022])
    with pytest.raises(TableExistsError):
        TJ.materialize_yearly_tables(wh, staging, [2022, 2023])
    TJ.materialize_yearly_tables(wh, staging, [2023])
    assert {r["yearly"] for r in wh.read("yearly_sales").select("yearly").distinct().collect()} == {2022, 2023}


def test_replace_swaps_the_whole_table(spark, small_dir):
    wh = Warehouse.fresh(spark, "t-replace")
    wh.create("t", spark.range(10))
    old = wh.location("t")
    wh.replace("t", spark.range(3))
    assert wh.read("t").count() == 3 and wh.location("t") != old


def test_year_results_is_ordered(spark, small_dir):
    rows = TJ.year_results(spark, small_dir, 2023).collect()
    sales = [r["total_sales"] for r in rows if r["total_sales"] is not None]
    assert sales == sorted(sales, reverse=True)
