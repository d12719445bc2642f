"""Summary and lookup jobs against the same results stated in SQL and run in DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from decanter.plans import lookups as L
from decanter.plans import summaries as S
from tests.conftest import assert_same_rows, duck

CASES = [
    (S.annual_store_sales, S.ANNUAL_STORE_SALES_SQL),
    (S.year_store_totals, S.YEAR_STORE_TOTALS_SQL),
    (S.distinct_year_totals, S.DISTINCT_YEAR_TOTALS_SQL),
    (S.monthly_store_sales, S.MONTHLY_STORE_SALES_SQL),
    (S.county_year_sales, S.COUNTY_YEAR_SALES_SQL),
    (S.category_year_sales, S.CATEGORY_YEAR_SALES_SQL),
    (S.vendor_year_sales, S.VENDOR_YEAR_SALES_SQL),
    (S.top_items_by_year, S.TOP_ITEMS_BY_YEAR_SQL),
    (S.store_rank_in_city, S.STORE_RANK_IN_CITY_SQL),
    (S.store_yoy_growth, S.STORE_YOY_GROWTH_SQL),
    (S.late_line_report, S.LATE_LINE_REPORT_SQL),
    (S.duplicate_invoice_keys, S.DUPLICATE_INVOICE_KEYS_SQL),
    (S.staging_target_reconciliation, S.STAGING_TARGET_RECONCILIATION_SQL),
    (S.store_name_conflicts, S.STORE_NAME_CONFLICTS_SQL),
    (S.store_name_history, S.STORE_NAME_HISTORY_SQL),
    (S.store_monthly_share, S.STORE_MONTHLY_SHARE_SQL),
    (S.vendor_price_drift, S.VENDOR_PRICE_DRIFT_SQL),
    (L.table_scan, L.TABLE_SCAN_SQL),
    (L.year_of, L.YEAR_OF_SQL),
    (L.filter_year, L.FILTER_YEAR_SQL),
    (L.project_columns, L.PROJECT_COLUMNS_SQL),
    (L.store_sales_lookup, L.STORE_SALES_LOOKUP_SQL),
    (L.invoice_lookup, L.INVOICE_LOOKUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), duck(tables_dir), sql)


def _order_key(row, job):
    if job is S.sort_year_sales:
        y, s = row["yearly"], row["sales"]
        return (y is None, y or 0, s is not None, -(s or 0))
    s = row["total_sales"]
    return (s is not None, -(s or 0))


@pytest.mark.parametrize("job,sql", [(S.sort_year_sales, S.SORT_YEAR_SALES_SQL),
                                     (S.sort_total_sales, S.SORT_TOTAL_SALES_SQL)])
def test_positions_follow_the_order(spark, sf_dir, job, sql):
    df = job(spark, sf_dir)
    rows = df.collect()
    assert sorted(r["position"] for r in rows) == list(range(1, len(rows) + 1))
    # Rows come back in position order, and positions never contradict the sort keys.
    assert [r["position"] for r in rows] == sorted(r["position"] for r in rows)
    keys = [_order_key(r, job) for r in rows]
    assert keys == sorted(keys)
    # Apart from the position, the rows are those of the SQL statement.
    assert_same_rows(df.drop("position"), duck(sf_dir), f"SELECT * EXCLUDE (position) FROM ({sql})")


def test_year_filter_reaches_the_scan(spark, sf_dir):
    plan = S.year_store_totals(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date," in plan


def test_approx_distinct_items_within_five_percent(spark, sf_dir):
    got = {r["county"]: r["approx_items"] for r in S.approx_distinct_items_by_county(spark, sf_dir).collect()}
    exact = {r[0]: r[1] for r in duck(sf_dir).execute(
        "SELECT county, count(DISTINCT item_number) FROM target_lines GROUP BY 1").fetchall()}
    assert got.keys() == exact.keys()
    for county, n in exact.items():
        assert abs(got[county] - n) <= 0.05 * n, (county, got[county], n)


def test_quantiles_within_rank_bound(spark, sf_dir):
    df = S.sale_dollars_quantiles_by_year(spark, sf_dir)
    con = duck(sf_dir)
    for r in df.collect():
        vals = sorted(v for (v,) in con.execute(
            "SELECT sale_dollars FROM target_lines WHERE year(date) = ? AND sale_dollars IS NOT NULL",
            [r["yearly"]]).fetchall())
        n = len(vals)
        assert r["lines"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[name]]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks), (r["yearly"], name)


def test_duplicate_versions_tell_nulls_apart(spark):
    # Two versions of one key that differ only in which column is null.
    from decanter.operators.analytics import duplicate_invoice_keys
    from decanter.schemas import STAGING_SCHEMA
    import datetime as dt

    base = {f.name: None for f in STAGING_SCHEMA.fields}
    a = dict(base, invoice_and_item_number="K", store_name="X", loaded_at=dt.datetime(2024, 1, 1))
    b = dict(base, invoice_and_item_number="K", city="X", loaded_at=dt.datetime(2024, 1, 2))
    c = dict(a, loaded_at=dt.datetime(2024, 1, 3))
    rows = [tuple(r[f.name] for f in STAGING_SCHEMA.fields) for r in (a, b, c)]
    df = spark.createDataFrame(rows, STAGING_SCHEMA)
    out = duplicate_invoice_keys(df).collect()
    assert [(r["rows"], r["versions"]) for r in out] == [(3, 2)]


def test_sort_handles_null_years_and_sales(spark):
    from decanter.operators.analytics import sort_year_sales

    rows = [("A", "N", 30.75, 2021), ("B", "N", 40.0, 2021), ("A", "S", 5.0, 2021),
            ("G", None, None, 2022), ("B", "N", 60.0, 2022), ("B", "N", 7.0, None)]
    df = spark.createDataFrame(rows, "store_name string, city string, sales double, yearly int")
    out = [(r["store_name"], r["city"], r["position"]) for r in sort_year_sales(df).orderBy("position").collect()]
    assert out == [("B", "N", 1), ("A", "N", 2), ("A", "S", 3), ("G", None, 4), ("B", "N", 5), ("B", "N", 6)]
    assert sort_year_sales(df).filter(F.col("yearly").isNull()).first()["position"] == 6
