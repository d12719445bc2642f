"""Store entity resolution, forecasts and anomaly flags against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

from decanter.functions.columns import normalized_name
from decanter.operators.stores import forecast_next_month, sales_line_anomalies, store_entities, store_name_history
from decanter.plans import summaries as S
from decanter.schemas import STAGING_SCHEMA
from tests.conftest import duck


def _norm(name):
    return " ".join(name.split(" ")).strip(" ").upper() if name is not None else None


def _components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for store, name in pairs:
        if name is None:
            continue
        if name in first:
            a, b = find(store), find(first[name])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[name] = store
    return {n: min((m for m in nodes if find(m) == find(n))) for n in nodes}


def _staging(spark, rows):
    # Made-up sale lines for the test: (store_number, store_name) plus amounts.
    full = []
    for i, r in enumerate(rows):
        d = {f.name: None for f in STAGING_SCHEMA.fields}
        d.update(r)
        d.setdefault("invoice_and_item_number", f"K{i}")
        d.setdefault("loaded_at", dt.datetime(2024, 1, 1))
        full.append(tuple(d[f.name] for f in STAGING_SCHEMA.fields))
    return spark.createDataFrame(full, STAGING_SCHEMA)


def test_entities_follow_chains_of_names(spark):
    rows = [("10", "A"), ("2", "a "), ("3", "B"), ("3", "A"), ("4", "C"), ("5", "C"), ("6", None), ("7", "D  X"),
            ("8", "d x"), (None, "A")]
    df = _staging(spark, [{"store_number": s, "store_name": n} for s, n in rows])
    got = {r["store_number"]: r["entity"] for r in store_entities(df).collect()}
    assert got == {"10": "10", "2": "10", "3": "10", "4": "4", "5": "4", "6": "6", "7": "7", "8": "7"}


def test_entities_match_union_find_on_staging(spark, sf_dir):
    con = duck(sf_dir)
    pairs = con.execute("SELECT DISTINCT store_number, store_name FROM invoice_lines "
                        "WHERE store_number IS NOT NULL").fetchall()
    nodes = sorted({s for s, _ in pairs})
    want = _components([(s, _norm(n)) for s, n in pairs], nodes)
    got = {r["store_number"]: r["entity"] for r in S.store_entity_resolution(spark, sf_dir).collect()}
    assert got == want


def test_normalized_name_rule(spark):
    df = spark.createDataFrame([(" a  b ",), ("A B",)], "n string")
    assert {r[0] for r in df.select(normalized_name("n")).collect()} == {"A B"}


def test_forecast_matches_least_squares(spark):
    rows = []
    months = [(2023, 1, 100.0), (2023, 2, 120.0), (2023, 4, 160.0)]
    for y, m, v in months:
        rows.append({"store_number": "S", "date": dt.date(y, m, 5), "sale_dollars": v})
    rows.append({"store_number": "T", "date": dt.date(2023, 4, 30), "sale_dollars": 50.0})
    rows.append({"store_number": "U", "date": dt.date(2023, 1, 1), "sale_dollars": 50.0})
    out = {r["store_number"]: r for r in forecast_next_month(_staging(spark, rows)).collect()}
    x = np.array([-3.0, -2.0, -1.0, 0.0])
    y = np.array([100.0, 120.0, 0.0, 160.0])
    slope, intercept = np.polyfit(x, y, 1)
    assert math.isclose(out["S"]["forecast_sales"], max(intercept + slope, 0.0), rel_tol=1e-9)
    assert out["S"]["forecast_month"] == dt.date(2023, 5, 1) and out["S"]["history_months"] == 4
    assert out["T"]["forecast_sales"] == 50.0
    assert {r["forecast_month"] for r in out.values()} == {dt.date(2023, 5, 1)}


def test_an_unfinished_month_is_the_one_forecast(spark):
    rows = [{"store_number": s, "date": dt.date(2023, m, d), "sale_dollars": v}
            for s, m, d, v in [("S", 1, 5, 10.0), ("S", 2, 3, 1.0), ("NEW", 2, 2, 5.0)]]
    out = {r["store_number"]: r for r in forecast_next_month(_staging(spark, rows)).collect()}
    assert {r["forecast_month"] for r in out.values()} == {dt.date(2023, 2, 1)}
    assert out["S"]["forecast_sales"] == 10.0 and out["NEW"]["forecast_sales"] is None


def test_a_mistyped_date_does_not_move_the_forecast(spark):
    rows = [{"store_number": s, "date": dt.date(y, 4, 30), "sale_dollars": v} for s, y, v in [("S", 2023, 10.0), ("T", 2204, 1.0)]]
    out = forecast_next_month(_staging(spark, rows), dt.datetime(2023, 5, 2)).collect()
    assert [(r["store_number"], r["forecast_month"], r["forecast_sales"]) for r in out] == [("S", dt.date(2023, 5, 1), 10.0)]


def test_forecast_job_covers_every_store(spark, sf_dir):
    stores = {r[0] for r in duck(sf_dir).execute(
        "SELECT DISTINCT store_number FROM target_lines WHERE store_number IS NOT NULL AND date IS NOT NULL").fetchall()}
    got = S.store_sales_forecast(spark, sf_dir).collect()
    assert {r["store_number"] for r in got} == stores
    assert all(r["forecast_sales"] is None or r["forecast_sales"] >= 0 for r in got)


def test_a_returning_name_opens_no_new_period(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    rows = [{"store_number": "1", "store_name": n, "loaded_at": day(d)}
            for d, n in [(1, "Old  Name "), (1, "TWIN"), (3, "new name"), (5, "OLD NAME"), (5, "NEW NAME"), (7, None)]]
    got = {(r["name"], r["valid_from"], r["valid_to"]) for r in store_name_history(_staging(spark, rows * 2)).collect()}
    assert got == {("OLD NAME", day(1), day(3)), ("TWIN", day(1), day(3)), ("NEW NAME", day(3), None)}


def test_anomalies_match_brute_force(spark):
    rows = []
    for i in range(8):
        rows.append({"store_number": "S", "item_number": "I", "bottles_sold": 2, "sale_dollars": 20.0 + i % 2})
    rows.append({"store_number": "S", "item_number": "I", "bottles_sold": 2, "sale_dollars": 400.0,
                 "invoice_and_item_number": "HIGH"})
    rows.append({"store_number": "S", "item_number": "J", "bottles_sold": -1, "sale_dollars": 5.0,
                 "invoice_and_item_number": "SIGN"})
    rows.append({"store_number": "S", "item_number": "J", "bottles_sold": None, "sale_dollars": 5.0})
    flagged = {r["invoice_and_item_number"]: r["reason"] for r in sales_line_anomalies(_staging(spark, rows)).collect()}
    prices = sorted([10.0, 10.5] * 4 + [200.0])
    median = prices[math.ceil(0.5 * len(prices)) - 1]
    dev = sorted(abs(p - median) for p in prices)
    mad = dev[math.ceil(0.5 * len(dev)) - 1]
    expect = {k: "unit_price" for k, p in [("HIGH", 200.0)] if abs(0.6745 * (p - median) / mad) > 3.5}
    expect["SIGN"] = "sign_mismatch"
    assert flagged == expect


def test_a_gross_outlier_among_equal_prices_is_flagged(spark):
    line = {"item_number": "I", "bottles_sold": 1, "sale_dollars": 10.0}
    rows = [{**line, "store_number": "S"} for _ in range(20)]
    rows += [{**line, "store_number": s, "sale_dollars": 100_000.0, "invoice_and_item_number": k}
             for s, k in [("S", "HIGH"), ("T", "ONLY LINE OF ITS STORE"), (None, "NO STORE")]]
    flagged = {r["invoice_and_item_number"] for r in sales_line_anomalies(_staging(spark, rows)).collect()}
    assert flagged == {"HIGH", "ONLY LINE OF ITS STORE", "NO STORE"}
