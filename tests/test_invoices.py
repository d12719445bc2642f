"""Missing invoice lines and items sold together, against SQL and on small made-up invoices."""

from __future__ import annotations

import pytest

from decanter.operators.invoices import incomplete_invoices, items_bought_together
from decanter.plans import summaries as S
from tests.conftest import assert_same_rows, duck

CASES = [(S.incomplete_invoices, S.INCOMPLETE_INVOICES_SQL), (S.items_bought_together, S.ITEMS_BOUGHT_TOGETHER_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), duck(tables_dir), sql)


def _lines(spark, rows):
    # Made-up keys and items for the test.
    return spark.createDataFrame(rows, "invoice_and_item_number string, item_number string")


def test_missing_lines_are_told_apart(spark):
    target = _lines(spark, [("A01", "1"), ("A01", "1"), ("A04", "1"), ("B01", "1"), ("C00", "1"), ("Dx1", "1"), (None, "1"), ("7", "1"), ("E01\n", "1")])
    staging = _lines(spark, [("A02", "1"), ("A05", "1"), ("F02", "1"), (None, "1")])
    assert [tuple(r) for r in incomplete_invoices(target, staging).collect()] == [("A", 5, [2, 5], [3])]
    assert incomplete_invoices(target.limit(0), staging).count() == 0


def test_pairs_count_invoices_once(spark):
    rows = [("A01", "x"), ("A02", "x"), ("A03", "y"), ("B01", "x"), ("B02", "y"), ("B03", "z"), ("C01", "w"), (None, "y"), ("B04", None)]
    got = {(r.item_number, r.other_item): (r.invoices_together, r.lift, r.rank) for r in items_bought_together(_lines(spark, rows)).collect()}
    assert got == {
        ("x", "y"): (2, 1.5, 1), ("x", "z"): (1, 1.5, 2), ("y", "x"): (2, 1.5, 1), ("y", "z"): (1, 1.5, 2),
        ("z", "x"): (1, 1.5, 1), ("z", "y"): (1, 1.5, 2),
    }
