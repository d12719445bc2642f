"""Learned scores against held-out labels."""

from __future__ import annotations

import pytest

from decanter.llm import queries
from decanter.llm.quality_model import quality_scores
from decanter.llm.toxicity import toxicity_scores


def area(rows, label):
    """The chance that a row with label 1 scores higher than one with label 0."""
    ordered = sorted(rows, key=lambda r: r.score)
    seen = total = 0
    for r in ordered:
        seen += r[label] == 0
        total += seen * (r[label] == 1)
    ones = sum(r[label] for r in rows)
    return total / max(1, ones * (len(rows) - ones))


@pytest.mark.parametrize(("query", "label", "least"), [(queries.toxicity, "toxic", 0.93), (queries.quality, "quality", 0.85)])
def test_held_out_rows_are_told_apart(spark, sf_dir, query, label, least):
    large = sf_dir.replace("sf0.01", "sf0.1")
    labels = spark.read.parquet(f"{large}/labels.parquet")
    scored = query(spark, large)
    assert scored.count() == spark.read.parquet(f"{large}/documents.parquet").count()
    rows = scored.filter("held_out").join(labels, "doc_id").select("score", "predicted", label).collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert area(rows, label) >= least
    assert sum(r.predicted == r[label] for r in rows) >= 0.9 * len(rows)


@pytest.mark.parametrize("scores", [quality_scores, toxicity_scores])
def test_odd_rows_and_missing_labels(spark, scores):
    rows = spark.createDataFrame([(1, None, 1), (2, "", 1), (2, "", 1), (None, "a b", 1), (3, "w " * 9_000, 1)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = scores(rows, labels).collect()
    assert sorted(r.doc_id or 0 for r in got) == [0, 1, 2, 2, 3]
    assert all(0 <= r.score <= 1 for r in got)
    assert scores(rows.limit(0), labels).count() == 0
