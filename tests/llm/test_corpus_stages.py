"""Each stage of the corpus pipeline on tables whose ids are repeated or missing."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from decanter.llm import queries
from decanter.llm.row_keys import with_row_keys

SCHEMA = "doc_id long, text string, n_chars long"


def prose(seed, size=120):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("etaoinsr") for _ in range(pick.randrange(2, 9))) for _ in range(size))


@pytest.fixture
def stage(spark, tmp_path):
    """Applies a stage to rows of id and text, and counts the rows that it keeps."""
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    def run(keep, rows):
        table = spark.createDataFrame([(i, t, len(t)) for i, t in rows], SCHEMA)
        left = keep(spark, table, str(tmp_path))
        assert left.columns == table.columns
        return Counter((r.doc_id, r.text) for r in left.collect())

    return run


def test_quality_is_judged_row_by_row(stage):
    rows = [(1, prose(1)), (1, "too short"), (None, prose(2)), (None, "short too"), (2, prose(3))]
    assert stage(queries.keep_good_quality, rows) == Counter([rows[0], rows[2], rows[4]])


def test_one_row_of_equal_texts_stays(stage):
    a, b, c, d = map(prose, range(4))
    rows = [(1, a), (1, a), (1, b), (2, b), (None, c), (None, c), (3, d), (None, d + " ")]
    assert stage(queries.keep_one_of_equal_texts, rows) == Counter([(1, a), (1, b), (None, c), (None, d + " ")])


def test_one_row_of_similar_texts_stays(stage):
    a, b, c, d = map(prose, range(4))
    rows = [(5, a), (5, a + " end"), (5, b), (4, b + " end"), (None, c), (None, c), (None, d), (6, d + " end")]
    assert stage(queries.keep_one_of_similar_texts, rows) == Counter([(5, a), (4, b + " end"), (None, c), (6, d + " end")])


def test_rows_with_equal_or_no_ids_lose_repeated_passages(stage):
    a, b = prose(1), prose(2)
    left = stage(queries.drop_repeated_passages, [(1, a), (1, a), (None, b), (None, b), (2, prose(3))])
    assert left == Counter([(1, a), (None, b), (2, prose(3))])


def test_all_stages_pack_each_text_once(spark, tmp_path):
    a, b, c = map(prose, range(3))
    rows = [(1, a), (1, a), (1, "too short"), (None, b), (None, b), (None, "short too"), (2, c)]
    spark.createDataFrame([(i, t, len(t)) for i, t in rows], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).filter("start = 0").collect()
    assert Counter(r.doc_id for r in pieces) == Counter([1, None, 2])


def test_every_duplicate_is_listed_once_with_one_kept(spark, tmp_path):
    rows = [(1, "a b"), (1, "ab"), (1, "ab"), (2, "x"), (None, "x  "), (3, "x"), (None, "y"), (4, "z"), (4, "z")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = Counter(tuple(r)[:4] for r in queries.exact_duplicates(spark, str(tmp_path)).collect())
    assert got == Counter([
        (1, 1, 3, True), (1, 1, 3, False), (1, 1, 3, False),
        (2, None, 3, False), (None, None, 3, True), (3, None, 3, False),
        (None, None, 1, True), (4, 4, 2, True), (4, 4, 2, False),
    ])


def test_keys_follow_ids_and_stay_the_same(spark):
    rows = spark.createDataFrame([(i % 40 or None, str(i)) for i in range(400)], "doc_id long, text string")
    keyed = with_row_keys(rows.repartition(7))
    first = {r.text: (r._key, r.doc_id) for r in keyed.collect()}
    assert len(first) == len({key for key, _ in first.values()}) == 400
    assert [i for _, i in sorted(first.values(), key=lambda x: x[0])] == [i for i in range(1, 40) for _ in range(10)] + [None] * 10
    assert {r.text: (r._key, r.doc_id) for r in keyed.repartition(3).collect()} == first


@pytest.mark.parametrize("keep", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_columns_of_any_name_pass_through(spark, tmp_path, keep):
    names = ["_key", "_bits", "_bucket", "_maybe", "_first", "n_removed", "row", "kept", "label", "doc", "words"]
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = [(i, prose(i % 3), 7, *[f"{c}{i}" for c in names]) for i in range(3)]
    table = spark.createDataFrame(rows, ", ".join([SCHEMA, *(f"{c} string" for c in names)]))
    left = keep(spark, table, str(tmp_path))
    assert left.columns == table.columns
    assert sorted(tuple(r)[3:] for r in left.collect()) == sorted(r[3:] for r in rows)
