"""Exact duplicate groups against a dictionary of normalised texts."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from decanter.llm import queries
from decanter.llm.exact_dedup import duplicate_groups
from decanter.llm.sieve import without_ids

SCHEMA = "doc_id long, text string, _id string, keep_id int"


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    return {
        (doc_id, min(members)[3], len(members), hashlib.sha256(bare.encode()).hexdigest())
        for bare, members in groups.items() if len(members) > 1
        for *_, doc_id in members
    }


def test_groups_match_brute_force(spark):
    long_text = "one long text " * 20_000
    rows = [
        (1, "a b c", "x", 1), (2, "abc", "x", 1), (3, "a\tb\nc", "x", 1), (4, None, None, None), (5, "", None, None),
        (6, " \r\n", None, 3), (7, "abd", "x", 1), (8, "é è", "x", 1), (9, "éè", "x", 1), (10, "a bc", "x", 1),
        (11, long_text, "x", 1), (12, long_text + "!", "x", 1), (13, long_text + " ", "x", 1), (None, "abc", "x", 1),
        (14, "same", "x", 1), (14, "same", "x", 1),
    ] + [(100 + k, "copied everywhere", "y", 2) for k in range(300)]
    got = duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in got} == expected(rows)


def test_empty_table(spark):
    assert duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_query_returns_every_document(spark, sf_dir):
    documents = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()]
    groups = {r[0]: r for r in expected(documents)}
    for r in queries.exact_duplicates(spark, sf_dir).collect():
        doc_id, keep_id, size, _ = groups.pop(r.doc_id, (r.doc_id, r.doc_id, 1, None))
        assert (r.keep_id, r.group_size, r.kept) == (keep_id, size, doc_id == keep_id)
    assert not groups


def test_without_ids_keeps_null_ids_and_repeats(spark):
    rows = spark.createDataFrame([(k % 50, str(k)) for k in range(100)] + [(None, "n")], "doc_id long, text string")
    ids = spark.createDataFrame([(k,) for k in range(0, 50, 2)], "gone long")
    left = without_ids(rows, ids, "doc_id")
    assert left.columns == rows.columns
    assert sorted(r.text for r in left.collect()) == sorted([str(k) for k in range(100) if k % 2] + ["n"])
