"""Cutting repeated passages against a dictionary of all windows."""

from __future__ import annotations

import hashlib
import random
import re

from decanter.llm import queries
from decanter.llm.passages import without_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, window):
    """Per row: the kept words and the number of those removed."""
    last = 1 << 63
    first: dict[tuple[str, ...], int] = {}
    words = [WORD.findall(text or "") for _, text in rows]
    for (doc_id, _), ws in zip(rows, words, strict=True):
        for i in range(len(ws) - window + 1):
            key = tuple(ws[i : i + window])
            first[key] = min(first.get(key, last), last if doc_id is None else doc_id)
    found = []
    for (doc_id, _), ws in zip(rows, words, strict=True):
        gone = set()
        for i in range(len(ws) - window + 1):
            if first[tuple(ws[i : i + window])] < (last if doc_id is None else doc_id):
                gone.update(range(i, i + window))
        found.append(([w for i, w in enumerate(ws) if i not in gone], len(gone)))
    return found


def test_cuts_match_brute_force(spark):
    pick = random.Random(11)
    shared = [[pick.choice("abcdefgh") + str(pick.randrange(99)) for _ in range(pick.randrange(4, 30))] for _ in range(12)]
    rows = [(0, None), (1, ""), (2, "  \n"), (3, "a " * 4_000), (4, "b " + "a " * 500), (None, "a " * 30), (None, "z " * 30)]
    for doc_id in range(5, 400):
        parts = [pick.choice(shared) if pick.random() < 0.5 else [str(pick.random())] * pick.randrange(1, 4) for _ in range(pick.randrange(8))]
        rows.append((doc_id, pick.choice(["", " "]) + pick.choice([" ", "\n", " \t"]).join(w for p in parts for w in p)))
    rows += [(399, " ".join(shared[0])), (7, " ".join(shared[1] + shared[2]))]
    table = spark.createDataFrame([(i, t, n, "é") for n, (i, t) in enumerate(rows)], "doc_id long, text string, doc int, found string")
    got = {r.doc: r for r in without_repeats(table, window=10).collect()}
    assert len(got) == len(rows)
    for n, ((doc_id, text), (kept, n_removed)) in enumerate(zip(rows, expected(rows, 10), strict=True)):
        assert (got[n].doc_id, got[n].n_removed, got[n].found) == (doc_id, n_removed, "é")
        assert WORD.findall(got[n].text or "") == kept
        assert n_removed or got[n].text == text


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_query_matches_brute_force(spark, sf_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: tuple(r)[1:] for r in queries.repeated_passages(spark, sf_dir).collect()}
    for (doc_id, _), (kept, n_removed) in zip(rows, expected(rows, 50), strict=True):
        digest = hashlib.sha256(" ".join(kept).encode()).hexdigest()
        assert got[doc_id] == (len(kept) + n_removed, n_removed, digest)
