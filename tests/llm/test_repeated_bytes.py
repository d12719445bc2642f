"""Removing repeated byte strings against a dictionary of all strings."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from decanter.llm import queries
from decanter.llm.repeated_bytes import without_repeated_bytes


def expected(texts, length):
    """Per text: its bytes, those removed, the removed runs, and what is left."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    found = []
    for d in data:
        gone = [False] * (len(d) + 1)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        found.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone, strict=False) if not g)))
    return found


def test_cuts_match_brute_force(spark):
    pick = random.Random(8)
    shared = ["".join(pick.choice("abcdé ") for _ in range(pick.randrange(20, 90))) for _ in range(10)]
    texts = [None, "", "short", "a" * 3_000, "a" * 39, "ab" * 200, "é" * 100]
    texts += ["".join(pick.choice([pick.choice(shared), str(pick.random())]) for _ in range(pick.randrange(7))) for _ in range(300)]
    rows = [(None if i == 9 else i // 2, t, i) for i, t in enumerate(texts)]
    table = spark.createDataFrame([(d, t) for d, t, _ in rows], "doc_id long, text string")
    got = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeated_bytes(table, length=40, gram=8).collect())
    assert got == Counter((d, *e) for (d, *_), e in zip(rows, expected(texts, 40), strict=True))
    assert without_repeated_bytes(table.limit(0)).count() == 0


def test_query_matches_brute_force(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: tuple(r)[1:] for r in queries.repeated_strings(spark, small_dir).collect()}
    for (doc_id, _), (*numbers, kept) in zip(rows, expected([t for _, t in rows], 400), strict=True):
        assert got[doc_id] == (*numbers, hashlib.sha256(kept).hexdigest())
