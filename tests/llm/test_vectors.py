"""Hard negatives and vector codes against plain versions over all pairs."""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from decanter.llm import hard_negatives, queries, vector_codes
from decanter.llm.hard_negatives import hard_negatives as mine


def whole(vector):
    if vector is None or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [math.floor(x * 256) for x in vector]


def plain_negatives(rows, is_anchor):
    """rows: (id, label, whole-number vector), complete ones only."""
    found = []
    for anchor, label, vector in filter(lambda r: is_anchor(r[0]), rows):
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, l) for i, l, v in rows if i != anchor)
        for minus, positive, _ in [r for r in scored if r[2] == label][:5]:
            within = [r for r in scored if r[2] != label and 50 * -minus <= 100 * -r[0] <= 95 * -minus][:3]
            found += [(anchor, positive, k + 1, r[1], -minus, -r[0]) for k, r in enumerate(within)]
    return Counter(found)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("block", [3, 8_192])
def test_mined_negatives_match_all_pairs(spark, request, monkeypatch, folder, block):
    folder = request.getfixturevalue(folder)
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rows = []
    for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect():
        if r.label is not None and whole(r.embedding) is not None:
            rows.append((r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, whole(r.embedding)))
    got = Counter(map(tuple, queries.mined_negatives(spark, folder).collect()))
    assert got and got == plain_negatives(rows, lambda i: i % 50 == 0)


SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def odd_vectors(spark):
    """Ties, repeated rows, short and empty vectors, and rows that take no part."""
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 3) / 4], i % 3, "x") for i in range(60)]
    rows += [(100 + i, [0.5, 0.25, 0.0], i % 2, "x") for i in range(40)]
    rows += [(200, [0.5], 0, "x"), (201, [], 1, "x"), (202, [float("nan"), 0.0, 0.0], 0, "x"), (203, [None, 0.0, 0.0], 1, "x")]
    rows += [(204, None, 1, "x"), (205, [0.5, 0.5, 0.5], None, "x"), (206, [float("-inf")] * 3, 1, None)]
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_negatives_of_odd_vectors(spark):
    rows, vectors = odd_vectors(spark)
    complete = [(i, label, (whole(v) + [0, 0, 0])[:3]) for i, v, label, _ in rows if label is not None and whole(v) is not None]
    expected = plain_negatives(complete, lambda i: i % 5 == 0)
    assert expected and Counter(map(tuple, mine(vectors, vectors.vec_id % 5 == 0).collect())) == expected
    assert mine(vectors.limit(0), vectors.vec_id % 5 == 0).count() == 0
    assert mine(vectors, vectors.vec_id == 204).count() == mine(vectors, vectors.vec_id == 202).count() == 0
    nameless = spark.createDataFrame([(None, [1.0], 1, "x"), (1, [1.0], 1, "x"), (2, [0.8], 2, "x")], SCHEMA)
    assert mine(nameless, nameless.vec_id == 1).count() == 0


def plain_codes(rows, parts=16, entries=64):
    """rows: (id, whole-number vector); returns the codebooks and a code and error for each id."""
    width = len(rows[0][1]) // parts
    cut = lambda v: [tuple(v[k * width : (k + 1) * width]) for k in range(parts)]
    rows = sorted((i, cut(v)) for i, v in rows)
    books = [[v[k] for _, v in rows[:entries]] for k in range(parts)]
    nearest = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, e)), n) for n, e in enumerate(book))
    for _ in range(2):
        for k, book in enumerate(books):
            members = defaultdict(list)
            for _, v in rows:
                members[nearest(v[k], book)[1]].append(v[k])
            books[k] = [tuple(sum(c) // len(members[n]) for c in zip(*members[n])) if n in members else e for n, e in enumerate(book)]
    codes = {}
    for i, v in rows:
        found = [nearest(v[k], books[k]) for k in range(parts)]
        codes[i] = "".join(f"{n:02x}" for _, n in found), sum(d for d, _ in found)
    return books, codes


@pytest.mark.parametrize("leaves", [1, 4_096])
def test_compressed_vectors_match_plain_rounds(spark, odd_dir, monkeypatch, leaves):
    monkeypatch.setattr(vector_codes, "LEAVES", leaves)
    table = spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()
    books, codes = plain_codes([(r.vec_id, whole(r.embedding)) for r in table if whole(r.embedding) is not None])
    labels = {r.vec_id: r.label for r in table}
    by_label = Counter()
    for i, (_, error) in codes.items():
        by_label[labels[i]] += error
    digest = hashlib.sha256(",".join(str(c) for book in books for e in book for c in e).encode()).hexdigest()
    got = {tuple(r) for r in queries.compressed_vectors(spark, odd_dir).collect()}
    assert got == {(i, code, error, by_label[labels[i]], digest) for i, (code, error) in codes.items()}


def test_codes_of_odd_vectors(spark):
    rows, vectors = odd_vectors(spark)
    books = vector_codes.fit(vectors, "vec_id", "embedding", parts=2, entries=4)
    coded = vector_codes.encode(vectors, books, "vec_id", "embedding", "score").collect()
    assert sorted(r.vec_id for r in coded) == sorted(i for i, v, *_ in rows if whole(v) is not None)
    assert all(r.score == "x" for r in coded)
    by_id = {i: (whole(v) + [0, 0, 0, 0])[:4] for i, v, *_ in rows if whole(v) is not None}
    for r in coded:
        stands_for = np.concatenate([books.entries[part, entry] for part, entry in enumerate(r.code)])
        assert r.error == ((np.array(by_id[r.vec_id]) - stands_for) ** 2).sum()
    empty = vectors.limit(0)
    assert vector_codes.encode(empty, vector_codes.fit(empty, "vec_id", "embedding"), "vec_id", "embedding").count() == 0
