"""Near-duplicate groups against comparing every two documents."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from decanter.llm import near_dedup, queries, sieve
from decanter.llm.links import components
from decanter.llm.near_dedup import near_duplicates, signatures, sketches

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    """Per row: the size of its set and the smallest id that links lead to."""
    sets = [shingles(text) for _, text in rows]
    parent = {doc_id: doc_id for doc_id, _ in rows}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    holders: dict[tuple, list[int]] = {}
    for i, s in enumerate(sets):
        shared: dict[int, int] = {}
        for item in s:
            for j in holders.setdefault(item, []):
                shared[j] = shared.get(j, 0) + 1
            holders[item].append(i)
        for j, n in shared.items():
            if 100 * n >= 80 * (len(s) + len(sets[j]) - n):
                a, b = sorted((root(rows[i][0]), root(rows[j][0])))
                parent[b] = a
    return [(len(s), root(doc_id)) for s, (doc_id, _) in zip(sets, rows, strict=True)]


def test_groups_match_all_pairs(spark):
    pick = random.Random(2)
    word = lambda: pick.choice("abcdefghij") + str(pick.randrange(40))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One two"), (5, "one TWO"), (6, "one"), (7, "x " * 5_000), (8, "X " * 900)]
    for size in (5, 8, 9, 12, 20, 60, 200):
        for _ in range(6):
            text = [word() for _ in range(size)]
            for _ in range(8):
                for _ in range(pick.randrange(3)):
                    text[pick.choice([0, -1, pick.randrange(len(text))])] = word()
                if pick.random() < 0.3:
                    text = text[: pick.randrange(len(text) * 9 // 10, len(text) + 1)]
                rows.append((len(rows) + 1, " ".join(text)))
    pick.shuffle(rows)
    table = spark.createDataFrame([(i, t, n, 0) for n, (i, t) in enumerate(rows)], "doc_id long, text string, doc int, label int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table).collect()}
    assert got == {doc_id: e for (doc_id, _), e in zip(rows, expected(rows), strict=True)}


def test_odd_ids_and_empty_table(spark):
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (None, "z"), (4, "q r s"), (4, "t u v w x y z"), (9, "t u v w x y z")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in near_duplicates(table).collect())
    assert got == [(0, 1, 3), (0, 2, 3), (3, 2, 3), (4, 1, 4), (4, 3, 4), (9, 3, 4)]
    assert near_duplicates(table.limit(0)).count() == 0


@pytest.mark.parametrize("boundary", [0, 7, 20, 64])
def test_similar_sets_share_a_signature_at_any_boundary(boundary):
    pick = np.random.default_rng(boundary)
    counts = pick.integers(0, 5, 1 << 16)
    for _ in range(300):
        size = int(pick.integers(2, 40))
        one = pick.integers(0, 1 << 63, size, np.uint64)
        other = np.concatenate([one[: size - size // 10], pick.integers(0, 1 << 63, size // 10, np.uint64)])
        found = [set(signatures(np.sort(s), np.zeros(len(s), int), counts, boundary)[0].tolist()) for s in (one, other)]
        shared = len(set(one.tolist()) & set(other.tolist()))
        if 100 * shared >= 80 * (2 * size - shared):
            assert found[0] & found[1]


def test_components_of_long_chains(spark):
    order = list(range(300))
    random.Random(4).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:], strict=False), (1000, 1001)], "a long, b long")
    assert {(r.node, r.label) for r in components(links).collect()} == {(i, 0) for i in order} | {(1000, 1000), (1001, 1000)}


def test_query_matches_all_pairs(spark, sf_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in queries.similar_documents(spark, sf_dir).collect()}
    assert got == {doc_id: e for (doc_id, _), e in zip(rows, expected(rows), strict=True)}


def test_sketches_never_differ_in_more_bits_than_sets_in_elements():
    pick = np.random.default_rng(3)
    for size in (1, 30, 400, 3_000):
        both = pick.integers(0, 1 << 63, size, np.uint64)
        sets = [np.unique(np.concatenate([both, pick.integers(0, 1 << 63, n, np.uint64)])) for n in (0, 1, size // 5, size)]
        owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        made = sketches(np.concatenate(sets), owners, len(sets))
        for i, one in enumerate(sets):
            for j, other in enumerate(sets):
                differing = sum(int(x).bit_count() for x in (made[i] ^ made[j]).view(np.uint64))
                assert differing <= len(np.setxor1d(one, other)) and (differing > 0 or i == j or size == 1 or len(np.setxor1d(one, other)) < 9)


def test_a_family_of_barely_similar_texts_moves_few_sets(spark, monkeypatch):
    """Made-up texts that share most of their shingles: each shares rare ones with many, and none is similar to another."""
    common, pick, moved = [f"w{i}" for i in range(300)], random.Random(6), []
    verify = near_dedup._verified

    def counting(pairs, texts):
        moved.append(pairs.count())
        return verify(pairs, texts)

    monkeypatch.setattr(near_dedup, "_verified", counting)
    rows = []
    for i in range(300):
        text = list(common)
        for place in pick.sample(range(0, 300, 10), 5):
            text[place] = f"own{i}-{place}"
        rows.append((i, " ".join(text)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table).collect()}
    assert got == {doc_id: e for (doc_id, _), e in zip(rows, expected(rows), strict=True)}
    assert sum(moved) < 20 * len(rows)


def test_copies_are_left_out_without_moving_texts(spark, monkeypatch):
    """With few bits, many other documents share one with a copy; they stay, and their texts are not shuffled."""
    monkeypatch.setattr(sieve, "SLOTS", 64)
    texts = spark.createDataFrame([(i, f"text {i}") for i in range(60)], "doc long, text string")
    copies = spark.createDataFrame([(i,) for i in range(0, 60, 6)], "doc long")
    left = near_dedup._without_copies(texts, copies, texts.select("doc"))
    kept = {r.doc for r in left.collect()}
    assert kept >= {i for i in range(60) if i % 6} and len(kept) < 60
    plan = left._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert not re.search(r"\) Exchange\nInput \[\d+\]: \[[^\]]*\btext#", plan)
