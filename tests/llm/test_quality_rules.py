"""Text measures against plain Python, and learned rules on labelled rows."""

from __future__ import annotations

import random
import re
from collections import Counter

from decanter.llm import queries
from decanter.llm.quality_rules import COUNTS, judge, learn_rules, with_measures

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = set()
    for i, window in enumerate(zip(words, words[1:], words[2:], strict=False)):
        if windows[window] > 1:
            repeated |= {i, i + 1, i + 2}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_match_plain_python(spark):
    pick = random.Random(7)
    texts = [None, "", " ", "one", "a a", "a a a", "a a a a", "a b c a b c", "x\n\nx\n \nx \n", "#<b>&| $5 50%*", " lead\ttrail ", "no break é"]
    texts += ["w " * 30_000, "".join(pick.choice(["a ", "b ", "c\n", "d\r\n"]) for _ in range(5_000))]
    texts += [" ".join(pick.choice("abcdefg") for _ in range(pick.randrange(40))) for _ in range(200)]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    for r in with_measures(rows).select("doc_id", *COUNTS).collect():
        assert tuple(r)[1:] == measured(texts[r.doc_id]), texts[r.doc_id] and texts[r.doc_id][:80]


def test_rules_reject_labelled_junk_and_keep_clean_text(spark, tmp_path):
    pick = random.Random(3)
    word = lambda: "".join(pick.choice("etaoinsr") for _ in range(pick.randrange(2, 9)))
    clean = [(i, " ".join(word() for _ in range(pick.randrange(60, 200))), 1) for i in range(600)]
    junk = [(i, " ".join(word() + "###" for _ in range(pick.randrange(60, 200))), 0) for i in range(600, 800)]
    rows = spark.createDataFrame(clean + junk, "doc_id long, text string, quality int")
    kept = {r.doc_id: r.kept for r in judge(rows, rows.drop("text")).collect()}
    assert all(kept[i] for i, *_ in clean)
    assert not any(kept[i] for i, *_ in junk)


def test_without_usable_labels_only_the_base_rules_hold(spark):
    rows = spark.createDataFrame([(1, "word " * 80), (2, " ".join(map(str, range(80)))), (3, None), (None, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (2, 0), (2, 1), (None, 0)], "doc_id long, quality int")
    assert learn_rules(with_measures(rows), labels) == []
    got = {r.doc_id: (r.base_failed, r.kept) for r in judge(rows, labels).collect()}
    assert got == {1: (True, False), 2: (False, True), 3: (True, False), None: (True, False)}
    assert judge(rows.limit(0), labels).count() == 0


def test_query_agrees_with_the_labels(spark, sf_dir):
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    got = queries.quality_verdicts(spark, sf_dir).join(labels, "doc_id").filter("NOT base_failed").collect()
    assert sum(r.kept == (r.quality == 1) for r in got) > 0.9 * len(got)
