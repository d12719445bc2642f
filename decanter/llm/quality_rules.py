"""Quality rules: a decision list learned from labelled documents, as Spark expressions.

Each document is described by a few text measures. Sequential covering then
finds rules that pick out low-quality documents: a rule grows by adding the
threshold condition with the best information gain on two thirds of the
labelled rows, is pruned on the other third, and the rows it covers are set
aside before the next rule is sought. The result is an ordered list of threshold
conjunctions that people can read, applied as one conditional expression.

Everything runs as DataFrame functions. The driver only sees counts per measure
and threshold, whose number does not depend on the data.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decanter.session import shared_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
BINS = 32
MAX_RULES = 12
MAX_CONDITIONS = 4
MIN_PRECISION = 0.9
MIN_COVERED = 5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURES = [
    "n_words", "chars_per_word", "symbols_per_word", "dup_lines_per_word", "repeat_share", "upper_share", "marks_per_word",
]


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column) -> Column:
    """Number of words lying in a three-word window that occurs twice or more."""

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda s, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - s, F.lit(3))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def repeated_starts(ordered: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(ordered, i)["h"] == x["h"], F.lit(False))
        again = F.filter(ordered, lambda x, i: same(x, i + 1) | ((i > 0) & same(x, F.greatest(i - 1, F.lit(0)))))
        return F.sort_array(F.transform(again, lambda x: x["i"]))

    def count(windows: Column) -> Column:
        placed = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        counted = bound(bound(F.sort_array(placed), repeated_starts), covered)
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(counted)

    def windows_of(hashes: Column) -> Column:
        first = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - 2, F.lit(0)))
        return F.transform(first, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))

    return bound(bound(F.transform(words, lambda w: F.xxhash64(w)), windows_of), count)


def _without(text: Column, chars: str) -> Column:
    for char in chars:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def with_measures(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", key_col: str | None = None
) -> DataFrame:
    """``id_col`` with the counts in ``COUNTS`` and the ratios in ``MEASURES`` of every text; a null text has no words.

    ``key_col`` names one more column to return with each row.
    """
    names = [id_col, key_col] if key_col else [id_col]
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split("_text", WHITE_SPACE), "")
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = bound(words, lambda w: F.struct(F.size(w).alias("n"), _repeat_words(w).alias("r")))
    duplicate_lines = bound(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls)))
    counted = documents.select(*names, text.alias("_text")).select(
        *names,
        counts.alias("_counts"),
        F.length(_without(F.col("_text"), " \t\n\x0b\x0c\r")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        duplicate_lines.cast("long").alias("n_dup_lines"),
        F.regexp_count("_text", F.lit(r"[A-ZÀ-Þ]")).alias("_upper"),
        (F.length("_text") - F.length(_without(F.col("_text"), "!?"))).alias("_marks"),
    )
    n = F.greatest(F.col("n_words"), F.lit(1))
    return counted.select(
        *names,
        F.col("_counts.n").cast("long").alias("n_words"),
        "word_chars", "n_symbols", "n_dup_lines",
        F.col("_counts.r").cast("long").alias("n_repeat_words"),
        "_upper", "_marks",
    ).select(
        *names, *COUNTS,
        (F.col("word_chars") / n).alias("chars_per_word"),
        (F.col("n_symbols") / n).alias("symbols_per_word"),
        (F.col("n_dup_lines") / n).alias("dup_lines_per_word"),
        (F.col("n_repeat_words") / n).alias("repeat_share"),
        (F.col("_upper") / F.greatest("word_chars", F.lit(1))).alias("upper_share"),
        (F.col("_marks") / n).alias("marks_per_word"),
    )


@dataclass(frozen=True)
class Condition:
    """``measure >= threshold``, or ``measure < threshold`` if not ``above``."""

    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.measure)
        return value >= self.threshold if self.above else value < self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>=' if self.above else '<'} {self.threshold:g}"


Rule = tuple[Condition, ...]


def _matches(rule: Rule) -> Column:
    found = F.lit(True)
    for condition in rule:
        found = found & condition.column()
    return found


def _gain(bad: float, good: float, all_bad: float, all_good: float) -> float:
    """Low-quality rows covered, times the bits gained about each of them."""
    if bad <= 0:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(all_bad / (all_bad + all_good)))


def _with_bins(rows: DataFrame, thresholds: dict[str, list[float]]) -> DataFrame:
    """``rows`` with the bin of each measure, the number of thresholds that it reaches, in ``_bins``."""
    reached = lambda m, cuts: F.size(F.filter(F.array(*map(F.lit, cuts)), lambda t: F.col(m) >= t))
    bins = [F.struct(F.lit(m).alias("measure"), reached(m, cuts).alias("bin")) for m, cuts in thresholds.items()]
    return rows.withColumn("_bins", F.array(*bins))


def _best_condition(rows: DataFrame, thresholds: dict[str, list[float]]) -> tuple[float, Condition | None]:
    """The condition with the most gain on ``rows``, from counts per measure and bin."""
    counts: dict[tuple[str, int], tuple[int, int]] = {
        (r["measure"], r["bin"]): (r["bad"], r["good"])
        for r in rows.select("_bad", F.explode("_bins").alias("_cell"))
        .groupBy("_cell.measure", "_cell.bin")
        .agg(F.sum("_bad").alias("bad"), F.sum(1 - F.col("_bad")).alias("good"))
        .collect()
    }
    best: tuple[float, Condition | None] = (0.0, None)
    for measure, cuts in thresholds.items():
        cells = [counts.get((measure, b), (0, 0)) for b in range(len(cuts) + 1)]
        all_bad, all_good = (sum(c[k] for c in cells) for k in (0, 1))
        low_bad = low_good = 0
        for cut, (bad, good) in zip(cuts, cells, strict=False):
            low_bad, low_good = low_bad + bad, low_good + good
            for above, b, g in ((False, low_bad, low_good), (True, all_bad - low_bad, all_good - low_good)):
                gain = _gain(b, g, all_bad, all_good)
                if gain > best[0] + 1e-9:
                    best = gain, Condition(measure, above, cut)
    return best


def _pruned(rule: Rule, rows: DataFrame) -> tuple[Rule, float, int]:
    """The shortest beginning of ``rule`` that does best on ``rows``, its precision and the rows it covers rightly."""
    heads = [rule[: n + 1] for n in range(len(rule))]
    sums = [
        F.coalesce(F.sum(F.when(_matches(head), value)), F.lit(0)).alias(f"{kind}{n}")
        for n, head in enumerate(heads)
        for kind, value in (("bad", F.col("_bad")), ("good", 1 - F.col("_bad")))
    ]
    got = rows.agg(*sums).first()
    worth = [(got[f"bad{n}"] - got[f"good{n}"]) / max(1, got[f"bad{n}"] + got[f"good{n}"]) for n in range(len(heads))]
    n = max(range(len(heads)), key=lambda k: (worth[k], -k))
    bad, good = got[f"bad{n}"], got[f"good{n}"]
    return heads[n], bad / max(1, bad + good), bad


def learn_rules(measured: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> list[Rule]:
    """Rules for low quality (label 0), in the order in which they were found.

    ``measured`` is the result of :func:`with_measures`. Labels that are null
    or contradict each other are ignored. Without labels of both kinds the list
    is empty, which keeps every document.
    """
    shared_dir(measured.sparkSession)
    agreed = (
        labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .groupBy(id_col).agg(F.min(label_col).alias("_low"), F.max(label_col).alias("_high"))
        .filter("_low = _high")
        .select(id_col, (1 - F.col("_low")).cast("int").alias("_bad"))
    )
    rows = (
        measured.join(agreed, id_col)
        .select("_bad", (F.pmod(F.xxhash64(id_col), F.lit(3)) == 0).alias("_prune"), *MEASURES)
        .checkpoint()
    )
    cuts = [F.percentile_approx(m, [k / BINS for k in range(1, BINS)], 10_000).alias(m) for m in MEASURES]
    # Cuts come from either class, as the rarer one decides where thresholds are useful.
    found = rows.groupBy("_bad").agg(*cuts).collect()
    if len(found) < 2:
        return []
    thresholds = {m: sorted({float(v) for r in found for v in r[m]}) for m in MEASURES}

    rules: list[Rule] = []
    left = _with_bins(rows, thresholds).checkpoint()
    while len(rules) < MAX_RULES:
        rule: Rule = ()
        grow = left.filter("NOT _prune")
        while len(rule) < MAX_CONDITIONS:
            gain, condition = _best_condition(grow.filter(_matches(rule)), thresholds)
            if condition is None:
                break
            rule = (*rule, condition)
        if not rule:
            break
        rule, precision, covered = _pruned(rule, left.filter("_prune"))
        if precision < MIN_PRECISION or covered < MIN_COVERED:
            break
        rules.append(rule)
        left = left.filter(~_matches(rule))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """True for documents to keep: the first rule that matches rejects, and no match keeps."""
    if not rules:
        return F.lit(True)
    chain = F.when(_matches(rules[0]), False)
    for rule in rules[1:]:
        chain = chain.when(_matches(rule), False)
    return chain.otherwise(True)


def base_failed(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """True for documents that are too short or repeat themselves too much, whatever the learned rules say."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def judge(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    key_col: str | None = None,
) -> DataFrame:
    """``id_col``, the counts in ``COUNTS``, ``base_failed`` and ``kept`` for every row of ``documents``.

    A null text has no words and fails the base rules. Repeated rows are judged
    alike; a row with a null id is judged but never learned from. ``key_col``
    names one more column to return, by which verdicts find their rows when ids
    are repeated or missing.
    """
    shared_dir(documents.sparkSession)
    measured = with_measures(documents, id_col, text_col, key_col).checkpoint()
    rules = learn_rules(measured, labels, id_col, label_col)
    names = [id_col, key_col] if key_col else [id_col]
    return measured.select(
        *names, *COUNTS, base_failed().alias("base_failed"), (~base_failed() & verdict(rules)).alias("kept")
    )
