"""A url filter: curated rules first, and rules mined from the urls they decide for the others.

Curated rules name a host and the start of a path. They decide some urls outright,
and these serve as labelled examples: FP-growth finds the combinations of url tokens
that occur often, and those that nearly always go with one verdict become mined
rules.

A url has one token for each place, such as its top-level domain, its first folder
or its file ending. So it holds 2**8 combinations at most, and with a least share of
all labelled urls for each, the number of mined rules has a bound that does not depend on the
table. The rules therefore fit into every task. There, an inverted index lists each
rule under its rarest token, and a url is tested only against the rules listed
under its own tokens.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable
from functools import lru_cache
from itertools import combinations
from typing import NamedTuple

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
VERDICT = "verdict="
#: Fewer urls than this prove no rule.
MIN_EXAMPLES = 10


class UrlRule(NamedTuple):
    """Fits ``host`` and all its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


class MinedRule(NamedTuple):
    tokens: frozenset[str]
    verdict: str


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to the path, in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def tokens_of(url: Column, host: Column, path: Column) -> Column:
    """One token for each place of the url that is filled; digits in file names count as one kind."""
    labels, folders = F.split(host, r"\."), F.filter(F.split(path, "/"), lambda part: part != "")
    file = F.when(~path.endswith("/"), F.try_element_at(folders, F.lit(-1)))
    places = {
        "domain": F.try_element_at(labels, F.lit(-1)),
        "site": F.when(F.size(labels) > 1, F.array_join(F.slice(labels, -2, 2), ".")),
        "host": F.when(F.size(labels) > 2, host),
        "machine": F.when(F.size(labels) > 2, labels[0]),
        "folder": F.when((F.size(folders) > 1) | path.endswith("/"), F.get(folders, F.lit(0))),
        "file": F.regexp_replace(file, "[0-9]+", "0"),
        "ending": F.nullif(F.regexp_extract(file, r"\.([^.]*)$", 1), F.lit("")),
        "query": F.nullif(F.array_join(F.regexp_extract_all(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), F.lit("([^&=]+)=?[^&]*"), 1), "&"), F.lit("")),
    }
    tokens = F.array(*[F.concat(F.lit(f"{place}="), value) for place, value in places.items()])
    return F.when(host != "", F.array_compact(tokens)).otherwise(F.array().cast("array<string>"))


def fitting_rule(rules: list[UrlRule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        at_host = (host == rule.host) | host.endswith(f".{rule.host}")
        value = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(at_host & path.startswith(rule.path), value).otherwise(found)
    return found


def mine(examples: DataFrame, min_support: float, min_confidence: float) -> list[MinedRule]:
    """Rules from ``tokens`` and ``verdict``, the most reliable first.

    A rule needs ``min_support`` of all examples, and ``MIN_EXAMPLES`` at least, and
    holds for ``min_confidence`` of those that have its tokens. It is left out where
    some of its tokens alone are at least as reliable.
    """
    count = examples.count()
    if count < MIN_EXAMPLES:
        return []
    min_support = max(min_support, MIN_EXAMPLES / count)
    items = F.concat("tokens", F.array(F.concat(F.lit(VERDICT), "verdict")))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(examples.select(items.alias("items")))
    rules = model.associationRules.filter(F.col("consequent")[0].startswith(VERDICT)).select(
        "antecedent", F.substring(F.col("consequent")[0], len(VERDICT) + 1, 1 << 30).alias("verdict"), "confidence", "support"
    )
    found = {(frozenset(r["antecedent"]), r["verdict"]): (-r["confidence"], -r["support"]) for r in rules.collect()}

    def has_better_part(tokens: frozenset[str], verdict: str) -> bool:
        parts = (frozenset(part) for size in range(1, len(tokens)) for part in combinations(tokens, size))
        return any(found.get((part, verdict), (0,))[0] <= found[tokens, verdict][0] for part in parts)

    kept = [key for key in found if not has_better_part(*key)]
    return [MinedRule(*key) for key in sorted(kept, key=lambda key: (found[key], len(key[0]), sorted(key[0]), key[1]))]


def matcher(rules: list[MinedRule], otherwise: str) -> Callable[[frozenset[str]], str]:
    """A function from the tokens of a url to the verdict of the first rule whose tokens it has."""
    uses = Counter(token for rule in rules for token in rule.tokens)
    index = defaultdict(list)
    for place, rule in enumerate(rules):
        index[min(rule.tokens, key=lambda token: (uses[token], token))].append((place, rule.tokens))

    @lru_cache(1 << 16)
    def verdict(known: frozenset[str]) -> str:
        fitting = (place for token in known for place, tokens in index.get(token, ()) if tokens <= known)
        first = min(fitting, default=None)
        return otherwise if first is None else rules[first].verdict

    return lambda tokens: verdict(frozenset(token for token in tokens if token in uses))


def judge_urls(
    pages: DataFrame, rules: list[UrlRule], url_col: str = "url", min_support: float = 0.01, min_confidence: float = 0.9,
    otherwise: str = "allow",
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` in place of columns of these names.

    ``rule`` is the longest curated rule that fits, or null. A url that neither a
    curated nor a mined rule fits gets the verdict ``otherwise``, and so does a null url
    or one without ``://``, whose host and path are empty. Repeated urls count as
    often as they occur. Without labelled urls nothing is mined.
    """
    url = F.col(url_col)
    read = lambda: F.struct(host_of(url).alias("host"), path_of(url).alias("path"))
    judged = ["host", "path", "rule", "verdict"]
    row = F.struct(*[F.col(c) for c in pages.columns if c not in judged])
    parsed = pages.select(row.alias("row"), url.alias("url"), read().alias("at")).select(
        "row", "at", fitting_rule(rules, F.col("at.host"), F.col("at.path")).alias("fits"),
        tokens_of(F.col("url"), F.col("at.host"), F.col("at.path")).alias("tokens"),
    )
    examples = parsed.filter("fits IS NOT NULL").select("tokens", "fits.verdict")
    mined = mine(examples, min_support, min_confidence)

    @F.pandas_udf("string")
    def mined_verdict(tokens: pd.Series) -> pd.Series:
        return tokens.map(matcher(mined, otherwise))

    return parsed.select(
        "row.*", "at.*", "fits.rule", F.coalesce("fits.verdict", mined_verdict("tokens")).alias("verdict")
    )
