"""Url verdicts: parsing and curated rules against plain Python, mined rules on urls that the test builds."""

from __future__ import annotations

import re

import pytest

from decanter.llm import queries
from decanter.llm.url_rules import MinedRule, UrlRule, judge_urls, matcher


def plain_parts(url):
    rest = re.match(r"(?s).*?://(.*)", url or "")
    if not rest:
        return "", ""
    host, tail = re.match(r"(?s)([^/?#]*)(.*)", rest[1]).groups()
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), re.match(r"[^?#]*", tail)[0]


def plain_rule(host, path, rules):
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.host + r.path), default=None)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_every_page_is_judged(spark, request, folder):
    folder = request.getfixturevalue(folder)
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect()}
    got = queries.url_verdicts(spark, folder).collect()
    assert sorted(r.page_id for r in got) == sorted(urls)
    for r in got:
        assert (r.host, r.path) == plain_parts(urls[r.page_id])
        rule = plain_rule(r.host, r.path, queries.URL_RULES)
        assert r.rule == (rule and rule.host + rule.path)
        assert r.verdict == rule.verdict if rule else r.verdict in ("allow", "block")


ODD_URLS = [
    None, "", "no scheme/at/all", "://", "http://", "http://COM", "HTTP://A.Com?x=/ads/", "http://a.com/ads/1#?", "a://b://c.com/ads/",
    "http://x.com\n/ads/", "http://İ.com/ads/", "http://a.com/" + "b/" * 50_000, "http://notcom/ads/", "http://.com/ads/",
]


def test_odd_urls_and_columns(spark):
    rules = [UrlRule("block", "com", "/ads/"), UrlRule("allow", "com", "/")]
    pages = spark.createDataFrame([(u, "mine", i) for i, u in enumerate(ODD_URLS)], "url string, tokens string, row int")
    for r in judge_urls(pages, rules).collect():
        assert r.tokens == "mine" and r.url == ODD_URLS[r.row]
        assert (r.host, r.path) == plain_parts(r.url)
        rule = plain_rule(r.host, r.path, rules)
        assert (r.rule, r.verdict) == ((rule.host + rule.path, rule.verdict) if rule else (None, "allow"))
    assert judge_urls(pages.limit(0), rules).count() == judge_urls(pages.filter("row = 0"), rules).count() - 1 == 0


def test_combinations_are_learned_from_decided_urls(spark):
    """Made up for the test: only the folder ``shop`` together with a ``php`` file is blocked where rules decide."""
    rules = [UrlRule("allow", "known.com", "/"), UrlRule("block", "known.com", "/shop/php")]
    paths = ["shop/php{}.php", "shop/{}.html", "news/{}.php", "news/{}.html"]
    known = [f"http://www.known.com/{p.format(i)}" for i in range(50) for p in paths]
    other = [f"http://www.other.net/{p.format(7)}" for p in paths] + ["http://elsewhere.net"]
    pages = spark.createDataFrame([(u,) for u in known + other], "url string")
    verdicts = {r.url: r.verdict for r in judge_urls(pages, rules).collect()}
    assert [verdicts[u] for u in other] == ["block", "allow", "allow", "allow", "allow"]


def test_first_fitting_rule_decides():
    rules = [MinedRule(frozenset("ab"), "block"), MinedRule(frozenset("b"), "allow"), MinedRule(frozenset("c"), "block")]
    verdict = matcher(rules, "none")
    assert [verdict(list(t)) for t in ("ab", "b", "bc", "c", "a", "", "zab")] == ["block", "allow", "allow", "block", "none", "none", "block"]
