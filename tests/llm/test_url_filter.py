"""URL rules and terms on made-up addresses."""

from __future__ import annotations

import pytest

from fleetscope.llm.url_filter import SiteRule, Vocabulary, host_and_path, judge_urls

RULES = [SiteRule("allow", "com", "/"), SiteRule("block", "shop.com", "/en/"), SiteRule("allow", "www.shop.com", "/en/"), SiteRule("block", "net", "/es/")]
WORDS = Vocabulary(frozenset(["porn"]), frozenset(["casino", "free", "free-spins"]))


@pytest.mark.parametrize(
    ("url", "want"),
    [
        (None, ("", "")), ("", ("", "")), ("no.scheme/x", ("", "")), ("http://", ("", "")),
        ("HTTP://WWW.A.Com/B/c?d#e", ("www.a.com", "/B/c")), ("x://É.com#a/b", ("É.com", "")), ("http://a?u=http://b/c", ("a", "")), ("http://a/b://c", ("a", "/b://c")),
    ],
)
def test_host_and_path(url, want):
    assert host_and_path(url) == want


CASES = {
    "http://shop.com/en/1": ("shop.com/en/", "block"),
    "http://www.shop.com/en/1": ("www.shop.com/en/", "allow"),
    "http://m.www.shop.com/en/1": ("www.shop.com/en/", "allow"),
    "http://myshop.com/en/1": ("com/", "allow"),
    "http://porn.com/casino": ("com/", "allow"),
    "http://a.com": (None, "allow"),
    "http://a.b.net/es/": ("net/es/", "block"),
    "http://a.net/ES/": (None, "allow"),
    "http://porn.org/": (None, "block"),
    "http://a.org/?q=PORN": (None, "block"),
    "http://a.org/p%6Frn": (None, "block"),
    "http://teleporn.org/porn1": (None, "allow"),
    "http://casino.org/casino": (None, "allow"),
    "http://casino.org/free": (None, "block"),
    "http://a.org/free-spins": (None, "block"),
    "http://casino.org/freedom": (None, "allow"),
    "." * 100_000: (None, "allow"),
    "http://" + "." * 100_000 + "net/es/": ("net/es/", "block"),
}


def test_verdicts(spark):
    rows = [*CASES, None, *list(CASES)[:3]]
    pages = spark.createDataFrame([(k, url, "clash") for k, url in enumerate(rows)], "page_id long, url string, rule string")
    got = judge_urls(pages, rules=RULES, vocabulary=WORDS).collect()
    assert len(got) == len(rows)
    for row in got:
        assert (row["rule"], row["verdict"]) == CASES.get(row["url"], (None, "allow")), row["url"][:50]
    terms = {row["url"]: (row["strict_terms"], row["soft_terms"]) for row in got}
    assert terms["http://porn.com/casino"] == (["porn"], ["casino"]) and terms["http://a.org/free-spins"] == ([], ["free", "free-spins"])


def test_without_rules_terms_or_pages(spark):
    pages = spark.createDataFrame([("http://porn.org",)], "url string")
    assert judge_urls(pages, vocabulary=Vocabulary(frozenset(), frozenset())).first()["verdict"] == "allow"
    assert judge_urls(pages).first()["verdict"] == "block"
    assert judge_urls(pages.limit(0)).count() == 0
