"""The address filter against plain Python."""

from __future__ import annotations

import re

from loglens.llm import url_filter as U

URLS = [
    None, "", "example.com/en/", "http://example.com/en/1", "HTTPS://WWW.Example.COM/en/1?x=://a/b", "https://www.example.com/EN/1",
    "https://a.www.example.com/en/", "https://notexample.com/en/x", "http://example.com", "http://example.com/en",
    "http://shop.example.net/es/free", "http://example.net/fr", "ftp://example.net/fr/#top", "http://net/es/", "http:///es/",
    "https://free-bets.example.org/", "https://alphabets.example.org/", "https://free.example.org/win?a=free", "https://free.example.org/free",
    "https://example.org/?q=xxx#casino", "https://example.org:80/é/porn", "https://example.org/pornography", "://", "a\nb://h\nx/p\nq?r",
    "https://example.org/" + "free" * 20000, "https://example.org/" + "a/" * 50000 + "win/free",
]


def expected(url: str | None) -> tuple:
    host = path = ""
    if url and "://" in url:
        host, path, _ = re.fullmatch(r"([^/?#]*)([^?#]*)(.*)", url.split("://", 1)[1], re.S).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for rule in U.RULES:
        domain, rest = rule.split("/", 1)
        if (host == domain or host.endswith("." + domain)) and path.startswith("/" + rest):
            fits.append(rule)
    rule = max(fits, key=len, default=None)
    terms = sorted(t for t in U.VOCABULARY if re.search(rf"(?<![^\W\d_]){re.escape(t)}(?![^\W\d_])", (url or "").lower()))
    weight = sum(2 if t in U.STRICT else 1 for t in terms)
    return host, path, rule, U.RULES[rule] if rule else "block" if weight >= 2 else "allow", terms, weight


def test_verdicts(spark):
    rows = [(i % 20, u, "clash") for i, u in enumerate(URLS)]
    got = U.judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string").repartition(3)).collect()
    want = [(i, *expected(u)) for i, u, _ in rows]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert expected("https://free-bets.example.org/")[3] == "block" and expected("https://alphabets.example.org/")[3] == "allow"


def test_no_pages_and_no_vocabulary(spark):
    pages = spark.createDataFrame([(1, "http://porn.org/")], "page_id long, url string")
    assert U.judge_urls(pages.limit(0)).count() == 0
    assert U.judge_urls(pages, {}, {}).first()["verdict"] == "allow"
