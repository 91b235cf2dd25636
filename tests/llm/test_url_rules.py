"""Address rules: the token index gives what running every pattern gives."""

from __future__ import annotations

import random
import re

import pytest

from shiftcraft.llm import url_rules
from shiftcraft.llm.url_rules import expression, judge_urls, literal_tokens

SITES = [("allow", "com", "/"), ("block", "shop.com", "/en/"), ("allow", "www.shop.com", "/en/")]


@pytest.mark.parametrize("pattern, tokens, hits, misses", [
    ("||ads.", {"ads"}, ["http://ads.x.org/", "http://m.ads.x.org"], ["http://loads.x.org/", "http://x.org/ads."]),
    ("/cart^", {"cart"}, ["http://x.org/cart", "http://x.org/cart?id=1"], ["http://x.org/carts", "http://x.org/cart.html"]),
    ("-bets.", {"bets"}, ["http://free-bets.org"], ["http://bets.org"]),
    ("/a*b/c", set(), ["http://x.org/a1b/cd"], ["http://x.org/ab"]),
    ("|http://x.org|", {"http", "x", "org"}, ["http://x.org"], ["http://x.org/", "https://x.org"]),
])
def test_patterns(pattern, tokens, hits, misses):
    rule = re.compile(expression(pattern), re.DOTALL)
    assert literal_tokens(pattern) == tokens
    assert all(map(rule.search, hits)) and not any(map(rule.search, misses))


def test_index_equals_running_every_pattern(spark):
    rng = random.Random(4)
    parts = ["ads", "track", "news", "cart", "a1", "x", "shop"]
    urls = [f"http{rng.choice(['', 's'])}://{rng.choice(parts)}{rng.choice('.-')}{rng.choice(parts)}.org/{rng.choice(parts)}{rng.choice(['', '/', '?a=1', '-b'])}"
            for _ in range(400)]
    patterns = ["||ads.", "-track.", "/cart^", "tra*a1", "shop", "@@||news.", "/x|", "@@/shop/", "||x-ads.org/"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page long, url string")
    got = judge_urls(pages, patterns=patterns).orderBy("page").collect()
    hit = lambda url, allows: any(re.search(expression(p.removeprefix("@@")), url) for p in patterns if p.startswith("@@") == allows)
    assert [r.verdict for r in got] == ["block" if hit(u, False) and not hit(u, True) else "allow" for u in urls]


def test_rare_tokens_file_the_patterns():
    index = url_rules.pattern_index(["/news/cart/", "/cart/x/", "*abc*"], {"news": 9, "cart": 5, "x": 7})
    assert {token: len(rules) for token, rules in index.items()} == {"cart": 2, None: 1}


def test_site_rules_and_odd_addresses(spark):
    rows = [(None, "", "", None, "allow"), ("", "", "", None, "allow"), ("no scheme.com/en/", "", "", None, "allow"),
            ("http://SHOP.com/en/1?q#f", "shop.com", "/en/1", "shop.com/en/", "block"),
            ("http://a.www.shop.com/en/", "a.www.shop.com", "/en/", "www.shop.com/en/", "allow"),
            ("http://myshop.com/en/", "myshop.com", "/en/", "com/", "allow"), ("http://shop.com/EN/", "shop.com", "/EN/", "com/", "allow"),
            ("http://ads.org?u=http://b.com/", "ads.org", "", None, "block"), ("http://com#/x?", "com", "", None, "allow"),
            ("http://İ.com/", "İ.com", "/", "com/", "allow")]
    pages = spark.createDataFrame([(i, r[0], "old") for i, r in enumerate(rows + rows[3:4])], "page int, url string, rule string")
    got = judge_urls(pages, SITES)
    assert got.columns == ["page", "url", "host", "path", "rule", "verdict"]
    assert [tuple(r)[1:] for r in got.orderBy("page").collect()] == rows + rows[3:4]
    assert judge_urls(pages.limit(0), SITES).collect() == []


def test_patterns_too_large_for_every_task(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "MOST_RULE_CHARS", 10)
    with pytest.raises(ValueError):
        judge_urls(spark.createDataFrame([("http://x.org/",)], "url string"))
