"""URL rules against a check of every rule for every URL."""

from __future__ import annotations

import random
import re

import pytest

from ledgerloom.llm.jobs import judge_page_urls
from ledgerloom.llm.url_rules import judge_urls
from ledgerloom.sources.tables import read_table
from tests.conftest import data_dir

CASES = [
    ("http://a.com/en/1", "a.com", "/en/1"),
    ("HTTPS://WWW.A.Com/En?x=/en/", "www.a.com", "/En"),
    ("https://a.com", "a.com", ""),
    ("https://a.com?x", "a.com", ""),
    ("https://a.com#x/y", "a.com", ""),
    ("a.com/en/", "", ""),
    ("", "", ""),
    (None, "", ""),
    ("x://y://z/w", "y:", "//z/w"),
    ("https://xa.com/en/", "xa.com", "/en/"),
    ("https://ÄÖ.A.com/ü\n/en", "ÄÖ.a.com", "/ü\n/en"),
    ("https://..a.com./en/", "..a.com.", "/en/"),
]


def brute(host: str, path: str, rules: list[tuple]) -> tuple:
    fits = [
        (len(h + p), len(h), h + p, v)
        for h, p, v in rules
        if None not in (h, p) and v in ("allow", "block") and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)
    ]
    best = max(fits, default=None)
    return (best[2].lower() if best else None, best[3] if best else "allow")


def test_urls_and_rules_of_all_kinds(spark):
    rng = random.Random(3)
    name = lambda: ".".join(rng.choices(["a", "b", "com", "net"], k=rng.randint(1, 4)))
    walk = lambda: "".join(rng.choices(["/", "x", "y", "/x/"], k=rng.randint(0, 5)))
    rules = [(name(), rng.choice(["", "/"]) + walk().lstrip("/"), rng.choice(["allow", "block"])) for _ in range(150)]
    rules += [rules[0], (*rules[0][:2], "block"), ("com", None, "block"), (None, "/", "allow"), ("com", "/", None), ("net", "/", "other")]
    urls = [c[0] for c in CASES] + [f"http://{name()}/{walk()}" for _ in range(2000)] + ["http://a.b.com/x/"] * 800
    # "rule" and "host" are columns that the result replaces
    pages = spark.createDataFrame([(i // 2, u, "old", [i]) for i, u in enumerate(urls)], "page_id bigint, url string, rule string, more array<int>")
    out = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert out.columns == ["page_id", "url", "more", "host", "path", "rule", "verdict"]
    got = {r.more[0]: r for r in out.collect()}
    assert len(got) == len(urls) == out.count()
    for i, (_, host, path) in enumerate(CASES):
        assert (got[i].host, got[i].path) == (host, path)
    for r in got.values():
        assert (r.rule, r.verdict) == brute(r.host, r.path, rules), r


def test_no_pages_or_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.com/"), (None, None)], "page_id bigint, url string")
    rules = spark.createDataFrame([("com", "/", "block")], "host string, path string, verdict string")
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {(r.page_id, r.rule, r.verdict) for r in judge_urls(pages, rules.limit(0), otherwise="block").collect()} == {(1, None, "block"), (None, None, "block")}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_pages_have_the_longest_rule(spark, sf):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]
    want = []
    for page in read_table(spark, data_dir(sf), "pages").select("page_id", "url").collect():
        host, path = re.match(r"([^/?#]*)([^?#]*)", (page.url or "").partition("://")[2]).groups()
        want.append((page.page_id, host.lower(), path, *brute(host.lower(), path, rules)))
    assert sorted(map(tuple, judge_page_urls(spark, data_dir(sf)).collect())) == sorted(want)
