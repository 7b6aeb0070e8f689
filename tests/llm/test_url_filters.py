"""Verdicts against a plain Python version, and the filter's promise never to miss a listed URL."""

import random
from urllib.parse import urlsplit

from pyspark.sql import functions as F

from lodestar.llm import url_filters
from lodestar.llm.url_filters import Rule

RULES = [Rule("org", "/", "allow"), Rule("a.org", "/es/", "block"), Rule("com", "/fr", "block")]
# made-up URLs: (as found, as listed)
SAME = [("HTTPS://www.Shop.net/a/?utm_source=x&b=2&a=1#top", "http://shop.net:80/a?a=1&b=2"), ("ftp://x.net", "http://X.net/")]


def test_canonical_forms_agree(spark):
    rows = spark.createDataFrame(SAME, "a string, b string")
    for r in rows.select(*(url_filters.canonical_url(F.col(c)).alias(c) for c in "ab")).collect():
        assert r["a"] == r["b"]


def test_verdicts_match_plain_version(spark):
    rng = random.Random(3)
    urls = [f"http://{h}/{p}/{rng.randrange(60)}" for h in ("a.org", "b.a.org", "xa.org", "s.com", "t.net", "com")
            for p in ("es", "fr", "en") for _ in range(20)] + ["http://t.net/en/1"] * 200
    listed = [u for u in urls if u.endswith(("1", "7"))] * 2 + [None, "no host"]
    odd = [None, "", "nothing", "://", "http://t.net", "http://A.ORG?x=/es/", "x://a.org/es/\n", "http://é.com/fré"]

    def plain(url):
        if not url or "://" not in url:
            return "", "", None, "allow"
        rest = url.split("://", 1)[1]
        parts = urlsplit("http://" + rest.replace("\n", "%0A"))
        host, path = parts.netloc.lower(), parts.path.replace("%0A", "\n")
        fit = [r for r in RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
        if fit:
            best = max(fit, key=lambda r: len(r.host + r.path))
            return host, path, best.host + best.path, best.verdict
        return host, path, None, "block" if url in listed else "allow"

    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls + odd)], "page_id long, url string, canonical int")
    for max_blocks in (1, 1 << 10):  # a single block has many false positives
        got = url_filters.judge_urls(pages, spark.createDataFrame([(u,) for u in listed], "url string"), RULES,
                                     max_blocks=max_blocks).collect()
        assert {r["page_id"]: tuple(r)[1:5] for r in got} == {i: plain(u) for i, u in enumerate(urls + odd)}
        assert len(got) == len(urls + odd)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "page_id long, url string")
    some = spark.createDataFrame([(1, "http://t.net/")], "page_id long, url string")
    assert url_filters.judge_urls(none, none, RULES).collect() == []
    assert [r["verdict"] for r in url_filters.judge_urls(some, none, []).collect()] == ["allow"]
