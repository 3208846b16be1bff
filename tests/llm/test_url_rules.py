"""URL verdicts against a plain reading of the rules."""

from __future__ import annotations

import re

from reelrank.llm import url_rules

#: Made-up addresses, well formed and not.
URLS = [
    "http://a.example.com/en/1", "https://WWW.Example.com/en/x?q#f", "http://example.com/de", "http://example.com", "http://com/x",
    "http://notexample.com/en/", "http://x.net/es/1", "http://x.net/ES/1", "http://x.net/fr", "http://net/fr/", "http://best-casino.org/a",
    "http://casino.com/x", "http://occasino.org/", "ftp://a.org?x=/b", "http://a.com\n/x", "no address", "", None, "://", "a://b://c/d",
    "http://a.example.com:80/en/", "http://ÄRGER.Example.COM/en/ü", "http://spam", "http://x.org/casino",
]


def plain_verdict(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), found[1]) if found else ""
    path = found[2] if found else ""
    fits = [(len(h + p), h + p, v) for v, h, p in url_rules.SITE_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    if fits:
        return host, path, max(fits)[1], max(fits)[2]
    unwanted = set(re.split(r"[.-]", host)) & set(url_rules.UNWANTED_WORDS)
    return host, path, None, "block" if unwanted else "allow"


def test_verdicts(spark):
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(URLS + URLS)], "page_id long, url string, host string, rule string")
    rows = url_rules.judge_urls(pages).collect()
    assert len(rows) == 2 * len(URLS)
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == plain_verdict((URLS + URLS)[r.page_id]), r
    assert url_rules.judge_urls(pages.limit(0)).count() == 0
