import re

import pytest

from reelframe.llm import queries, url_rules
from reelframe.llm.url_rules import Rule

#: URLs made up for the test.
URLS = [
    None, "", "no address", "http://", "https://com/", "https://a.com", "https://a.com/", "HTTP://WWW.Example.COM/en/1?x=://b.net/es/", "http://example.com/en/",
    "http://example.com/EN/", "http://myexample.com/en/x", "http://x.www.example.com/en/y#z", "http://example.com?/en/", "ftp://a.net/es/", "ftp://a.net/es",
    "http://net/fr/", "http://a.org/casino/", "http://a.org/my-casino", "http://best-pills.org/", "http://a.org/x.exe?y", "http://a.org/x.exefile",
    "http://a.com:80/", "http://a.org/a\nb/casino/c", "http://é.com/é", "http://a.org/q?u=best-pills.b", "//a.com/", "http://pills-now.a.net/x",
]


def plain_site(url):
    behind = (url or "").partition("://")[2]
    host = re.match("[^/?#]*", behind).group()
    path = re.match("[^?#]*", behind[len(host) :]).group()
    host = "".join(c.lower() if c.isascii() else c for c in host)
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    fitting = []
    for rule in rules:
        domain, _, start = rule.partition("/")
        if (host == domain or host.endswith("." + domain)) and path.startswith("/" + start):
            fitting.append(rule)
    best = max(fitting, key=len, default=None)
    return host, path, best, rules.get(best)


def test_sites_equal_a_plain_reading(spark, tmp_path):
    spark.createDataFrame(list(enumerate(URLS)), "page_id bigint, url string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {r.page_id: r for r in queries.url_verdicts(spark, str(tmp_path)).collect()}
    assert len(got) == len(URLS)
    for n, url in enumerate(URLS):
        host, path, rule, verdict = plain_site(url)
        assert (got[n].host, got[n].path, got[n].rule) == (host, path, rule)
        assert verdict is None or got[n].verdict == verdict
    blocked = {URLS[n] for n, r in got.items() if r.rule is None and r.verdict == "block"}
    assert blocked == {
        "http://a.org/casino/", "http://best-pills.org/", "http://a.org/x.exe?y", "http://a.org/a\nb/casino/c", "http://a.org/q?u=best-pills.b", "http://pills-now.a.net/x",
    }


def test_filing_under_one_token_misses_no_rule(spark):
    rules = [Rule("block", p) for p in ("a*b", "^aa^", "/b.aa/*", "||b.", "a/b|", "*", "aa-b-", "-b^a")]
    urls = [f"http://{host}/{path}" for host in ("a.b", "aa.b-a", "b.aa") for path in ("", "aa", "a/b", "b.aa/x", "aa-b-a", "x-b", "-b/a?b")]
    judged = url_rules.judge_urls(spark.createDataFrame([(u, 1) for u in urls], "url string, host int"), rules, keep=["url", "host"]).collect()
    order = sorted(rules, key=lambda r: -len(r.pattern))
    assert len(judged) == len(urls)
    for row in judged:
        text = row.url.removeprefix("http:")
        assert row.pattern == next(r.pattern for r in order if re.search(url_rules.regex_of(r).replace(r"\z", r"\Z"), text))


@pytest.mark.parametrize("rules", [[], [Rule("block", "*")]])
def test_few_rules_and_no_rows(spark, rules):
    urls = spark.createDataFrame([("http://a.b/",), ("http://a.b/",), (None,)], "url string")
    assert [r.verdict for r in url_rules.judge_urls(urls, rules).collect()] == ["block" if rules else "allow"] * 3
    assert url_rules.judge_urls(urls.limit(0), rules).count() == 0
