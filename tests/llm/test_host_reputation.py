from voltbill.llm import host_reputation
from voltbill.llm.queries import URL_RULES


def split(url):
    head, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    path = rest[cut:].split("#")[0].split("?")[0]
    return "".join(c.lower() if c.isascii() else c for c in rest[:cut]), path


def longest_rule(host, path):
    fits = [
        (len(r), r, kind) for kind, r in URL_RULES
        if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/") :])
    ]
    return max(fits)[1:] if fits else (None, None)


URLS = [
    None, "", "example.com/en/", "http://example.com/en/1", "HTTP://WWW.Example.COM/en/1?x", "http://a.www.example.com/en/", "x://example.com",
    "http://example.com?/en/", "http://notexample.com/en/", "http://a.net/es/1", "http://net/fr/", "http://a.net/de/1#/fr/", "http://İ.com/\n/a",
    "a://b://c.com/", "http://a.com#x", "http://good.org/1", "http://new.good.org/1", "http://bad.org/1", "://com/",
]


def test_hosts_paths_and_rules(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id int, url string")
    outcomes = spark.createDataFrame([], "url string, good int")
    found = {r.page_id: r for r in host_reputation.filter_urls(pages, outcomes, URL_RULES).collect()}
    assert len(found) == len(URLS)
    for k, url in enumerate(URLS):
        host, path = split(url)
        rule, kind = longest_rule(host, path)
        assert (found[k].host, found[k].path, found[k].rule, found[k].verdict) == (host, path, rule, kind or "allow")


def test_hosts_without_a_rule_go_by_reputation(spark):
    labelled = [("http://good.org/", 1)] * 80 + [("http://bad.org/", 0)] * 30 + [("http://bad.org/", 1)] * 10
    labelled += [(f"http://h{k}.org/", int(k % 4 > 0)) for k in range(40)] + [("http://one.org/", 1), (None, None), (None, 1)]
    outcomes = spark.createDataFrame(labelled, "url string, good int")
    known = {r.host: r for r in host_reputation.host_reputation(outcomes).where("host is not null").collect()}
    assert known["good.org"].bound > known["one.org"].bound > known["bad.org"].bound
    assert known["one.org"].mean < 0.99
    pages = spark.createDataFrame([(1, "http://good.org/x"), (2, "http://a.bad.org/"), (2, "http://a.bad.org/")], "page_id int, url string")
    found = host_reputation.filter_urls(pages, outcomes, URL_RULES).collect()
    assert sorted((r.page_id, r.verdict) for r in found) == [(1, "allow"), (2, "block"), (2, "block")]


def test_one_outcome_a_host_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.org/1"), (2, "http://b.org/1")], "page_id int, url string")
    outcomes = spark.createDataFrame([("http://a.org/9", 1), ("http://b.org/9", 0)], "url string, good int")
    assert host_reputation.filter_urls(pages, outcomes, URL_RULES).count() == 2
    assert host_reputation.filter_urls(pages.limit(0), outcomes.limit(0), URL_RULES).count() == 0
