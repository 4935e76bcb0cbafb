"""URL rules against a plain loop over all rules."""

import re

import pytest

from cadence.llm import url_filter as uf

URLS = [
    "http://www.Example.com/en/1?x=/fr/", "https://a.example.com/en/2", "https://example.com", "https://example.com/",
    "http://b.net/es/3#top", "http://b.net/fr/", "http://b.net/de/4", "http://notexample.com/en/", "http://example.com.org/en/",
    "https://ads-x.example.org/en/1", "https://loads.example.org/", "ftp://x/y://z/es/", "no scheme", "", None,
    "http://net/es/", "http://.net/es/a", "HTTP://A.NET?/es/", "http://b.net/ES/", "http://b.net/essen/1",
    "http://a.com/x\ny", "http://a.com/" + "long/" * 5000,
]


def plain(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), len(h), h + p, v) for v, h, p in uf.SITE_RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    if fits:
        return host, path, max(fits)[2], max(fits)[3]
    bad = any(word in re.split("[^a-z0-9]+", host) for word in uf.UNWANTED_WORDS)
    return host, path, None, "block" if bad else "allow"


def test_verdicts_match_a_loop_over_all_rules(spark):
    rows = [(i, u, "other", "x") for i, u in enumerate(URLS)] + [(1, URLS[1], "other", "x"), (None, URLS[4], None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, token string")
    got = sorted(map(tuple, uf.filter_urls(pages, uf.default_rules(spark)).collect()), key=str)
    assert got == sorted([(i, u, *plain(u)) for i, u, *_ in rows], key=str)


def sites(spark, *rules):
    return uf.site_rules(spark.createDataFrame(rules, "verdict string, host string, path string"))


def test_rules_are_entered_under_their_rarest_token(spark):
    urls = spark.createDataFrame([("a.com", "/en/"), ("b.com", "/en/"), ("example.com", "/de/")], "host string, path string")
    index = uf.index_rules(sites(spark, ("block", "example.com", "/en/")), urls)
    assert [r.token for r in index.collect()] == ["example"]


def test_a_cut_path_token_is_no_index_entry(spark):
    assert sites(spark, ("block", "b.net", "/es")).first().literal == "b.net/"


def test_repeated_and_contradicting_rules_block_once(spark):
    pages = spark.createDataFrame([(1, "http://a.com/x"), (1, "http://a.com/x")], "page_id long, url string")
    rules = sites(spark, ("block", "a.com", "/"), ("block", "a.com", "/"), ("allow", "a.com", "/"))
    assert [(r.rule, r.verdict) for r in uf.filter_urls(pages, rules).collect()] == [("a.com/", "block")] * 2


def test_rules_without_a_token_are_refused(spark):
    pages = spark.createDataFrame([(1, "http://a.com/x")], "page_id long, url string")
    with pytest.raises(Exception, match="rule without a literal token: ./"):
        uf.filter_urls(pages, sites(spark, ("block", ".", "/"))).collect()


def test_a_hundred_thousand_rules_from_a_table(spark, tmp_path):
    count = 100_000
    (spark.range(count).selectExpr("if(id % 3 = 0, 'allow', 'block') AS verdict", "concat('site', id % 50000, '.com') AS host",
                                   "if(id < 50000, '/', '/a/') AS path").write.parquet(str(tmp_path / "rules")))
    rules = uf.site_rules(spark.read.parquet(str(tmp_path / "rules")))
    pages = spark.range(0, 60_000, 7).selectExpr("id AS page_id", "concat('http://www.site', id, '.com/', if(id % 2 = 0, 'a/', 'b/')) AS url")
    got = {r.page_id: (r.rule, r.verdict) for r in uf.filter_urls(pages, rules).collect()}
    want = {}
    for i in range(0, 60_000, 7):
        rule = i + 50_000 if i % 2 == 0 else i  # the longer path wins
        want[i] = ((f"site{i}.com/" + ("a/" if i % 2 == 0 else ""), "allow" if rule % 3 == 0 else "block")
                   if i < 50_000 else (None, "allow"))
    assert got == want


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert [r.verdict for r in uf.filter_urls(pages, uf.default_rules(spark).limit(0)).collect()] == ["allow"]
    assert uf.filter_urls(pages.limit(0), uf.default_rules(spark)).count() == 0


def test_no_python_in_the_plan(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    plan = uf.filter_urls(pages, uf.default_rules(spark))._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
