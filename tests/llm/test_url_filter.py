from postlens.llm import url_filter

RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
URLS = {
    "https://A.example.NET/x": ("a.example.net", "/x", "net/", "block"),
    "https://example.net/en/1?a=/b": ("example.net", "/en/1", "example.net/en/", "allow"),
    "https://notexample.com/de/1": ("notexample.com", "/de/1", None, "allow"),
    "http://www.example.com/de/#x://y/": ("www.example.com", "/de/", "example.com/de/", "block"),
    "http://example.com/DE/": ("example.com", "/DE/", None, "allow"),
    "http://b.example.org?q=/fr/": ("b.example.org", "", None, "allow"),
    "no scheme.net/": ("", "", None, "allow"),
    "http://spam.bad.com/1": ("spam.bad.com", "/1", None, "block"),
    "http://other.bad.com/1": ("other.bad.com", "/1", None, "block"),
    "http://new.bad.com/1": ("new.bad.com", "/1", None, "block"),
    "http://new.good1.com/1": ("new.good1.com", "/1", None, "allow"),
    "http://new.unknown.xyz/1": ("new.unknown.xyz", "/1", None, "allow"),
    None: ("", "", None, "allow"),
}


def outcomes(spark):
    rows = [("spam.bad.com", True)] * 60 + [("other.bad.com", True)] * 9 + [("other.bad.com", False)]
    rows += [(f"h{i}.good{i % 20}.com", i % 40 == 0) for i in range(400)] + [("once.good1.com", True), (None, True), ("x.com", None)]
    return spark.createDataFrame(rows, "host string, bad boolean")


def test_rules_then_reputation(spark):
    pages = spark.createDataFrame([(i, url, "mine") for i, url in enumerate(URLS)], "page_id long, url string, Host string")
    judged = url_filter.judge_urls(pages, outcomes(spark), RULES)
    assert judged.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    assert {r["url"]: tuple(r)[2:] for r in judged.collect()} == URLS
    assert url_filter.judge_urls(pages.limit(0), outcomes(spark), RULES).collect() == []
    assert {r["verdict"] for r in url_filter.judge_urls(pages, outcomes(spark).limit(0)).collect()} == {"allow"}


def test_few_outcomes_shrink_to_the_domain(spark):
    found = {r["host"]: r["bad_share"] for r in url_filter.host_reputation(outcomes(spark)).collect()}
    assert found["once.good1.com"] < 0.6 < found["other.bad.com"] < found["spam.bad.com"]
    assert all(0 < share < 1 for share in found.values())


def test_registered_domains(spark):
    from pyspark.sql import functions as F

    hosts = spark.createDataFrame([("a.b.example.com",), ("www.shop.co.uk",), ("com",), ("",)], "h string")
    got = [tuple(r) for r in hosts.select(url_filter.url_suffix(F.col("h")), url_filter.registered_domain(F.col("h"))).collect()]
    assert got == [("com", "example.com"), ("co.uk", "shop.co.uk"), ("com", "com"), ("", "")]
