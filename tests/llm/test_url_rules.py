"""URL rules against a plain reading of them."""

import random

from rollstream.llm.url_rules import judge_urls


def plainly(url, rules, default="allow"):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut]), rest[cut:].split("?")[0].split("#")[0]
    best = (0, 0)
    rule = verdict = None
    for h, p, v in sorted(rules, key=lambda r: r[2]):
        if (host == h or host.endswith("." + h)) and path.startswith(p) and (len(h + p), len(h)) > best:
            best, rule, verdict = (len(h + p), len(h)), h + p, v
    return host, path, rule, verdict or default


def check(spark, urls, rules, partitions="8"):
    pages = spark.createDataFrame([(i, u, "x", i) for i, u in enumerate(urls)], "page_id int, url string, Host string, row int").repartition(4)
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = judge_urls(pages, table)
        assert found.columns == ["page_id", "url", "row", "host", "path", "rule", "verdict"]
        rows = {r["page_id"]: r for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(rows) == len(urls)
    for i, url in enumerate(urls):
        assert tuple(rows[i])[3:] == plainly(url, rules), url


def test_odd_addresses(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]
    urls = [
        "http://WWW.Example.com/en/1?x=/es/", "http://example.com/en/", "http://example.com/en", "http://badexample.com/en/1", "http://example.com",
        "http://example.com?a", "https://a.net/es/1#x", "a.net/es/", None, "", "http://", "://net/es/", "x?u=http://b.net/es/", "http://É.net/es/",
        "http://a.net\n/es/", "http://a..com/", "http://.com/", "http://com./", "http://com/\n", "http://example.com:80/en/", "http://example.com/en/",
    ]
    check(spark, urls, rules)


def test_nested_rules_and_a_host_with_most_addresses(spark):
    rng = random.Random(5)
    labels, parts = ["a", "b", "a-b", "ab", "0"], ["", "/", "/x", "/x/", "/x/y", "/xy", "/z/"]

    def host():
        return ".".join(rng.choices(labels, k=rng.randint(1, 4)))

    rules = list({(h, p): (h, p, rng.choice(["allow", "block"])) for h, p in ((host(), rng.choice(parts)) for _ in range(60))}.values())
    urls = [f"http://{host() if rng.random() < 0.5 else 'b.a'}{rng.choice(parts)}{rng.choice(['', 'y/z', '?q'])}" for _ in range(3000)]
    check(spark, urls, rules, "16")


def test_no_rows_and_no_rules(spark):
    check(spark, [], [("com", "/", "allow")])
    check(spark, ["http://a.com/", None], [])
    rules = spark.createDataFrame([(None, "/", "block"), ("", "/", "block"), ("com", None, "block"), ("com", "", None)], "host string, path string, verdict string")
    pages = spark.createDataFrame([("http://a.com",), ("http:///",)], "url string")
    assert {(r["url"], r["rule"], r["verdict"]) for r in judge_urls(pages, rules).collect()} == {("http://a.com", "com", "allow"), ("http:///", None, "allow")}
