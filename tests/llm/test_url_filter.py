"""URL rules against a plain scan of all rules."""

from pyspark.sql import functions as F

from carelake.llm import queries, url_filter

URLS = [
    None, "", "no-scheme.com/en/", "http://", "https://WWW.Example.com/en/x?q=/fr/", "http://example.com/en/",
    "http://m.example.com/en/9#top", "http://example.com", "http://badexample.com/en/", "ftp://a.b.net/es/",
    "http://net/fr/x", "http://a.net?x=/es/", "http://x.com/a://b/", "http://x.com/a://b/", "http://ÉX.com/é",
]


def brute(host, path, rules):
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0])), default=None)
    return (best[0] + best[1], best[2]) if best else (None, "allow")


def judged(spark, urls, rules):
    rows = spark.createDataFrame([(u, "mine") for u in urls], "url string, rule string")
    parts = rows.select("*", url_filter.url_host(F.col("url")).alias("host"), url_filter.url_path(F.col("url")).alias("path"))
    return parts.withColumn("judged", url_filter.url_verdict(spark, F.col("host"), F.col("path"), rules)).collect()


def test_equals_a_scan_of_all_rules(spark):
    rows = judged(spark, URLS, queries.URL_RULES)
    assert len(rows) == len(URLS)
    for row in rows:
        assert tuple(row.judged) == brute(row.host, row.path, queries.URL_RULES), row
    by_url = {r.url: (r.host, r.path) for r in rows}
    assert by_url["https://WWW.Example.com/en/x?q=/fr/"] == ("www.example.com", "/en/x")
    assert by_url[None] == by_url["no-scheme.com/en/"] == ("", "")


def test_shared_keys_are_told_apart(tmp_path, monkeypatch):
    monkeypatch.setattr(url_filter.xxhash, "xxh64_intdigest", lambda text: 7)
    rules = [("a.com", "/", "block"), ("b.com", "/", "allow"), ("b.com", "/x", "block")]
    (tmp_path / "rules").write_bytes(url_filter.digest_file(rules))
    found = url_filter.RuleFile(str(tmp_path / "rules")).match([("m.b.com", "/x/y"), ("b.com", "/"), ("c.com", "/x")])
    assert found == {("m.b.com", "/x/y"): ("b.com/x", "block"), ("b.com", "/"): ("b.com/", "allow")}


def test_no_rules_and_repeated_rules(spark):
    assert {r.judged.verdict for r in judged(spark, URLS, [])} == {"allow"}
    rows = judged(spark, ["http://a.com/"], [("a.com", "/", "allow"), ("a.com", "/", "block")])
    assert tuple(rows[0].judged) == ("a.com/", "block")


def test_odd_pages(spark, odd_dir):
    pages = spark.read.parquet(f"{odd_dir}/pages.parquet")
    found = queries.page_url_verdicts(spark, odd_dir)
    assert found.count() == pages.count() and found.where("verdict is null or host is null or path is null").count() == 0
