import re

from homematch.llm import url_filter


def judged(url, rules, default="allow"):
    """The verdict by trying every rule."""
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = match.groups() if match else ("", "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), len(h), h + p, action) for action, h, p in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, max(fits)[2], max(fits)[3]) if fits else (host, path, None, default)


def test_every_url_gets_its_longest_rule(spark):
    rules = [*url_filter.DEFAULT_RULES, ("block", "a.example.org", "/x"), ("allow", "b.com", "/x/yy")]
    urls = [None, "", "no scheme", "http://", "http://NET/", "http://x.net", "http://x.net?q", "https://x.net/a?b#c",
            "ftp://www.example.net/en/1", "http://example.net/en", "http://notexample.com/de/", "http://example.com/de/",
            "http://a.a.example.org/xyz", "http://org/fr/?q=http://net/", "http://b.com/x/yyy", "http://ÀB.com/x/yy",
            "http://b.com/x/yyy", "http://net#/", "http://.net/", "http://x.net/\nsecond line", "http://q/" + "long/" * 9000]
    pages = spark.createDataFrame([(i % 18, u, "allow") for i, u in enumerate(urls)],
                                  "page_id bigint, url string, verdict string")
    frame = spark.createDataFrame(rules, url_filter.RULE_TYPE)
    expected = sorted((i % 18, *map(str, judged(u, rules))) for i, u in enumerate(urls))
    for limit in ("10m", "-1"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        rows = url_filter.judge_urls(pages, frame).collect()
        assert sorted((r.page_id, r.host, r.path, str(r.rule), r.verdict) for r in rows) == expected
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_empty_pages_and_rules(spark):
    pages = spark.createDataFrame([(1, "http://x.net/")], "page_id bigint, url string")
    no_rules = spark.createDataFrame([], url_filter.RULE_TYPE)
    assert url_filter.judge_urls(pages, no_rules, default="block").first().verdict == "block"
    assert url_filter.judge_urls(pages.limit(0), no_rules).count() == 0
