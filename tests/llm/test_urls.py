"""URL parts, rules and the accuracy of the trees on held-out addresses."""

import random

from tripwright.llm.urls import judge_urls


def test_longest_rule_wins(spark):
    cases = {"http://a.org/x": ("a.org", "/x", "org/", "allow"), "HTTP://EXAMPLE.org/es/1?q#f": ("example.org", "/es/1", "example.org/es/", "block"),
             "https://www.example.org/en/12": ("www.example.org", "/en/12", "example.org/en/1", "block"),
             "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"), "x://b.com/DE/": ("b.com", "/DE/", None, None),
             "x://b.com/de/y://z": ("b.com", "/de/y://z", "com/de/", "block"), "b.org/x": ("", "", None, None),
             None: ("", "", None, None), "": ("", "", None, None), "x://c.org?u=/": ("c.org", "", None, None)}
    rows = list(enumerate(cases))
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    for key, url in rows:
        host, path, rule, verdict = cases[url]
        assert (got[key].host, got[key].path, got[key].rule) == (host, path, rule), url
        assert got[key].verdict == verdict or verdict is None and got[key].verdict in ("allow", "block")


def test_trees_judge_held_out_addresses(spark):
    draw = random.Random(4)  # made-up addresses: long ones with many digits and parameters are unwanted
    def url(good):
        if good:
            return f"https://site{draw.randrange(9)}.net/articles/{draw.choice(['river', 'history', 'music'])}"
        return f"https://x{draw.randrange(10**6)}.biz/{draw.randrange(10**9)}/p?id={draw.randrange(10**6)}&ref={draw.randrange(99)}"
    rows = [(i, url(i % 2), bool(i % 2)) for i in range(600)]
    labels = spark.createDataFrame([r[1:] for r in rows if r[0] < 400], "url string, allowed boolean")
    got = judge_urls(spark.createDataFrame([r[:2] for r in rows], "page_id long, url string"), rules=(), labels=labels)
    assert sum((r.verdict == "allow") == bool(r.page_id % 2) for r in got.where("page_id >= 400").collect()) >= 195


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
