"""Rules and URLs made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tidewater.llm.url_rules import RULE_SCHEMA, judged


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def expected(urls, rules, otherwise="allow"):
    out = []
    for i, url in urls:
        rest = (url or "").partition("://")[2]
        host = lower(re.match(r"[^/?#]*", rest)[0])
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        fits = [(len(h + p), len(h), v, h + (p or "")) for v, h, p in ((v, lower(h), p or "") for v, h, p in rules if h and v) if f".{host}".endswith(f".{h}") and path.startswith(p) and host]
        best = max(fits, default=(0, 0, otherwise, None))
        out.append((i, host, path, best[3], best[2]))
    return sorted(out, key=repr)


def found(spark, urls, rules, **options):
    pages = spark.createDataFrame(urls, "page_id long, url string").withColumn("host", F.lit("clash")).withColumn("row", F.lit(1)).repartition(3)
    return sorted((tuple(r) for r in judged(pages, spark.createDataFrame(rules, RULE_SCHEMA), **options).collect()), key=repr)


def test_odd_urls_and_rules(spark):
    rules = [
        ("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "Example.ORG", "/en/1"), ("allow", "example.org", "/en/1"), ("block", "com", ""), ("allow", "com", "/fr/"),
        ("allow", "a.com", "/fr/x"), ("block", "com", "/fr/xy/z"), ("block", None, "/"), (None, "net", "/"), ("block", "", "/"), ("block", "site.net", None), ("block", "com", "/\U0010ffff"),
    ]
    urls = [
        "http://example.org/es/1", "https://www.EXAMPLE.org/en/12?x=/es/", "http://badexample.org/es/", "http://example.org", "http://org/", "x.org/", None, "", "://", "http:///path",
        "http://a.com/fr/xy/z", "http://b.a.com/fr/x", "http://b.com/fr/#/x", "http://b.com/f", "http://b.com?fr", "ftp://site.net:80/", "http://site.net/a\nb", "http://a..com/fr/", "http://com./", "http://b.com/\U0010ffff\U0010ffff",
        "http://é.com/ü://x.org/",
    ]
    rows = [(k % 7 or None, u) for k, u in enumerate(urls * 2)]
    assert found(spark, rows, rules) == expected(rows, rules)
    assert found(spark, rows, [], otherwise="block") == expected(rows, [], "block")
    assert found(spark, [], rules) == []


def test_nested_rules_and_a_crowded_host(spark):
    rng = random.Random(3)
    hosts = ["com", "a.com", "b.a.com", "c.com", "org", "x.org"]

    def path(n):
        return "/" + "".join(rng.choice("ab/") for _ in range(rng.randrange(n)))

    rules = list({(h, p): (rng.choice(["allow", "block"]), h, p) for h, p in ((rng.choice(hosts), path(6)) for _ in range(80))}.values())
    urls = [(k, f"http://{'a.com' if k % 3 else rng.choice(hosts)}{path(10)}") for k in range(600)] + [(k, "http://b.a.com/ab") for k in range(300)]
    assert found(spark, urls, rules) == expected(urls, rules)


def test_plan_runs_no_python(spark):
    pages, rules = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string"), spark.createDataFrame([("block", "org", "/")], RULE_SCHEMA)
    plan = judged(pages, rules)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Cartesian" not in plan and "NestedLoop" not in plan
