"""URL verdicts against a check of every rule for every URL."""

import random

from homescope.llm import url_rules

SCHEMA = "page_id long, url string, rule string, key string"


def plain_verdict(url, rules, default="allow"):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:end], rest[end:]
        path = path[:min([path.index(c) for c in "?#" if c in path], default=len(path))]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fitting = []
    for verdict, rule in rules:
        name, slash, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith(slash + start):
            fitting.append((len(rule), rule, verdict))
    rule, verdict = max(fitting)[1:] if fitting else (None, default)
    return host, path, rule, verdict


def test_verdicts_match_plain_check(spark):
    random.seed(6)
    labels = ["a", "b", "ab", "org", "com", "example"]
    paths = ["", "/", "/es", "/es/", "/en/1", "/en/12?x=/es/", "#/es/", "?q", "/en/1\n2", "/é/ü"]
    rules = list(url_rules.RULES) + [
        (random.choice(["allow", "block"]), rule) for rule in sorted({
            ".".join(random.choices(labels, k=random.randint(1, 3))) + random.choice(["", "/", "/e", "/en/"])
            for _ in range(60)})]
    urls = [random.choice(["http://", "HTTPS://", "x://y://", ""])
            + ".".join(random.choices([*labels, "Example", "ORG"], k=random.randint(1, 4)))
            + random.choice(paths) for _ in range(600)]
    urls += [None, "", "://", "http://", "no scheme", "http://www.example.org/en/1840"] + urls[:50]
    urls += ["http://hot.example.org/es/1"] * 500
    pages = spark.createDataFrame([(i, u, "x", None) for i, u in enumerate(urls)], SCHEMA)
    found = {r["page_id"]: tuple(r)[1:] for r in url_rules.judge_urls(pages, rules).collect()}
    assert found == {i: plain_verdict(u, rules) for i, u in enumerate(urls)}


def test_sweep_carries_open_rules_between_partitions(spark):
    hosts = [(f"h{i}.net", f"/p/{i}") for i in range(2000)]
    pages = spark.createDataFrame([(i, f"http://{h}{p}", None, None) for i, (h, p) in enumerate(hosts)],
                                  SCHEMA).repartition(8)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = url_rules.judge_urls(pages, [("block", "net/p"), ("allow", "h7.net/")]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert {r["page_id"] for r in found if r["verdict"] == "allow"} == {7}
    assert {r["rule"] for r in found} == {"net/p", "h7.net/"}


def test_empty_table(spark):
    assert url_rules.judge_urls(spark.createDataFrame([], SCHEMA)).count() == 0
