"""Verdicts on web addresses against plain Python.  All addresses are made up for the tests."""

import random
import re

from feedmatch.llm.urls import judge_urls


def by_hand(url, rules):
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.partition("://")[2]).groups()
    host = host.lower()
    fits = [(len(h + p), v, h + p) for v, h, p in rules if ("." + host).endswith("." + h) and path.startswith(p)]
    _, verdict, rule = max(fits, default=(0, "allow", None))
    return host, path, rule, verdict


def test_verdicts_equal_those_of_every_rule_tried_on_every_address(spark):
    dice = random.Random(5)
    name = lambda most: ".".join(dice.choices("ab", k=dice.randint(1, most)))
    way = lambda most: "".join(dice.choices("/xy", k=dice.randint(0, most)))
    rules = sorted({(dice.choice(["allow", "block"]), name(3), way(3)) for _ in range(25)})
    urls = {f"http://{name(5)}{way(6)}{dice.choice(['', '?a.b/x', '#/x'])}" for _ in range(600)}
    urls |= {"http://a..b/x", "http://.a/", "http://a./", "http:///x", "http://" + "x." * 20_000 + "a.b/x" + "y" * 20_000}
    table = spark.createDataFrame(rules, "verdict string, host string, path string")
    found = judge_urls(spark.createDataFrame([(x,) for x in urls], "url string"), table).collect()
    assert {x.url: (x.host, x.path, x.rule, x.verdict) for x in found} == {x: by_hand(x, rules) for x in urls}
    assert len(found) == len(urls)


def test_without_rules_every_address_gets_the_default(spark):
    pages = spark.createDataFrame([("http://a.org/x",), (None,)], "url string")
    found = judge_urls(pages, spark.createDataFrame([], "verdict string, host string, path string"), otherwise="block").collect()
    assert {(x.host, x.rule, x.verdict) for x in found} == {("a.org", None, "block"), ("", None, "block")}
