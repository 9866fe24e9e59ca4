"""Verdicts on addresses, against plain rule matching and a plain character model. The addresses are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

from tidemark.llm.url_filter import LONGEST, PRIOR, START, _difference, _learn, judge_urls, page_verdicts

RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "shop.org/"))


def test_hosts_paths_and_rules(spark):
    urls = {
        None: ("", "", None), "": ("", "", None), "no scheme.net/": ("", "", None), "://": ("", "", None),
        "HTTP://WWW.Example.NET/en/A?b=/c": ("www.example.net", "/en/A", "example.net/en/"), "x://example.net/EN/": ("example.net", "/EN/", "net/"),
        "http://a.net": ("a.net", "", None), "http://a.net?x://b.org/": ("a.net", "", None), "http://planet/": ("planet", "/", None),
        "http://a.net/#top": ("a.net", "/", "net/"), "http://É.shop.org/\n/?q": ("É.shop.org", "/\n/", "shop.org/"), "http://badshop.org/": ("badshop.org", "/", None),
    }
    table = spark.createDataFrame([(url, "x", i) for i, url in enumerate([*urls, "http://a.net/#top"])], "url string, host string, page_id long")
    got = judge_urls(table, rules=RULES).collect()
    assert len(got) == len(urls) + 1
    for row in got:
        assert (row["host"], row["path"], row["rule"]) == urls[row["url"]]
        if row["rule"]:
            assert row["verdict"] == dict((rule, verdict) for verdict, rule in RULES)[row["rule"]]
    assert judge_urls(table.where("page_id < 0")).count() == 0
    assert {row["verdict"] for row in judge_urls(table, rules=()).collect()} == {"allow"}


def _plain_difference(address, examples):
    """The interpolated log-likelihoods from their definition."""
    grams = [Counter(), Counter()]
    for text, rejected in examples:
        for at in range(LONGEST, len(text) + 1):
            grams[rejected].update(text[at - n:at] for n in range(1, LONGEST + 1))
    follow = [Counter(), Counter()]
    for kind in (0, 1):
        for gram, n in grams[kind].items():
            follow[kind][gram[:-1]] += n

    def share(kind, gram):
        if len(gram) == 1:
            return (grams[kind][gram] + 1) / (follow[kind][""] + 256)
        return (grams[kind][gram] + PRIOR * share(kind, gram[1:])) / (follow[kind][gram[:-1]] + PRIOR)

    ends = range(LONGEST, len(address) + 1)
    return sum(math.log(share(1, address[at - LONGEST:at]) / share(0, address[at - LONGEST:at])) for at in ends) / len(ends)


def test_model_equals_a_plain_one(spark):
    draw = random.Random(4)
    word = lambda letters: "".join(draw.choice(letters) for _ in range(draw.randrange(3, 9)))
    examples = [(START * (LONGEST - 1) + word("abcde") + ".org/" + word("abcde"), False) for _ in range(60)]
    examples += [(START * (LONGEST - 1) + word("abxyz") + ".org/" + word("axyz"), True) for _ in range(40)]
    model = _learn(spark.createDataFrame([(*example, 1) for example in examples], "address string, rejected boolean, n long"))
    tested = [text for text, _ in examples[::9]] + [START * (LONGEST - 1) + "abxc.org/dea", START * (LONGEST - 1) + "qqq"]
    rows = _difference(spark.createDataFrame([(text,) for text in set(tested)], "address string"), model).collect()
    assert {row["address"] for row in rows} == set(tested)
    for row in rows:
        assert abs(row["x"] - _plain_difference(row["address"], examples)) < 1e-6, row


def test_rare_grams_count_beside_very_many_others(spark):
    draw = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyz0123456789-"
    examples = [(START * (LONGEST - 1) + "".join(draw.choices(letters, k=12)), i % 3 == 0) for i in range(6000)]
    model = _learn(spark.createDataFrame([(*example, 1) for example in examples], "address string, rejected boolean, n long"))
    assert model.count() > 1 << 17
    for row in _difference(spark.createDataFrame(examples[:6], "address string, rejected boolean"), model).collect():
        assert abs(row["x"] - _plain_difference(row["address"], examples)) < 1e-6, row


def test_addresses_without_a_rule_follow_what_they_look_like(spark):
    draw = random.Random(6)
    name = lambda letters: "".join(draw.choice(letters) for _ in range(8))
    rows = [(f"http://{name('abcdefgh')}.{'good' if i % 2 else 'else'}.org/{i}", "allow") for i in range(800)]
    rows += [(f"http://{name('stuvwxyz')}.{'bad' if i % 2 else 'else'}.org/{i}", "block") for i in range(800)]
    found = judge_urls(spark.createDataFrame(rows, "url string, expected string"), rules=(("allow", "good.org/"), ("block", "bad.org/")))
    assert found.where("rule is null and verdict = expected").count() > 0.97 * 800


def test_every_page_is_judged_without_python(spark, sf001):
    found = page_verdicts(spark, sf001)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Join" not in plan
    assert found.count() == spark.read.parquet(f"{sf001}/pages.parquet").count() and found.where("verdict is null").count() == 0
