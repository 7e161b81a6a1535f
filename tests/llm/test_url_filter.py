"""URL rules against a plain reading of them, and the models on hosts that the
labels do not name."""

import random
import re

import pytest

from offerflow.llm.url_filter import RULES, Rule, judge, learn

# Addresses made up for these tests.
ODD = [None, "", "no scheme", "http://", "HTTP://WWW.Example.NET", "http://www.example.net/en", "http://www.example.net/en/1?x=/de/", "ftp://example.com/de/a#b",
       "https://notexample.com/de/a", "https://a.org/fr/", "https://org/fr/x", "http://É.NET/ü", "http://net?x", "http://x.net/\nline", "a://b://c.net/", "http://casino.org/fr/1"]


def by_hand(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fitting = [rule for rule in RULES if (host == rule.host or host.endswith("." + rule.host)) and path.startswith(rule.path)]
    rule = max(fitting, key=lambda r: len(r.host + r.path), default=None)
    return host, path, rule and rule.host + rule.path, rule and rule.verdict


def pages(spark, urls):
    return spark.createDataFrame([(k, url, "clash", 1.0) for k, url in enumerate(urls)], "page_id long, url string, host string, difference double")


@pytest.fixture(scope="module")
def model(spark):
    """Learned from hosts of common words and of gambling sites."""
    rng = random.Random(5)
    words = "garden river music travel recipe school museum cinema history science".split()
    path = lambda: f".example/{rng.choice(words)}/{rng.randrange(10**4)}"
    good = [f"{rng.choice(words)}-{rng.choice(words)}{path()}" for _ in range(1500)]
    bad = [f"{rng.choice(['casino', 'bets', 'casino-bets'])}{rng.choice(['-win', '-club', ''])}{path()}" for _ in range(150)]
    return learn(spark.createDataFrame([(x, x in bad, "clash") for x in [*good, *bad, ""]], "address string, rejected boolean, difference string"))


def test_rules_and_parts(spark, model):
    rows = judge(pages(spark, ODD), model).orderBy("page_id").collect()
    for row, url in zip(rows, ODD, strict=True):
        host, path, rule, verdict = by_hand(url)
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")
    assert judge(pages(spark, ODD).limit(0), model).count() == 0
    assert [row.verdict for row in judge(pages(spark, [None, "", "http://"]), model).collect()] == ["allow"] * 3


def test_longest_rule_wins(spark, model):
    rules = [Rule("b.org", "/", "block"), Rule("org", "/x/", "allow"), Rule("a.b.org", "/", "allow")]
    rows = judge(pages(spark, ["http://a.b.org/x/", "http://c.b.org/y", "http://b.org/x/"]), model, rules).orderBy("page_id").collect()
    assert [(row.rule, row.verdict) for row in rows] == [("a.b.org/", "allow"), ("b.org/", "block"), ("b.org/", "block")]


def test_models_judge_hosts_they_have_not_seen(spark, model):
    urls = [f"http://{host}.example/music/{k}" for k, host in enumerate(["casinos-club", "superbets", "casino2000", "music-garden", "history-travel", "river-museum"])]
    assert [row.verdict for row in judge(pages(spark, urls), model, ()).orderBy("page_id").collect()] == ["block"] * 3 + ["allow"] * 3


def test_nothing_to_tell_apart(spark):
    one_kind = learn(spark.createDataFrame([(f"a.example/{k}", False) for k in range(50)], "address string, rejected boolean"))
    none = learn(spark.createDataFrame([], "address string, rejected boolean"))
    for model in (one_kind, none):
        assert [row.verdict for row in judge(pages(spark, ["http://casino.example/"]), model, ()).collect()] == ["allow"]
