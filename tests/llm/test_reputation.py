"""Url rules and host reputations."""

from __future__ import annotations

import re

import pytest

from tomo.llm.reputation import host_reputations, judge_urls

RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
         ("block", "net/es/"))


def plain(url: str | None) -> tuple:
    """Host, path, rule and verdict, one url at a time."""
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(rule), rule, verdict) for verdict, rule in RULES
            if f".{host}".endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/"):])]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def unlabelled(spark):
    return spark.createDataFrame([], "url string, bad boolean")


def test_rules_equal_plain_version(spark):
    urls = ["http://WWW.Example.com/en/1", "https://a.example.com/en/x?y#z", "https://a.example.com/es/",
            "https://notexample.com/en/1", "http://x.net/es/a://b", "x.net/es/", None, "", "://", "a://b",
            "http://com", "http://com?/", "http://É.com/Ñ\n/b", "http://x.org/en/", "http://x.net/ES/"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate([*urls, *urls])],
                                  "page_id long, url string, host string")
    found = {r.page_id: r for r in judge_urls(pages, RULES, unlabelled(spark)).collect()}
    assert len(found) == 2 * len(urls)
    for i, url in enumerate([*urls, *urls]):
        host, path, rule, verdict = plain(url)
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict in ("allow", "block") and verdict in (None, found[i].verdict)


def test_reputation_follows_evidence(spark):
    """Few bad pages do not block a host of a good domain; many do. Unseen hosts take after
    their domain."""
    rows = [(f"h{i}.good.org", False) for i in range(40) for _ in range(5)]
    rows += [("one.good.org", True)] + [("bad.good.org", True)] * 60
    rows += [(f"s{i}.spam.co.uk", True) for i in range(40) for _ in range(5)] + [("new.spam.co.uk", None)]
    rows += [("new.good.org:80", None), ("10.0.0.1", None), ("", None)]
    found = {r.host: r for r in host_reputations(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    assert found["bad.good.org"].bad_share_bound > 0.5 > found["one.good.org"].bad_share_bound
    assert found["new.spam.co.uk"].bad_share > 0.8 and found["new.good.org:80"].bad_share < 0.4
    assert found["bad.good.org"].bad_share > found["one.good.org"].bad_share > found["h1.good.org"].bad_share


@pytest.mark.parametrize("rows", [[], [(1, "http://x.org/")]])
def test_without_labels_nothing_is_blocked(spark, rows):
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), RULES,
                       unlabelled(spark)).collect()
    assert [r.verdict for r in found] == ["allow"] * len(rows)


def test_bad_hosts_are_blocked(spark):
    rows = [(i, f"http://h{i % 2}.org/", i % 2 == 1) for i in range(200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    found = judge_urls(pages, RULES, pages)
    assert {(r.host, r.verdict) for r in found.collect()} == {("h0.org", "allow"), ("h1.org", "block")}
