"""URL rules and revisits against plain row-by-row versions on made-up pages and captures."""

from __future__ import annotations

import itertools
import random
from datetime import datetime, timedelta

from cabcast.llm import revisits, url_rules

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
         ("net", "/es/old", "allow"), ("example.com", "/en/x", "allow")]


def plain_verdict(host: str, path: str) -> tuple[str | None, str]:
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES if ("." + host).endswith("." + h) and path.startswith(p)]
    return max(fits)[2:] if fits else (None, "allow")


def test_rules_match_a_plain_search(spark):
    hosts = ["example.com", "WWW.Example.com", "a.www.example.com", "notexample.com", "x.net", "net", "com", "example.org", "", "example.com:80", "comnet"]
    paths = ["", "/", "/en", "/en/", "/en/x/y", "/es/", "/es/old?q=/en/", "/es/older#x", "?/en/", "#/en/", "/EN/"]
    urls = [f"http://{h}{p}" for h, p in itertools.product(hosts, paths)] + [None, "", "no scheme", "a://b://c/en/", "http://example.com/en/\nx"]
    pages = spark.createDataFrame([(i, u, "h", "p") for i, u in enumerate(urls)] + [(0, urls[0], "h", "p")], "page_id long, url string, host string, rule string")
    found = url_rules.judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()
    assert len(found) == len(urls) + 1
    for row in found:
        _, there, rest = (urls[row["page_id"]] or "").partition("://")
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        assert (row["host"], row["path"]) == (host, path)
        assert (row["rule"], row["verdict"]) == plain_verdict(host, path), row


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert [r["verdict"] for r in url_rules.judge_urls(pages, none, default="block").collect()] == ["block"]
    assert url_rules.judge_urls(pages.limit(0), none).count() == 0


SCHEMA = "record_id string, kind string, url string, fetched_at timestamp, status int, headers map<string,string>, payload string"


def test_revisits_match_a_plain_search(spark):
    draw, records = random.Random(5), []
    for i in range(400):
        full = draw.random() < 0.5
        tag = draw.choice([None, '"1"', 'W/"1"', '"2"'])
        records.append((f"r{i:03}", "response" if full else "revisit", draw.choice(["http://A.com/x", "https://www.a.com:443/x#f", "http://b.org", None]),
                        draw.choice([None, *(datetime(2024, 1, 1, 0, m) for m in range(50))]), draw.choice([200, 200, 404]) if full else 304,
                        {"ETag": tag, "Server": f"s{i}", "Date": f"d{i}"} if tag else {"date": f"d{i}"}, f"body {i}" if full else None))
    found = {r["record_id"]: r for r in revisits.resolve_revisits(spark.createDataFrame(records, SCHEMA)).collect()}
    pages = {"http://A.com/x": 1, "https://www.a.com:443/x#f": 1, "http://b.org": 2}
    assert len(found) == sum(r[1] == "revisit" for r in records)
    for own in (r for r in records if r[1] == "revisit"):
        earlier = [r for r in records if r[1] == "response" and r[4] == 200 and own[2] and r[2] and pages[r[2]] == pages[own[2]]
                   and own[3] and r[3] and r[3] < own[3]]
        row = found[own[0]]
        if not earlier:
            assert (row["outcome"], row["refers_to"], row["payload"]) == ("missing", None, None)
            continue
        source = max(earlier, key=lambda r: (r[3], r[0]))
        tag, old = (r[5].get("ETag", "").replace("W/", "") for r in (own, source))
        assert row["refers_to"] == source[0]
        if tag and tag != old and old or tag and not old:
            assert (row["outcome"], row["payload"]) == ("changed", None)
        else:
            assert (row["outcome"], row["payload"], row["headers"]["date"]) == ("resolved", source[6], own[5].get("Date", own[5].get("date")))
            assert row["headers"].get("server") == source[5].get("Server")


def test_no_captures(spark):
    assert revisits.resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_of_repeated_header_names_counts(spark):
    # made-up headers whose names differ in case only
    at = datetime(2026, 3, 2)
    rows = [("a", "response", "http://x.com/", at, 200, {"Set-Cookie": "one", "set-cookie": "two", "ETag": "t"}, "page"),
            ("b", "revisit", "http://x.com/", at + timedelta(hours=1), 304, {"etag": "t", "ETag": "old", "Date": "now"}, None)]
    found = revisits.resolve_revisits(spark.createDataFrame(rows, SCHEMA)).first()
    assert (found["outcome"], found["payload"]) == ("resolved", "page")
    assert found["headers"] == {"set-cookie": "two", "etag": "t", "date": "now"}
