"""Revisits of pages. All addresses and headers are made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tickmill.llm.revisits import canonical_url, latest_response, resolve_revisits

KINDS = "record_id long, url string, captured_at timestamp, kind string, headers map<string,string>, body string"
START = datetime(2026, 1, 1)


def test_addresses_of_one_page_have_one_form(spark):
    same = ["http://A.example/x?b=2&a=1#top", "https://a.example:443/x/?a=1&b=2", " a.example/x?a=1&&b=2 "]
    rows = spark.createDataFrame([(url,) for url in [*same, "a.example/X?a=1&b=2", None, ""]], "url string")
    found = [r[0] for r in rows.select(canonical_url(F.col("url"))).collect()]
    assert found == ["a.example/x?a=1&b=2"] * 3 + ["a.example/X?a=1&b=2", None, ""]


@pytest.mark.parametrize("block", ["hour", "month"])
def test_latest_response_matches_a_plain_walk(spark, block):
    rng = random.Random(1)
    rows = []
    for i in range(600):
        at = None if i % 97 == 0 else START + timedelta(minutes=rng.randrange(6000))
        rows.append((i, rng.choice(["a/1", "a/1", "a/2", "b", None]), at, rng.choice(["response", "revisit", "request"]), None, None))
    want, last = {r[0]: None for r in rows if r[3] == "revisit" and r[1] and r[2]}, {}
    for i, url, at, kind, _, _ in sorted((r for r in rows if r[1] and r[2]), key=lambda r: (r[2], r[0])):
        if kind == "revisit":
            want[i] = last.get(url)
        elif kind == "response":
            last[url] = i
    found = {r.record_id: r.response_key for r in latest_response(spark.createDataFrame(rows, KINDS), block).collect()}
    assert found == want


def test_validators_and_headers(spark):
    day = lambda n: START + timedelta(days=n)
    rows = [
        (1, "http://p.example/", day(0), "response", {"ETag": '"a"', "Content-Length": "9", "Server": "old"}, "first"),
        (2, "https://p.example", day(1), "revisit", {"etag": 'W/"a"', "Content-Length": "0", "SERVER": "new", "Age": "3"}, None),
        (3, "http://p.example/", day(2), "revisit", {"ETag": '"b"'}, None),
        (4, "http://p.example/", day(3), "revisit", None, None),
        (5, "http://q.example/", day(1), "revisit", {}, None),
        (6, "http://q.example/", day(2), "response", {"Last-Modified": "Mon"}, None),
        (7, "http://q.example/", day(3), "revisit", {"Last-Modified": "Tue"}, None),
        (8, None, None, "revisit", {"A": "1", "a": "2"}, None),
    ]
    found = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, KINDS)).collect()}
    assert {i: (r.outcome, r.response_id, r.body) for i, r in found.items()} == {
        2: ("resolved", 1, "first"),
        3: ("changed", 1, None),
        4: ("resolved", 1, "first"),
        5: ("missing", None, None),
        7: ("changed", 6, None),
        8: ("missing", None, None),
    }
    assert found[2].headers == {"etag": 'W/"a"', "content-length": "9", "server": "new", "age": "3"}
    assert set(found[8].headers) == {"a"}


def test_repeated_rows_do_not_multiply(spark):
    day = lambda n: START + timedelta(days=n)
    response = (1, "http://p.example/", day(0), "response", {"ETag": '"a"'}, "first")
    revisit = (2, "http://p.example/", day(1), "revisit", {"ETag": '"a"'}, None)
    rows = spark.createDataFrame([response, response, revisit, revisit], KINDS)
    found = resolve_revisits(rows.selectExpr("*", "'x' AS page", "7 AS row_no", "0 AS response_id")).collect()
    assert [(r.record_id, r.response_id, r.body) for r in found] == [(2, 1, "first")] * 2


def test_empty_table(spark):
    assert resolve_revisits(spark.createDataFrame([], KINDS)).count() == 0
