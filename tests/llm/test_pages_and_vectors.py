"""Web archives, URL rules and vector searches against plain Python."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfstat.llm import exact_search, projected_search, url_filter, warc


def test_archives_round_trip(spark):
    long = "<p>é</p>" * 200
    rows = [(i, f"http://a.example/{i}", long if i % 3 == 0 else f"<b>{i}</b>" * i) for i in range(200)]
    rows += [(500, None, None), (501, "bad\r\nurl", ""), (502, "http://b.example/", "x" * 999), (503, "", "x" * 999)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = warc.write_archives(pages)
    for split in (700, 1 << 25):  # ranges cut records anywhere
        found = {int(r.record_id.removeprefix(warc.RECORD_ID)): r for r in warc.read_archives(archives, split).collect()}
        assert len(found) == len(rows)
        for key, _, html in rows:
            content, record = (html or "").encode(), found[key]
            assert (record.payload_bytes, record.payload_digest) == (len(content), hashlib.sha1(content).hexdigest())
            if html == long and key != 198:
                assert (record.record_type, record.refers_to, record.payload) == ("revisit", f"{warc.RECORD_ID}198", None)
            else:
                assert (record.record_type, record.refers_to, bytes(record.payload)) == ("response", None, content)
    assert warc.read_archives(warc.write_archives(pages.where("false"))).count() == 0


def test_repeated_and_missing_keys_keep_their_payloads(spark):
    shared, other = "a" * 2000, "b" * 2000
    rows = [(1, "u", shared), (1, "u", other), (2, "u", shared), (None, "u", shared), (3, "u", other), (3, "u", other)]
    found = warc.read_archives(warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))).collect()
    digest = {text: hashlib.sha1(text.encode()).hexdigest() for text in (shared, other)}
    assert sorted((r.record_id.removeprefix(warc.RECORD_ID), r.payload_digest, r.refers_to or "") for r in found) == sorted([
        ("1", digest[shared], f"{warc.RECORD_ID}2"), ("1", digest[other], f"{warc.RECORD_ID}3"), ("2", digest[shared], ""),
        ("", digest[shared], ""), ("3", digest[other], ""), ("3", digest[other], ""),
    ])


def test_the_longest_rule_decides(spark):
    rules = [url_filter.Rule("block", "net", "/"), url_filter.Rule("allow", "example.net", "/en/")]
    expected = {
        "http://Example.NET/en/a?x#y": ("example.net", "/en/a", "example.net/en/", "allow"),
        "http://a.example.net/de/": ("a.example.net", "/de/", "net/", "block"),
        "http://anexample.net/en/": ("anexample.net", "/en/", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?q=/": ("a.net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in expected], "url string, host string")
    rows = url_filter.judge(pages, rules).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows} == expected
    assert {r.verdict for r in url_filter.judge(pages, []).collect()} == {"allow"}


def test_cascade_is_exact():
    universe = {f"host{i}/" for i in range(20000)}
    listed = {key for key in universe if key.endswith("7/")}
    first = url_filter.Bloom(listed, 0.1, 0)
    cascade = url_filter.Cascade(first, listed, {key for key in universe - listed if key in first})
    assert len(cascade.levels) > 2
    assert {key for key in universe if key in cascade} == listed


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((6, 16))
    values = centres[rng.integers(0, 6, 1500)] + 0.4 * rng.standard_normal((1500, 16))
    values /= np.linalg.norm(values, axis=1)[:, None]
    values[700:720] = values[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(values.astype(np.float32))]
    rows += [(2000, None), (2020, [float("nan")] * 16), (2040, [None] + [0.5] * 15), (2060, [0.0] * 16), (2080, [1.0, 2.0])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def test_exact_search_matches_brute_force(vectors):
    rows = exact_search.highest_products(vectors, F.col("vec_id") % 20 == 0, k=5).collect()
    usable = {r.vec_id: np.floor(np.array(r.embedding, float) * 1024) for r in vectors.where("vec_id < 1500 OR vec_id = 2060").collect()}
    expected = set()
    for query in (i for i in usable if i % 20 == 0):
        best = sorted((-int(usable[i] @ usable[query]), i) for i in usable if i != query)[:5]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in rows} == expected


def test_projected_search_finds_nearly_all(vectors):
    rows = projected_search.nearest(vectors, F.col("vec_id") % 20 == 0, k=10).collect()
    usable = {r.vec_id: np.array(r.embedding, float) for r in vectors.where("vec_id < 1500").collect()}
    found = {(r.query_id, r.vec_id): r.score for r in rows}
    assert all(abs(score - usable[a] @ usable[b]) < 1e-12 for (a, b), score in found.items())
    queries = [i for i in usable if i % 20 == 0]
    best = {(q, i) for q in queries for _, i in sorted((-(usable[i] @ usable[q]), i) for i in usable if i != q)[:10]}
    assert len(rows) == 10 * len(queries) and len(best & found.keys()) >= 0.9 * len(best)
    assert projected_search.nearest(vectors.where("false"), F.col("vec_id") % 20 == 0).count() == 0
