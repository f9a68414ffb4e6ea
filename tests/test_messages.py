"""Message decoding, current state and live metrics against a plain-Python reading."""

from __future__ import annotations

import json
import os
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from shelfstat.plans import messages
from tests import plain_messages as ref
from tests.oracle import spark_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark, data_root):
    root = os.path.join(data_root, request.param)
    rows = spark.read.parquet(os.path.join(root, "product_messages.parquet")).collect()
    decoded = {r.msg_id: (r.kafka_partition, r.kafka_offset, r.kafka_ts) + ref.decode(r.value) for r in rows}
    return root, decoded


def _norm(rows):
    return [tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in rows]


def test_decode_stream(spark, case):
    root, decoded = case
    want = {(mid,) + d[3:] for mid, d in decoded.items()}
    got = spark_rows(messages.decode_product_events(spark, root))
    assert len(got) == len(decoded)
    assert set(got) == want


def test_decode_restart_adds_nothing(spark, case):
    root, decoded = case
    first = messages.decode_product_events(spark, root).count()
    assert messages.decode_product_events(spark, root).count() == first == len(decoded)


def test_undecodable(spark, case):
    root, decoded = case
    want = {(mid, d[0], d[1], d[-1]) for mid, d in decoded.items() if d[-1] is not None}
    assert set(spark_rows(messages.undecodable_messages(spark, root))) == want


def _current(decoded):
    best = {}
    for mid, d in decoded.items():
        fields, ts = d[3:11], d[11]
        if d[-1] is not None or fields[0] is None or ts is None:
            continue
        key = (ts, d[2], mid)
        if fields[0] not in best or key > best[fields[0]][0]:
            best[fields[0]] = (key, fields)
    return {pid: v for pid, v in best.items()}


def _clean(f):
    pid, name, cat, dp, ap, pct, r, n = f
    if cat is None or dp is None or r is None or not (dp > 0) or not (r > 0):
        return False
    return all(v is not None for v in f)


def _round2(x):
    if x in (float("inf"), float("-inf")):
        return x
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def _summary(rows):
    groups = {}
    for f in rows:
        groups.setdefault(f[2], []).append(f)
    out = set()
    for cat, fs in groups.items():
        out.add((cat, len(fs), _round2(sum(f[3] for f in fs) / len(fs)),
                 _round2(sum(f[6] for f in fs) / len(fs)), sum(f[7] for f in fs)))
    return out


def test_current_products_job_matches_batch_state(spark, case):
    root, decoded = case
    cur = _current(decoded)
    want = {(pid,) + tuple(v[1][1:]) + (v[0][0], v[0][2]) for pid, v in cur.items()}
    got = set(spark_rows(messages.current_products_job(spark, root)))
    assert got == want
    # Running the job again resumes from its checkpoint and changes nothing.
    assert set(spark_rows(messages.current_products_job(spark, root))) == want


def test_category_summary_current_products(spark, case):
    root, decoded = case
    rows = [v[1] for v in _current(decoded).values() if _clean(v[1])]
    got = spark_rows(messages.category_summary_current_products(spark, root))
    assert set(got) == _summary(rows)
    assert [r[1] for r in got] == sorted((r[1] for r in got), reverse=True)


def test_top_rated_current_products(spark, case):
    root, decoded = case
    rows = [v[1] for v in _current(decoded).values() if _clean(v[1]) and v[1][6] > 4.5 and v[1][7] > 35000]
    want = sorted(rows, key=lambda f: (-f[7], f[0]))[:20]
    assert spark_rows(messages.top_rated_current_products(spark, root)) == [tuple(r) for r in want]


def test_live_metrics(spark, case):
    root, decoded = case
    rows = [d[3:11] for d in decoded.values() if d[-1] is None and _clean(d[3:11])]
    got = set(spark_rows(messages.live_category_metrics_job(spark, root)))
    assert got == _summary(rows)


def test_encode_round_trip(spark, sf_medium):
    df = messages.encode_listing_events(spark, sf_medium)
    listing = spark.read.parquet(os.path.join(sf_medium, "listings.parquet")).collect()
    values = [json.loads(bytes(r.value).decode("utf-8")) for r in df.collect()]
    assert len(values) == len(listing)
    assert all(v["timestamp"] == "2026-07-01T00:00:00.000000" for v in values)
    want = Counter(_norm([tuple(r) for r in listing]))
    got = Counter()
    for v in values:
        assert set(v) == set(ref.FIELDS)
        d = ref.decode(json.dumps(v).encode())
        got[tuple(d[:8])] += 1
    # NaN encodes as null, so compare with NaN turned into None.
    want_nan_null = Counter()
    for r, n in want.items():
        want_nan_null[tuple(None if x == "NaN" else x for x in r)] += n
    assert got == want_nan_null
