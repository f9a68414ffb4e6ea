"""Histories of products and exports against plain-Python statements of the same rules."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shelfstat.operators import history
from shelfstat.plans import exports, jobs, messages
from shelfstat.schema import PRODUCT_COLUMNS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def arrivals(spark, root):
    """Updates per product in the order of their arrival."""
    rows = messages.decoded_messages(spark, root).join(
        messages.read_messages(spark, root).select("msg_id", "value"), "msg_id"
    ).where("product_id IS NOT NULL AND timestamp IS NOT NULL").collect()
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.kafka_ts, r.msg_id)):
        found[r.product_id].append(r)
    return found


def test_rejected_messages(spark, root, arrivals):
    want = {}
    for product, rows in arrivals.items():
        late = again = either = 0
        newest, seen = None, set()
        for r in rows:
            is_late = newest is not None and r.timestamp < newest
            is_again = bytes(r.value) in seen
            late, again, either = late + is_late, again + is_again, either + (is_late or is_again)
            newest = max(newest or r.timestamp, r.timestamp)
            seen.add(bytes(r.value))
        want[product] = (len(rows), late, again, either)
    got = messages.current_products_history(spark, root)
    assert got.columns == ["product_id", "messages", "late", "redelivered", "rejected"]
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == want


def test_price_history(spark, root, arrivals):
    want = set()
    for product, rows in arrivals.items():
        points = {r.timestamp: r.discounted_price for r in rows if r.discounted_price is not None}
        starts = []
        for time in sorted(points):
            if not starts or starts[-1][1] != points[time]:
                starts.append((time, points[time]))
        ends = [time for time, _ in starts[1:]] + [None]
        want |= {(product, price, time, end) for (time, price), end in zip(starts, ends)}
    assert {tuple(r) for r in jobs.product_price_history_job(spark, root).collect()} == want


def test_category_drift(spark, root):
    files = sorted((r.exported_at, r.file_id) for r in exports.read_exports(spark, root).collect())
    cleaned = exports.cleaning.clean_products(jobs.conform_exports_job(spark, root))
    summary = exports.reports.category_summary(cleaned, by=["file_id", "category"]).collect()
    state = {(r.file_id, r.category): (r.total_products, r.avg_discounted_price) for r in summary}
    want = {}
    for (_, before), (_, now) in zip(files, files[1:]):
        for category in {c for f, c in state if f in (before, now)}:
            a, b = state.get((before, category)), state.get((now, category))
            price = b[1] - a[1] if a and b else None
            want[now, before, category] = ((b or [0])[0] - (a or [0])[0], price)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in exports.export_category_drift(spark, root).collect()}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    assert {k: v[1] for k, v in got.items()} == pytest.approx({k: v[1] for k, v in want.items()}, abs=0.0051, nan_ok=True)


def test_reconciliation_of_one_product_each(spark):
    day = datetime(2026, 4, 1)
    kinds = "product_name string, category string, discounted_price float, actual_price float, discount_percentage float, rating float, rating_count int"
    tail = ("c", 1.0, 2.0, 3.0, 4.0, None)
    old, new = (day, 1, 1), (day + timedelta(days=1), 2, 1)
    exported = spark.createDataFrame(
        [("same", "old", *tail, *old), ("same", "n", *tail, *new), ("changed", "n", *tail, *new), ("exported", "n", *tail, *new), (None, "n", *tail, *new)],
        f"product_id string, {kinds}, exported_at timestamp_ntz, file_id long, record_no int",
    )
    fed = spark.createDataFrame(
        [("same", "n", *tail, day), ("changed", "m", *tail[:-1], 5, day), ("fed", "n", *tail, day)],
        f"product_id string, {kinds}, timestamp timestamp_ntz",
    )
    assert {tuple(r)[0]: tuple(r)[1:] for r in history.reconciled(exported, fed).collect()} == {
        "same": ("same", [], new[0], day),
        "changed": ("different", ["product_name", "rating_count"], new[0], day),
        "exported": ("only_exports", None, new[0], None),
        "fed": ("only_feed", None, None, day),
    }


def test_reconciliation_covers_both_sides(spark, root):
    rows = jobs.feed_catalog_reconciliation_job(spark, root)
    state = messages.current_products(spark, root)
    assert rows.where("status != 'only_exports'").count() == state.count()
    assert rows.count() == rows.select("product_id").distinct().count()


def test_conformed_numbers(spark):
    body = (
        "rating_count,Product_Name,product_id,category,actual_price,discounted_price,rating,discount_percentage\n"
        '"17,421",N,007,c,"₹1,299",₹ 99.5,4,58%\n17421.0,NA,x,c,1 299,5%%,NaN,1e1 %\n1.5,"",,c,free,,4.5f,%\n'
    )
    table = spark.createDataFrame([(1, body)], "file_id long, body string").selectExpr(
        "file_id", "'a.csv' AS file_name", "timestamp_ntz'2026-01-01' AS exported_at", "body"
    )
    rows = jobs.conformed(table).orderBy("record_no").select(*PRODUCT_COLUMNS).collect()
    assert [tuple(r) for r in rows] == [
        ("007", "N", "c", 99.5, 1299.0, 58.0, 4.0, 17421),
        ("x", None, "c", None, 1299.0, 10.0, None, 17421),
        (None, None, "c", None, None, None, None, None),
    ]


def test_one_parse_per_message(spark, root):
    plan = messages.category_summary_current_products(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
    assert messages.undecodable_messages(spark, root).where(F.col("text").isNull()).isEmpty()


def test_prices_at_export(spark, root, arrivals):
    exported = exports.conformed_with_time(spark, root).collect()
    points = {
        product: sorted({r.timestamp: r.discounted_price for r in rows if r.discounted_price is not None}.items()) for product, rows in arrivals.items()
    }
    want = {}
    for r in exported:
        held = [price for time, price in points.get(r.product_id, []) if time <= r.exported_at]
        feed = held[-1] if held else None
        status = "unknown" if None in (feed, r.discounted_price) else "same" if feed == r.discounted_price else "different"
        want[r.file_id, r.record_no] = (r.product_id, r.discounted_price, feed, status)
    got = jobs.export_feed_price_check_job(spark, root).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == want and len(got) == len(exported)


def test_price_at_the_very_time_of_an_export_counts(spark):
    noon = datetime(2026, 4, 1, 12)
    times = [noon - timedelta(days=3), noon, noon + timedelta(microseconds=1)]
    points = spark.createDataFrame([("p", t, float(i)) for i, t in enumerate(times)], "product_id string, timestamp timestamp_ntz, discounted_price float")
    asked = [("p", noon, 1.0), ("p", noon, 5.0), ("p", noon - timedelta(days=1), 0.0), ("p", noon - timedelta(days=9), 1.0), ("q", noon, 1.0), (None, noon, None)]
    exported = spark.createDataFrame([(1, i, *a) for i, a in enumerate(asked)], "file_id long, record_no int, product_id string, exported_at timestamp_ntz, discounted_price float")
    got = {r.record_no: (r.feed_price, r.status) for r in history.prices_at_export(exported, points).collect()}
    assert got == {0: (1.0, "same"), 1: (1.0, "different"), 2: (0.0, "same"), 3: (None, "unknown"), 4: (None, "unknown"), 5: (None, "unknown")}
