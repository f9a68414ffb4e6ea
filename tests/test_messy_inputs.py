"""Inputs that real feeds and exports bring, with expected rows written by hand."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkTypeError
from pyspark.sql import functions as F

from shelfstat.functions.events import decode_messages
from shelfstat.functions.numbers import plain_float, plain_int
from shelfstat.plans import jobs, messages
from shelfstat.sources.exports import export_records
from shelfstat.sources.inference import inferred_scan
from shelfstat.streaming import product_feed, versioned_table


def test_numbers_end_with_the_text(spark):
    row = spark.range(1).select(plain_float(F.lit("12\n")), plain_int(F.lit("5\n")), plain_int(F.lit("5"))).first()
    assert tuple(row) == (None, None, 5)


# Bodies made up for this test: each but the last is not one JSON object.
@pytest.mark.parametrize("body, decoded", [
    ('{"product_id":"A"}{"product_id":"B"}', None),
    ('{"product_id":"A"} junk}', None),
    ("{'product_id':'A'}", None),
    ('{"product_id":"A"}] [{"product_id":"B"}', None),
    ('{"product_id":"A"},"x":{"b":1}', None),
    ('{"product_id":"A"},"body":{"b":1}', None),
    ("null", None),
    ('\n {"product_id":"A"} ', "A"),
    ('{"product_id":"A","x":{"b":1},"y":"}, z"}', "A"),
])
def test_only_single_objects_decode(spark, body, decoded):
    row = decode_messages(spark.createDataFrame([(bytearray(body, "utf-8"),)], "value binary")).first()
    assert row.product_id == decoded and (row._corrupt_record is None) == (decoded is not None)


def test_only_plain_numbers_and_times_convert(spark):
    body = b'{"rating":"4.5f","actual_price":"0x1p3","discounted_price":"1.5","rating_count":17.00000000001,"timestamp":"2026"}'
    row = decode_messages(spark.createDataFrame([(bytearray(body),)], "value binary")).first()
    assert (row.rating, row.actual_price, row.discounted_price, row.rating_count, row.timestamp) == (None, None, 1.5, None, None)


def test_inferred_scan_keeps_every_column(spark):
    exports = spark.createDataFrame([(1, ",id,rating,Rating\nx,007,4.5,NA\n,8,3,2\n")], "file_id long, body string").selectExpr(
        "file_id", "'a.csv' AS file_name", "timestamp_ntz'2026-01-01' AS exported_at", "body"
    )
    rows = inferred_scan(export_records(exports)).orderBy("record_no")
    assert rows.columns == ["file_id", "record_no", "column_1", "id", "rating", "rating_2"]
    assert [tuple(r)[2:] for r in rows.collect()] == [("x", 7, 4.5, None), (None, 8, 3.0, 2)]


def test_streaming_jobs_read_tables_of_many_files(spark, sf_small, scratch):
    for name in ("product_messages", "catalog_exports"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (messages.decode_product_events, messages.live_category_metrics_job, messages.current_products_job, jobs.incremental_reports_job):
        whole, split = job(spark, sf_small), job(spark, scratch)
        assert split.count() == whole.count() > 0
        columns = [c for c in whole.columns if c != "avg_rating"]
        if job is not messages.live_category_metrics_job and job is not jobs.incremental_reports_job:
            assert split.select(columns).exceptAll(whole.select(columns)).isEmpty()


def test_readers_see_whole_updates_only(spark, sf_small, scratch, monkeypatch):
    changed = messages.current_state.updates(product_feed.decode_feed(messages.read_messages(spark, sf_small)))
    changed = changed.groupBy("product_id").agg(messages.current_state.latest_struct())
    parts = [changed.where(F.pmod(F.xxhash64("product_id"), F.lit(8)) == i) for i in range(8)]
    table = f"{scratch}/table"
    merge = product_feed._upsert(table, "feed")
    expected = 0

    def stored() -> int:
        rows = product_feed.read_current_products(spark, table)
        assert rows.count() == rows.select("product_id").distinct().count()
        return rows.count()

    assert stored() == 0
    for batch, part in enumerate(parts):
        if batch in (0, 3):
            now = versioned_table.newest_version(spark, table)
            with monkeypatch.context() as stopped:  # after the rows were written, before readers are told
                stopped.setattr(versioned_table, "newest_version", lambda *_, now=now: now)
                stopped.setattr(versioned_table, "VERSION_SCHEMA", 0)
                with pytest.raises(PySparkTypeError):
                    merge(part, batch)
            assert stored() == expected
        merge(part, batch)
        merge(part, batch)  # a replay changes nothing
        expected += part.count()
        assert stored() == expected
    assert expected == changed.count()
    assert len(versioned_table.newest_version(spark, table).parts) < 4
    assert versioned_table.newest_version(spark, table).version == 7
