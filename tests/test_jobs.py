"""End-to-end jobs over the export table: reports, normalisation, refresh, publish, streaming."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest

from shelfstat.operators.cleaning import clean_products
from shelfstat.operators.reports import category_summary
from shelfstat.plans import exports, jobs
from shelfstat.schema import EXPORT_COLUMNS, MISSING_VALUE_TOKENS
from shelfstat.sources.csv_files import read_products
from shelfstat.sources.exports import scan_exports
from tests import plain_csv as ref
from tests.oracle import spark_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark, data_root):
    root = os.path.join(data_root, request.param)
    rows = spark.read.parquet(os.path.join(root, "catalog_exports.parquet")).collect()
    return root, {r.file_id: (r.file_name, ref.records(r.body)) for r in rows}


def _batch_summary(spark, root):
    typed = exports.typed_csv_scan(spark, root).drop("file_id")
    return set(spark_rows(category_summary(clean_products(typed))))


def test_batch_reports_job(spark, case):
    root, _ = case
    want = _batch_summary(spark, root)
    assert set(spark_rows(jobs.batch_reports_job(spark, root))) == want
    # A rerun replaces both folders and leaves the same rows.
    assert set(spark_rows(jobs.batch_reports_job(spark, root))) == want


def test_incremental_reports_equal_batch(spark, case):
    root, _ = case
    assert set(spark_rows(jobs.incremental_reports_job(spark, root))) == _batch_summary(spark, root)


def test_normalise_exports(spark, case):
    root, files = case
    want = Counter((fid, i) + ref.by_name(recs[0], r)
                   for fid, (_, recs) in files.items() for i, r in enumerate(recs[1:], 1))
    assert Counter(spark_rows(jobs.normalise_exports_job(spark, root))) == want


def test_scheduled_refresh(spark, case):
    root, files = case
    # Expected: empty the token cells, then type by position and report.
    rows = []
    for _, (_, recs) in files.items():
        for r in recs[1:]:
            rows.append(ref.typed(["" if c in MISSING_VALUE_TOKENS else c for c in r]))
    df = spark.createDataFrame(
        [tuple(float("nan") if v == "NaN" else v for v in r) for r in rows],
        "product_id string, product_name string, category string, discounted_price float, "
        "actual_price float, discount_percentage float, rating float, rating_count int",
    )
    want = set(spark_rows(category_summary(clean_products(df))))
    assert set(spark_rows(jobs.scheduled_refresh_job(spark, root))) == want


def test_publish_events(spark, case):
    root, files = case
    got = spark_rows(jobs.publish_events_job(spark, root))
    want = Counter()
    for _, (_, recs) in files.items():
        for r in recs[1:]:
            named = ref.by_name(recs[0], r)
            want[(named[0], named[1], named[2], named[8])] += 1
    assert Counter((g[0], g[1], g[2], g[8]) for g in got) == want
    assert all(g[9] is not None and len(g[9]) == 26 for g in got)
    # A second run resumes from the checkpoint and sends nothing again.
    assert len(spark_rows(jobs.publish_events_job(spark, root))) == len(got)


def test_csv_reader_matches_table_scan(spark, case, scratch):
    root, _ = case
    ex = spark.read.parquet(os.path.join(root, "catalog_exports.parquet"))
    folder = os.path.join(scratch, "csv")
    ex.select("file_id", "body").write.partitionBy("file_id").text(folder)
    from_files = spark_rows(read_products(spark, folder))
    from_table = spark_rows(scan_exports(ex, keys=[]))
    assert Counter(from_files) == Counter(from_table)


def test_published_values_are_strict_json(spark, sf_medium):
    from shelfstat.streaming.publish import messages, staged_records

    ex = spark.read.parquet(os.path.join(sf_medium, "catalog_exports.parquet"))
    for r in messages(staged_records(ex)).collect():
        obj = json.loads(bytes(r.value).decode("utf-8"), parse_constant=lambda c: pytest.fail(c))
        assert "timestamp" in obj
        assert {k.lower() for k in obj} >= set(EXPORT_COLUMNS)


def test_binary_file_source_matches_table(spark, sf_medium, scratch):
    from shelfstat.sources.exports import read_export_files
    from shelfstat.streaming.incremental import start_incremental_reports
    from shelfstat.streaming.product_feed import await_all

    ex = spark.read.parquet(os.path.join(sf_medium, "catalog_exports.parquet"))
    folder = os.path.join(scratch, "files")
    ex.select("file_id", "body").write.partitionBy("file_id").text(folder)
    from_files = read_export_files(spark, folder, glob="*.txt")
    assert from_files.count() == ex.count()
    want = Counter(spark_rows(scan_exports(ex, keys=[])))
    assert Counter(spark_rows(scan_exports(from_files, keys=[]))) == want
    # The same folder as a stream of arriving files feeds the incremental reports.
    stream = read_export_files(spark, folder, stream=True, glob="*.txt", max_files_per_trigger=1)
    out = os.path.join(scratch, "summary")
    await_all(start_incremental_reports(stream, out, os.path.join(scratch, "ckpt")), 600)
    expected = set(spark_rows(category_summary(clean_products(scan_exports(ex, keys=[])), ordered=False)))
    assert set(spark_rows(spark.read.parquet(out))) == expected
