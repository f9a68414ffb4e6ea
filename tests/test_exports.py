"""Export scans and checks against a plain-Python reading of the same CSV text."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from shelfstat.operators.cleaning import clean_products
from shelfstat.plans import exports
from shelfstat.schema import PRODUCT_COLUMNS
from tests import plain_csv as ref
from tests.oracle import spark_rows

FOLDERS = ["sf0.01", "odd"]


def _files(spark, root):
    rows = spark.read.parquet(os.path.join(root, "catalog_exports.parquet")).collect()
    return {r.file_id: (r.file_name, ref.records(r.body)) for r in rows}


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark, data_root):
    root = os.path.join(data_root, request.param)
    return root, _files(spark, root)


def test_typed_scan(spark, case):
    root, files = case
    want = [(fid,) + ref.typed(r) for fid, (_, recs) in files.items() for r in recs[1:]]
    got = spark_rows(exports.typed_csv_scan(spark, root))
    assert Counter(got) == Counter(want)


def test_record_counts(spark, case):
    root, files = case
    want = {(fid, name, len(recs) - 1) for fid, (name, recs) in files.items()}
    assert set(spark_rows(exports.export_record_counts(spark, root))) == want


def test_preview(spark, case):
    root, files = case
    want = {(fid, i) + ref.by_name(recs[0], r)
            for fid, (_, recs) in files.items() for i, r in enumerate(recs[1:6], 1)}
    assert set(spark_rows(exports.export_preview(spark, root))) == want


def test_header_check(spark, case):
    root, files = case
    want = set()
    for fid, (name, recs) in files.items():
        h = [x.strip().lower() for x in recs[0]]
        bad = [i + 1 for i, c in enumerate(PRODUCT_COLUMNS) if i >= len(h) or h[i] != c]
        want.add((fid, name, not bad, bad[0] if bad else None))
    assert set(spark_rows(exports.export_header_check(spark, root))) == want


def test_malformed_records(spark, case):
    root, files = case
    want = {(fid, i, len(r), len(recs[0]))
            for fid, (_, recs) in files.items() for i, r in enumerate(recs[1:], 1) if len(r) != len(recs[0])}
    got = spark_rows(exports.malformed_csv_records(spark, root))
    assert set(got) == want and len(got) == len(want)


def test_parse_losses(spark, case):
    root, files = case
    want = Counter()
    for fid, (_, recs) in files.items():
        for r in recs[1:]:
            t = ref.typed(r)
            for i, c in enumerate(PRODUCT_COLUMNS[3:], 3):
                cell = r[i] if i < len(r) else None
                if cell is not None and cell not in ref.MISSING_VALUE_TOKENS and t[i] is None:
                    want[(fid, c)] += 1
    got = {(f, c): n for f, c, n in spark_rows(exports.scan_parse_losses(spark, root))}
    assert got == dict(want)


def test_top_rated_from_exports(spark, case):
    root, _ = case
    rows = clean_products(exports.typed_csv_scan(spark, root).drop("file_id"))
    cand = sorted(spark_rows(rows.where("rating > 4.5 AND rating_count > 35000")),
                  key=lambda r: (-r[7], r[0], r[1], r[2], r[3], r[4], r[5], r[6]))
    assert spark_rows(exports.top_rated_from_exports(spark, root)) == cand[:20]


def test_summary_per_export_sums_to_cleaned_rows(spark, case):
    root, _ = case
    summary = exports.category_summary_per_export(spark, root)
    per_file = {r[0]: r[1] for r in summary.groupBy("file_id").sum("total_products").collect()}
    cleaned = clean_products(exports.typed_csv_scan(spark, root))
    want = {r[0]: r[1] for r in cleaned.groupBy("file_id").count().collect()}
    assert per_file == want


def test_inferred_scan_keeps_every_record(spark, case):
    root, files = case
    df = exports.inferred_csv_scan(spark, root)
    assert df.count() == sum(len(recs) - 1 for _, recs in files.values())
    assert {"product_id", "product_name", "about_product", "rating_count"} <= set(df.columns)
