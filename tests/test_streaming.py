"""Streaming jobs across stops and restarts: every input counts once, late data never wins."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shelfstat.operators import cleaning, reports
from shelfstat.plans.messages import current_products as batch_current_products
from shelfstat.schema import PRODUCT_COLUMNS
from shelfstat.sources.exports import scan_exports
from shelfstat.sources.messages import read_messages, stream_message_folder
from shelfstat.streaming import product_feed
from shelfstat.streaming.incremental import start_incremental_reports, stream_export_table
from tests.oracle import spark_rows


def _summary_rows(df):
    return set(spark_rows(reports.category_summary(cleaning.clean_products(df), ordered=False)))


def test_incremental_reports_across_restart(spark, sf_small, scratch):
    exports = spark.read.parquet(os.path.join(sf_small, "catalog_exports.parquet"))
    ids = sorted(r.file_id for r in exports.select("file_id").collect())
    src, out, ckpt = (os.path.join(scratch, d) for d in ("src", "out", "ckpt"))
    exports.where(F.col("file_id") == ids[0]).write.mode("append").parquet(src)
    q = start_incremental_reports(stream_export_table(spark, src), out, ckpt)
    product_feed.await_all(q, 600)
    first = set(spark_rows(spark.read.parquet(out)))
    assert first == _summary_rows(scan_exports(exports.where(F.col("file_id") == ids[0]), keys=[]))
    # More files arrive; the restarted job adds them and counts the first file once.
    exports.where(F.col("file_id") != ids[0]).write.mode("append").parquet(src)
    q = start_incremental_reports(stream_export_table(spark, src), out, ckpt)
    product_feed.await_all(q, 600)
    assert set(spark_rows(spark.read.parquet(out))) == _summary_rows(scan_exports(exports, keys=[]))


def _split_messages(spark, root, scratch):
    msgs = read_messages(spark, root)
    cut = msgs.approxQuantile("msg_id", [0.5], 0.0)[0]
    return msgs, msgs.where(F.col("msg_id") > cut), msgs.where(F.col("msg_id") <= cut)


def test_live_metrics_across_restart(spark, sf_small, scratch):
    msgs, newer, older = _split_messages(spark, sf_small, scratch)
    src, out, ckpt = (os.path.join(scratch, d) for d in ("src", "out", "ckpt"))
    older.write.mode("append").parquet(src)
    product_feed.await_all(product_feed.start_live_category_metrics(stream_message_folder(spark, src), out, ckpt))
    newer.write.mode("append").parquet(src)
    product_feed.await_all(product_feed.start_live_category_metrics(stream_message_folder(spark, src), out, ckpt))
    decoded = product_feed.decode_feed(msgs).where(F.col("_corrupt_record").isNull())
    assert set(spark_rows(spark.read.parquet(out))) == _summary_rows(decoded.select(*PRODUCT_COLUMNS))


def test_current_products_late_messages_never_win(spark, sf_small, scratch):
    msgs, newer, older = _split_messages(spark, sf_small, scratch)
    src, table, ckpt = (os.path.join(scratch, d) for d in ("src", "table", "ckpt"))
    # The newer half arrives first; the older half arrives late, after a restart.
    newer.write.mode("append").parquet(src)
    product_feed.await_all(product_feed.start_current_products(stream_message_folder(spark, src), table, ckpt))
    older.write.mode("append").parquet(src)
    product_feed.await_all(product_feed.start_current_products(stream_message_folder(spark, src), table, ckpt))
    got = set(spark_rows(product_feed.read_current_products(spark, table)))
    assert got == set(spark_rows(batch_current_products(spark, sf_small)))


def test_current_products_merge_without_stream_state(spark, sf_small, scratch):
    # A fresh checkpoint over the late half alone must not overwrite newer stored state.
    msgs, newer, older = _split_messages(spark, sf_small, scratch)
    a, b, table = (os.path.join(scratch, d) for d in ("a", "b", "table"))
    newer.write.parquet(a)
    older.write.parquet(b)
    product_feed.await_all(product_feed.start_current_products(stream_message_folder(spark, a), table, a + "_ckpt"))
    product_feed.await_all(product_feed.start_current_products(stream_message_folder(spark, b), table, b + "_ckpt"))
    got = set(spark_rows(product_feed.read_current_products(spark, table)))
    assert got == set(spark_rows(batch_current_products(spark, sf_small)))
