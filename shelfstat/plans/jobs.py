"""The batch and streaming jobs over ``catalog_exports``, run end to end.

Each function runs its job on the tables under ``root``, writes to folders
under the session's shared folder (keyed by ``root``), and returns the job's
main output read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from shelfstat.jobs.batch_reports import run_reports, run_reports_from_exports
from shelfstat.jobs.normalise import normalise_exports, normalised_preview, normalised_records
from shelfstat.jobs.scheduled_refresh import refresh
from shelfstat.operators import current_state, daily, history
from shelfstat.plans.exports import conformed_with_time, read_exports
from shelfstat.plans.messages import current_products_job, decoded_messages
from shelfstat.schema import EXPORT_COLUMNS
from shelfstat.sources.exports import conformed
from shelfstat.sources.tables import read_parquet, replace_partitions, table_pattern, write_parquet
from shelfstat.streaming.changes import publish_changes
from shelfstat.streaming.incremental import price_quantiles, start_incremental_reports, start_price_summaries, stream_export_table
from shelfstat.streaming.product_feed import await_all
from shelfstat.streaming.publish import decode_published, publish
from shelfstat.workspace import source_key, work_path

log = logging.getLogger(__name__)


def _job_dir(spark: SparkSession, job: str, root: str) -> str:
    return work_path(spark, job, source_key(root))


def batch_reports_job(spark: SparkSession, root: str) -> DataFrame:
    """Batch reports over every export; returns ``sales_by_category`` read back."""
    run = run_reports_from_exports(read_exports(spark, root), _job_dir(spark, "batch_reports", root))
    log.info("batch reports: scanned %d rows, %d cleaned", run.scanned, run.cleaned)
    return spark.read.parquet(run.sales_by_category)


def normalise_exports_job(spark: SparkSession, root: str) -> DataFrame:
    """Normalise every export into clean CSV files; returns their records read back.

    The first records of every file are written to ``preview`` beside them."""
    base = _job_dir(spark, "normalise_exports", root)
    out = f"{base}/normalised"
    normalise_exports(read_exports(spark, root), out)
    write_parquet(normalised_preview(spark, out), f"{base}/preview")
    return normalised_records(spark, out)


def scheduled_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Normalise, then report on the normalised files; returns ``sales_by_category``."""
    run = refresh(spark, read_exports(spark, root), _job_dir(spark, "scheduled_refresh", root))
    return spark.read.parquet(run.sales_by_category)


def publish_events_job(spark: SparkSession, root: str, timeout_s: float | None = None) -> DataFrame:
    """Publish every export record to a message folder; returns the messages decoded."""
    base = _job_dir(spark, "publish_events", root)
    query, total, listener = publish(
        spark,
        read_exports(spark, root),
        staging=f"{base}/staging",
        checkpoint=f"{base}/checkpoint",
        sink_options={"path": f"{base}/messages"},
    )
    try:
        await_all(query, timeout_s)
    finally:
        spark.streams.removeListener(listener)
    return decode_published(spark, f"{base}/messages", EXPORT_COLUMNS + ["timestamp"])


def incremental_reports_job(spark: SparkSession, root: str, timeout_s: float | None = None) -> DataFrame:
    """Streaming category summary over arriving export files; returns the final summary."""
    base = _job_dir(spark, "incremental_reports", root)
    stream = stream_export_table(spark, table_pattern(root, "catalog_exports"))
    q = start_incremental_reports(stream, f"{base}/summary", f"{base}/checkpoint")
    await_all(q, timeout_s)
    return spark.read.parquet(f"{base}/summary")


def category_price_quantiles_job(spark: SparkSession, root: str, timeout_s: float | None = None) -> DataFrame:
    """Price quantiles per category over all exports, from sketches stored as they arrive."""
    base = _job_dir(spark, "category_price_quantiles", root)
    stream = stream_export_table(spark, table_pattern(root, "catalog_exports"))
    await_all(start_price_summaries(stream, f"{base}/sketches", f"{base}/checkpoint"), timeout_s)
    return price_quantiles(spark, f"{base}/sketches")


def conform_exports_job(spark: SparkSession, root: str) -> DataFrame:
    """One typed product table from exports of any number style and column order, and both
    reports from its cleaned rows; returns the table read back."""
    base = _job_dir(spark, "conform_exports", root)
    write_parquet(conformed(read_exports(spark, root)), f"{base}/products")
    products = spark.read.parquet(f"{base}/products")
    run_reports(products, base)
    return products


def product_price_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Which selling price of a product held from when to when; returns the written table."""
    base = _job_dir(spark, "product_price_history", root)
    write_parquet(history.price_points(current_state.updates(decoded_messages(spark, root))), f"{base}/points")
    write_parquet(history.price_periods(spark.read.parquet(f"{base}/points")), f"{base}/periods")
    return spark.read.parquet(f"{base}/periods")


def export_feed_price_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Every exported price against the one that the feed held at that time; the written result."""
    base = _job_dir(spark, "export_feed_price_check", root)
    points = history.price_points(current_state.updates(decoded_messages(spark, root)))
    write_parquet(history.prices_at_export(conformed_with_time(spark, root), points), f"{base}/prices")
    return spark.read.parquet(f"{base}/prices")


def feed_catalog_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Each product's latest exported record against its current state in the message stream."""
    return history.reconciled(conformed_with_time(spark, root), current_products_job(spark, root))


def daily_reports_backfill_job(
    spark: SparkSession, root: str, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame:
    """Both reports as they stood at the end of every day of the feed; returns the summaries.

    With ``first`` or ``last`` only the days from there or up to there are written again."""
    base = _job_dir(spark, "daily_reports", root)
    write_parquet(daily.daily_states(current_state.updates(decoded_messages(spark, root))), f"{base}/states")
    states = spark.read.parquet(f"{base}/states")
    summaries = daily.daily_summaries(states, first, last)
    replace_partitions(summaries, f"{base}/sales_by_category", "day")
    replace_partitions(daily.daily_top_rated(states, first, last), f"{base}/top_rated_products", "day")
    return read_parquet(spark, f"{base}/sales_by_category", summaries.schema)


def publish_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish what each export changes; returns which record each message sent so far is from."""
    sent = publish_changes(read_exports(spark, root), _job_dir(spark, "publish_changes", root))
    return sent.select("file_id", "record_no", "product_id", "change")
