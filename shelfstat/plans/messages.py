"""Queries and streaming jobs over product messages, plus the listing encoder.

Streaming jobs run with an ``availableNow`` trigger: they process everything
the source holds, commit, and stop; the returned DataFrame is the sink read
back in batch.  Outputs and checkpoints live under the session's shared
folder, keyed by the input location, so running a job again resumes from its
checkpoint and adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.functions.events import decode_messages, encode_products
from shelfstat.operators import cleaning, current_state, history, reports
from shelfstat.schema import PRODUCT_COLUMNS
from shelfstat.sources.messages import read_messages, stream_messages
from shelfstat.sources.tables import read_listings
from shelfstat.streaming import product_feed, silence
from shelfstat.workspace import source_key, work_path

# Send time stamped on encoded listings, so the encoding is reproducible.
ENCODE_AT = "2026-07-01 00:00:00"


def encode_listing_events(spark: SparkSession, root: str, at: str = ENCODE_AT) -> DataFrame:
    """One JSON message per listing row, stamped with ``at``."""
    return encode_products(read_listings(spark, root), at=at)


def undecodable_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose body is not a JSON object, with the body text."""
    decoded = product_feed.decode_feed(read_messages(spark, root))
    return decoded.where(F.col("_corrupt_record").isNotNull()).select(
        "msg_id", "kafka_partition", "kafka_offset", F.col("_corrupt_record").alias("text")
    )


def decoded_messages(spark: SparkSession, root: str) -> DataFrame:
    """The whole message table decoded, with the broker's keys."""
    return product_feed.decode_feed(read_messages(spark, root))


def current_products_history(spark: SparkSession, root: str) -> DataFrame:
    """How many messages of each product came late or again, and so changed nothing."""
    messages = read_messages(spark, root).withColumn("body", F.sha2("value", 256))
    decoded = decode_messages(messages, keep=["msg_id", "kafka_ts", "body"])
    return history.rejected_messages(
        current_state.updates(decoded).select("product_id", "timestamp", "kafka_ts", "msg_id", "body")
    )


def current_products(spark: SparkSession, root: str) -> DataFrame:
    """Newest state of every product, computed in batch from the whole table."""
    return current_state.current_products(product_feed.decode_feed(read_messages(spark, root)))


def category_summary_current_products(spark: SparkSession, root: str) -> DataFrame:
    """Category summary over the current product state (each product once)."""
    state = current_products(spark, root).select(*PRODUCT_COLUMNS)
    return reports.category_summary(cleaning.clean_products(state))


def top_rated_current_products(spark: SparkSession, root: str) -> DataFrame:
    """Top-rated list over the current product state (each product once)."""
    state = current_products(spark, root).select(*PRODUCT_COLUMNS)
    return reports.top_rated(cleaning.clean_products(state))


def _job_dir(spark: SparkSession, job: str, root: str) -> str:
    return work_path(spark, job, source_key(root))


def decode_product_events(spark: SparkSession, root: str, timeout_s: float | None = None) -> DataFrame:
    """Streaming decode of the message table; returns the decoded folder."""
    base = _job_dir(spark, "decode_product_events", root)
    queries = product_feed.start_decode(
        stream_messages(spark, root), f"{base}/decoded", f"{base}/quarantine", f"{base}/checkpoint"
    )
    product_feed.await_all(queries, timeout_s)
    return spark.read.parquet(f"{base}/decoded").select(*product_feed.DECODED_COLUMNS)


def live_category_metrics_job(spark: SparkSession, root: str, timeout_s: float | None = None) -> DataFrame:
    """Streaming category metrics over the message table; returns the final summary."""
    base = _job_dir(spark, "live_category_metrics", root)
    q = product_feed.start_live_category_metrics(
        stream_messages(spark, root), f"{base}/metrics", f"{base}/checkpoint"
    )
    product_feed.await_all(q, timeout_s)
    return spark.read.parquet(f"{base}/metrics")


def current_products_job(spark: SparkSession, root: str, timeout_s: float | None = None) -> DataFrame:
    """Streaming upsert of the current product state; returns the stored state."""
    base = _job_dir(spark, "current_products", root)
    q = product_feed.start_current_products(
        stream_messages(spark, root), f"{base}/table", f"{base}/checkpoint"
    )
    product_feed.await_all(q, timeout_s)
    return product_feed.read_current_products(spark, f"{base}/table")


def silent_products_job(spark: SparkSession, root: str, timeout_s: float | None = None) -> DataFrame:
    """Streaming watch for products that the feed stopped mentioning; returns their silent periods."""
    base = _job_dir(spark, "silent_products", root)
    q = silence.start_silent_products(
        stream_messages(spark, root), f"{base}/periods", f"{base}/reports", f"{base}/checkpoint"
    )
    product_feed.await_all(q, timeout_s)
    return spark.read.parquet(f"{base}/periods")
