"""Streaming jobs over the product message feed.

* :func:`start_decode` turns messages into typed rows (one row per message,
  undecodable ones with ``_corrupt_record``) into a Parquet folder, and keeps
  the undecodable messages in a quarantine folder.  Both are file sinks, which
  commit each micro-batch exactly once through their metadata logs, so a
  restart from the checkpoint adds no duplicate rows.
* :func:`start_live_category_metrics` keeps the category summary of every
  cleaned row seen so far.  The running aggregate holds one state row per
  category; every micro-batch replaces the output folder with the full result,
  which is idempotent when a batch is replayed after a failure.
* :func:`start_current_products` maintains the latest state of every product.
  Spark's state store keeps the newest message per product (a ``max`` over the
  ordering keys); each micro-batch merges the changed products into a versioned
  table (:mod:`shelfstat.streaming.versioned_table`), whose readers see whole
  batches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfstat.functions.events import decode_messages
from shelfstat.operators import cleaning, current_state, reports
from shelfstat.schema import PRODUCT_COLUMNS
from shelfstat.streaming import versioned_table
from shelfstat.workspace import source_key

MESSAGE_KEYS = ["msg_id", "kafka_partition", "kafka_offset", "kafka_ts"]
DECODED_COLUMNS = ["msg_id", *PRODUCT_COLUMNS, "timestamp", "_corrupt_record"]


def decode_feed(messages: DataFrame) -> DataFrame:
    """Decoded product rows with the broker keys (works on batch and streams)."""
    return decode_messages(messages, keep=MESSAGE_KEYS)


def _writer(df: DataFrame, checkpoint: str, trigger: dict, name: str | None = None):
    w = df.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger)
    return w.queryName(name) if name else w


def start_decode(
    messages: DataFrame, out: str, quarantine: str, checkpoint: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Start the decode job: typed rows to ``out``, undecodable messages to ``quarantine``."""
    trigger = trigger or {"availableNow": True}
    decoded = decode_feed(messages)
    rows = _writer(decoded.select(*DECODED_COLUMNS), f"{checkpoint}/decoded", trigger)
    bad = decoded.where(F.col("_corrupt_record").isNotNull()).select(
        "msg_id", "kafka_partition", "kafka_offset", F.col("_corrupt_record").alias("text")
    )
    quarantined = _writer(bad, f"{checkpoint}/quarantine", trigger)
    return [
        rows.format("parquet").option("path", out).start(),
        quarantined.format("parquet").option("path", quarantine).start(),
    ]


def live_category_metrics(messages: DataFrame) -> DataFrame:
    """Running category summary of the cleaned, decodable messages."""
    decoded = decode_feed(messages).where(F.col("_corrupt_record").isNull())
    cleaned = cleaning.clean_products(decoded.select(*PRODUCT_COLUMNS))
    return reports.category_summary(cleaned, ordered=False)


def _replace_folder(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def start_live_category_metrics(
    messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start the live metrics job; ``out`` always holds the full current summary."""
    trigger = trigger or {"availableNow": True}
    metrics = live_category_metrics(messages)
    w = _writer(metrics, checkpoint, trigger).outputMode("complete")
    return w.foreachBatch(_replace_folder(out)).start()


def _upsert(table: str, writer: str):
    def merge(changed: DataFrame, batch_id: int) -> None:
        changed = current_state.flatten_latest(changed, extra=["kafka_ts"]).persist()
        try:
            if not changed.isEmpty():
                versioned_table.update(changed, table, writer, batch_id)
        finally:
            changed.unpersist()

    return merge


def start_current_products(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the upsert job that keeps ``table`` at the newest state of every product.

    A late message (older by send time) never replaces newer state, whatever
    order it arrives in; a redelivered copy leaves the fields unchanged."""
    trigger = trigger or {"availableNow": True}
    updates = current_state.updates(decode_feed(messages))
    latest = updates.groupBy("product_id").agg(current_state.latest_struct())
    w = _writer(latest, f"{checkpoint}/state", trigger).outputMode("update")
    return w.foreachBatch(_upsert(table, source_key(checkpoint))).start()


def read_current_products(spark: SparkSession, table: str) -> DataFrame:
    """The stored current state: product id, eight fields, send time and message id."""
    return versioned_table.read_table(spark, table).select(*current_state.STATE_COLUMNS)


def await_all(queries: list[StreamingQuery] | StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for ``availableNow`` queries to finish, however long they take unless
    ``timeout_s`` is given; re-raise a query's failure."""
    qs = queries if isinstance(queries, list) else [queries]
    for q in qs:
        q.awaitTermination(*([] if timeout_s is None else [timeout_s]))
        if q.isActive:
            q.stop()
            raise TimeoutError(f"streaming query {q.name or q.id} did not finish in {timeout_s}s")
        if q.exception() is not None:
            raise RuntimeError(f"streaming query failed: {q.exception()}")
