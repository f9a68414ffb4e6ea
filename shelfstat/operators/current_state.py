"""Current state of every product from its stream of update messages.

The latest message of a product is the one with the greatest ``timestamp``
(send time); ties go to the greater ``kafka_ts``, then the greater ``msg_id``.
All fields come from that one message.  Choosing it is a ``max`` over a struct
whose leading fields are those three keys, so Spark aggregates partially in
every task: a product with a third of all messages still sends one partial
row per task to the shuffle.  The same aggregate drives the streaming upsert,
where Spark keeps one state row per product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstat.schema import PRODUCT_COLUMNS

ORDER_KEYS = ["timestamp", "kafka_ts", "msg_id"]
STATE_COLUMNS = PRODUCT_COLUMNS + ["timestamp", "msg_id"]


def updates(decoded: DataFrame) -> DataFrame:
    """Decoded messages that can update a product: an id and a send time."""
    return decoded.where(
        F.col("product_id").isNotNull() & F.col("timestamp").isNotNull() & F.col("_corrupt_record").isNull()
    )


def latest_struct() -> Column:
    payload = [c for c in PRODUCT_COLUMNS if c != "product_id"]
    return F.max(F.struct(*ORDER_KEYS, *payload)).alias("latest")


def flatten_latest(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """product_id, the eight fields, timestamp and msg_id from a ``latest`` struct,
    plus ``extra`` columns (``kafka_ts`` is taken from the struct)."""
    fields = [F.col("product_id")] + [F.col(f"latest.{c}").alias(c) for c in PRODUCT_COLUMNS[1:]]
    fields += [F.col("latest.timestamp").alias("timestamp"), F.col("latest.msg_id").alias("msg_id")]
    for c in extra or []:
        fields.append(F.col("latest.kafka_ts").alias(c) if c == "kafka_ts" else F.col(c))
    return df.select(*fields)


def current_products(decoded: DataFrame) -> DataFrame:
    """One row per product id: the fields of its latest message."""
    return flatten_latest(updates(decoded).groupBy("product_id").agg(latest_struct()))


def newest_per_product(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Keep the newest of several state rows per product (same ordering), e.g. to
    merge a batch of changes into stored state.  ``rows`` has the state columns
    plus ``kafka_ts``; ``keep`` names extra columns that depend on the id only."""
    keep = keep or []
    out = rows.groupBy("product_id", *keep).agg(latest_struct())
    return flatten_latest(out, extra=["kafka_ts"] + keep)
