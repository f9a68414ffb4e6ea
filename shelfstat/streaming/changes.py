"""Publish only what new or corrected catalog exports change.

Each run takes the exports whose text no earlier run has read, in order of their time, and
sends a message for every product that is new or differs from its state before.  The run ends
with a list of those exports in one small file.  A run that was stopped before that is done
again under the same number and replaces all that it wrote, so nothing is sent twice.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstat.functions.events import send_time
from shelfstat.schema import PRODUCT_COLUMNS, PRODUCT_SCHEMA
from shelfstat.sources.exports import conformed
from shelfstat.streaming.publish import DEFAULT_TOPIC, message_json, staged_records

FIELDS = [c for c in PRODUCT_COLUMNS if c != "product_id"]
STATE = f"struct<record_no: int, {', '.join(f'{f.name}: {f.dataType.simpleString()}' for f in PRODUCT_SCHEMA if f.name in FIELDS)}>"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What earlier runs wrote to a folder, with their number ``run``."""
    try:
        return spark.read.schema(f"{schema}, run INT").parquet(path)
    except AnalysisException:  # before the first run
        return spark.createDataFrame([], f"{schema}, run INT")


def counting_records(products: DataFrame) -> DataFrame:
    """The last record of each product in each export, as ``state``."""
    last = F.max(F.struct("record_no", *FIELDS)).alias("state")
    return products.where("product_id IS NOT NULL").groupBy("product_id", "exported_at", "file_id").agg(last)


def marked_changes(records: DataFrame, known: DataFrame) -> DataFrame:
    """``records`` with ``change``: ``new``, ``changed``, or null if the product is as before.

    ``known`` has the ``state`` of products before the first of these exports."""
    none = known.select("product_id", F.lit(None).cast("timestamp_ntz").alias("exported_at"), F.lit(None).cast("long").alias("file_id"), "state")
    before = F.lag("state").over(Window.partitionBy("product_id").orderBy("exported_at", "file_id"))
    differs = reduce(or_, (~F.col(f"state.{c}").eqNullSafe(F.col(f"before.{c}")) for c in FIELDS))
    change = F.when(F.col("before").isNull(), "new").when(differs, "changed")
    return records.unionByName(none).withColumn("before", before).where("file_id IS NOT NULL").withColumn("change", change).drop("before")


def publish_changes(exports: DataFrame, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Send what ``exports`` change to ``folder``/messages; returns all messages sent so far."""
    spark = exports.sparkSession
    read = _stored(spark, f"{folder}/read", "file_id BIGINT, digest STRING")
    run = (read.agg(F.max("run")).first()[0] or 0) + 1
    arrived = exports.withColumn("digest", F.sha2("body", 256)).join(read, ["file_id", "digest"], "left_anti")

    def write(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{folder}/{name}/run={run}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}/run={run}")

    if not arrived.isEmpty():
        arrived = write(arrived, "exports")
        states = _stored(spark, f"{folder}/states", f"product_id STRING, state {STATE}").where(F.col("run") < run)
        known = states.groupBy("product_id").agg(F.max_by("state", "run").alias("state"))
        records = counting_records(conformed(arrived, keys=("file_id", "exported_at", "record_no")))
        marked = write(marked_changes(records, known), "records")
        sent = marked.where("change IS NOT NULL").select("file_id", F.col("state.record_no").alias("record_no"), "product_id", "change")
        body = message_json(F.col("header"), F.col("cells"), F.col("numeric"), send_time()).cast("binary")
        found = staged_records(arrived).join(sent, ["file_id", "record_no"])
        write(found.select(F.lit(topic).alias("topic"), body.alias("value"), *sent.columns), "messages")
        write(marked.groupBy("product_id").agg(F.max_by("state", F.struct("exported_at", "file_id")).alias("state")), "states")
        write(arrived.select("file_id", "digest").coalesce(1), "read")
    return _stored(spark, f"{folder}/messages", "topic STRING, value BINARY, file_id BIGINT, record_no INT, product_id STRING, change STRING")
