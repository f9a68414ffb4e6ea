"""Products that the feed stopped mentioning.

A product is silent when more than a number of days pass after one of its messages.  The job
keeps the first and last mention of every product in each stretch of that many days: no
silence fits into a stretch, so nothing else is needed to find all of them, messages may
arrive in any order, and a product with very many messages is a few rows.  The feed's newest
message, decodable or not, is the clock.

Every micro-batch replaces the table of silent periods and reports those that no earlier
batch has reported, most of them while they last.  A batch has a report folder of its own, so
one that is replayed after a stop replaces what it wrote.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfstat.functions.events import decode_messages

SILENT_DAYS = 30
REPORT_SCHEMA = "product_id STRING, silent_from TIMESTAMP_NTZ, batch BIGINT"


def mentions(messages: DataFrame, days: int = SILENT_DAYS) -> DataFrame:
    """First and last broker time of every product in each stretch of ``days`` days.

    Messages without a product are a group of their own, with a null ``product_id``."""
    stretch = F.floor(F.datediff(F.to_date("kafka_ts"), F.lit("1970-01-01").cast("date")) / days)
    seen = decode_messages(messages, keep=["kafka_ts"]).where("kafka_ts IS NOT NULL")
    return seen.groupBy("product_id", stretch.alias("stretch")).agg(F.min("kafka_ts").alias("first"), F.max("kafka_ts").alias("last"))


def silent_periods(mentioned: DataFrame, days: int = SILENT_DAYS) -> DataFrame:
    """From when to when each product was silent; ``silent_until`` is null while it is.

    ``mentioned`` is the result of :func:`mentions` over the whole feed."""
    now = mentioned.agg(F.max("last")).first()[0]
    following = F.lead("first").over(Window.partitionBy("product_id").orderBy("stretch"))
    pauses = mentioned.where("product_id IS NOT NULL").select("product_id", F.col("last").alias("silent_from"), following.alias("silent_until"))
    ended = F.coalesce("silent_until", F.lit(now).cast("timestamp_ntz"))
    return pauses.where(ended > F.col("silent_from") + F.make_dt_interval(F.lit(days)))


def reported_periods(spark: SparkSession, reports: str) -> DataFrame:
    """Every silent period reported so far, with the micro-batch that did it."""
    try:
        return spark.read.schema(REPORT_SCHEMA).parquet(reports)
    except AnalysisException:  # no folder before the first batch
        return spark.createDataFrame([], REPORT_SCHEMA)


def start_silent_products(
    messages: DataFrame, periods: str, reports: str, checkpoint: str, days: int = SILENT_DAYS, trigger: dict | None = None
) -> StreamingQuery:
    """Start the job: all silent periods in ``periods``, each one once in ``reports``."""

    def report(mentioned: DataFrame, batch_id: int) -> None:
        mentioned = mentioned.persist()
        try:
            silent_periods(mentioned, days).write.mode("overwrite").parquet(periods)
        finally:
            mentioned.unpersist()
        spark = mentioned.sparkSession
        earlier = reported_periods(spark, reports).where(F.col("batch") < batch_id)
        found = spark.read.parquet(periods).select("product_id", "silent_from")
        new = found.join(earlier, ["product_id", "silent_from"], "left_anti")
        new.write.mode("overwrite").parquet(f"{reports}/batch={batch_id}")

    writer = mentions(messages, days).writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).foreachBatch(report).start()
