"""Streaming form of the batch reports: keep the category summary current as
catalog export files arrive.

The source is a stream of exports (one row per file): either Parquet files of
an export table or a folder of CSV files read with the ``binaryFile`` source
(:func:`shelfstat.sources.exports.read_export_files`).  File sources take the
oldest files first, at most ``max_files_per_trigger`` per micro-batch, and the
checkpoint records which files were read, so each file counts once across
restarts.  Every micro-batch parses and cleans its files and folds them into a
running aggregate with one state row per category; the output folder is then
replaced with the full summary, which is idempotent if a batch is replayed.

Price quantiles can't be folded into a few sums.  For them every micro-batch stores a
quantile sketch per export and category, whose size is bounded, and answers come from merging
the stored sketches, without reading an export twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from shelfstat.operators import cleaning, reports
from shelfstat.sources.exports import conformed, scan_exports

# Of a quantile sketch.  It keeps a few thousand prices at most, and its quantiles are within
# about 0.2 % in rank, merged or not.
SKETCH_SIZE = 2048
QUANTILES = {"price_p25": 0.25, "price_p50": 0.5, "price_p75": 0.75, "price_p95": 0.95}

EXPORTS_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        StructField("exported_at", TimestampNTZType()),
        StructField("body", StringType()),
    ]
)


def stream_export_table(
    spark: SparkSession, path: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """A stream of export rows from the Parquet files under ``path``, which may be a pattern."""
    reader = spark.readStream.schema(EXPORTS_SCHEMA).option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def running_summary(exports: DataFrame) -> DataFrame:
    """Category summary of the cleaned rows of every export seen so far."""
    rows = cleaning.clean_products(scan_exports(exports, keys=[]))
    return reports.category_summary(rows, ordered=False)


def start_incremental_reports(
    exports: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start the job; ``out`` always holds the full current summary."""

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    return (
        running_summary(exports)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .foreachBatch(replace)
        .start()
    )


def start_price_summaries(exports: DataFrame, summaries: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Store a price sketch of the cleaned rows of every export and category as exports arrive.

    A batch has a folder of its own, so one that is replayed replaces what it wrote."""

    def store(batch: DataFrame, batch_id: int) -> None:
        # One file of the table may hold very many exports: all tasks take part in reading them.
        tasks = int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows = cleaning.clean_products(conformed(batch.repartition(tasks)))
        sketches = rows.groupBy("file_id", "category").agg(
            F.count("*").alias("products"), F.kll_sketch_agg_float("discounted_price", SKETCH_SIZE).alias("prices")
        )
        sketches.write.mode("overwrite").parquet(f"{summaries}/batch={batch_id}")

    writer = exports.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    return writer.foreachBatch(store).start()


def price_quantiles(spark: SparkSession, summaries: str) -> DataFrame:
    """Product count and price quantiles per category, from the stored sketches alone."""
    stored = spark.read.parquet(summaries)
    merged = stored.groupBy("category").agg(
        F.sum("products").alias("total_products"), F.kll_merge_agg_float("prices", SKETCH_SIZE).alias("prices")
    )
    values = [F.kll_sketch_get_quantile_float("prices", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.select("category", "total_products", *values)
