"""Product messages as a broker delivers them, in batch or as a stream.

A *messages* DataFrame has ``msg_id``, ``topic``, ``kafka_partition``,
``kafka_offset``, ``kafka_ts`` and ``value`` (the message body).  It is what
the ``product_messages`` table holds; :func:`from_kafka` gives the same shape
from Spark's Kafka source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from shelfstat.sources.tables import table_path, table_pattern

MESSAGE_SCHEMA = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("topic", StringType()),
        StructField("kafka_partition", IntegerType()),
        StructField("kafka_offset", LongType()),
        StructField("kafka_ts", TimestampNTZType()),
        StructField("value", BinaryType()),
    ]
)


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "product_messages"))


def stream_messages(
    spark: SparkSession, root: str, table: str = "product_messages", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the message table under ``root``, one Parquet file or a folder of them:
    every file is read once, new files as they appear."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_pattern(root, table))


def stream_message_folder(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of a folder of message Parquet files."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def from_kafka(df: DataFrame) -> DataFrame:
    """Messages from a Kafka source DataFrame (batch or stream).

    Kafka has no message id, so ``msg_id`` is a 64-bit hash of topic, partition
    and offset, which identify a record."""
    return df.select(
        F.xxhash64("topic", "partition", "offset").alias("msg_id"),
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("kafka_ts"),
        F.col("value"),
    )
