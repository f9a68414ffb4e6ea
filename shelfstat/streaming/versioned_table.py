"""A product table that readers see either before or after an update, never in between.

The table is a few parts, each a Parquet folder with at most one row per product.  An update
writes its rows as a new part, together with the rows of older parts that are not much
larger, so parts double in size, their number grows with the logarithm of the table, and
most updates leave most of the table alone.  Then one small file is added that lists the
parts of the new version; that step is the update.  A reader takes the newest list and, for
products in several parts, the newest row.

Parts that no version needs any more stay where they are, for readers that still use them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from shelfstat.operators.current_state import newest_per_product
from shelfstat.schema import PRODUCT_SCHEMA

VERSION_SCHEMA = "version BIGINT, writer STRING, batch BIGINT, parts ARRAY<STRUCT<name: STRING, rows: BIGINT>>"
STATE_SCHEMA = StructType([
    *PRODUCT_SCHEMA, StructField("timestamp", TimestampNTZType()), StructField("msg_id", LongType()), StructField("kafka_ts", TimestampNTZType())
])
# Older parts join a new one up to this many times its size.
GROWTH = 2


def newest_version(spark: SparkSession, table: str) -> Row | None:
    """The list of parts that readers see now; None before the first update."""
    try:
        versions = spark.read.schema(VERSION_SCHEMA).parquet(f"{table}/versions")
    except AnalysisException:
        return None
    return versions.orderBy(F.desc("version")).first()


def read_parts(spark: SparkSession, table: str, names: list[str]) -> DataFrame:
    return spark.read.parquet(*(f"{table}/parts/{name}" for name in names))


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """One row per product, as of the newest version; none before the first update."""
    now = newest_version(spark, table)
    if now is None:
        return spark.createDataFrame([], STATE_SCHEMA)
    return newest_per_product(read_parts(spark, table, [p.name for p in now.parts]))


def update(rows: DataFrame, table: str, writer: str, batch: int) -> None:
    """Merge a batch of product states into the table.

    ``rows`` has the state columns and ``kafka_ts``, one row per product.  A batch that
    ``writer`` has put into the table before changes nothing.  One writer at a time."""
    spark = rows.sparkSession
    now = newest_version(spark, table)
    if now and now.writer == writer and now.batch >= batch:
        return
    kept = list(now.parts) if now else []
    merged, size = [], rows.count()
    while kept and kept[-1].rows <= GROWTH * size:
        merged.append(kept.pop())
        size += merged[-1].rows
    if merged:
        rows = newest_per_product(rows.unionByName(read_parts(spark, table, [p.name for p in merged])))
    name = uuid.uuid4().hex
    rows.write.parquet(f"{table}/parts/{name}")
    kept.append(Row(name=name, rows=read_parts(spark, table, [name]).count()))
    version = [(now.version + 1 if now else 0, writer, batch, kept)]
    spark.createDataFrame(version, VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{table}/versions")
