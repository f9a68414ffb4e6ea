"""Readers for the catalog's Parquet tables and the Parquet report sinks."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfstat.schema import PRODUCT_COLUMNS, PRODUCT_SCHEMA


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` (one Parquet dataset) under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def table_pattern(root: str, name: str) -> str:
    """The same location as a pattern, which streams accept for a file and a folder alike."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_listings(spark: SparkSession, root: str) -> DataFrame:
    """Product rows as a typed scan yields them, in schema order."""
    return read_table(spark, root, "listings").select(*PRODUCT_COLUMNS)


def write_parquet(df: DataFrame, path: str, partition_by: str | list[str] | None = None) -> None:
    """Write ``df`` as Parquet, replacing everything the folder held before.

    With ``partition_by`` the rows go to one subfolder per value, and the whole
    dataset is still replaced, including partitions missing from the new data
    (static overwrite).  Rows are rebalanced on the partition columns first:
    adaptive execution keeps each value in few files, and splits a value that
    holds a large share of the rows over several tasks instead of one."""
    writer_df = df
    if partition_by:
        cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
        writer_df = df.hint("rebalance", *cols)
        writer = writer_df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*cols).parquet(path)
    else:
        writer_df.write.mode("overwrite").parquet(path)


def replace_partitions(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` with a subfolder per value of ``column``; values that it lacks stay as they are."""
    writer = df.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(column).parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet dataset back, with an explicit schema when given.

    With the schema, partition values keep its types (``007`` stays a string),
    and columns come back in schema order."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.select(*schema.fieldNames()) if schema is not None else df


# Characters that Hive-style partition folder names write as %XX: the control
# characters U+0001..U+001F, then " # % ' * / : = ? \ U+007F { [ ] ^.
PATH_ESCAPED_CHARS = frozenset([chr(c) for c in range(0x01, 0x20)] + list('"#%\'*/:=?\\\x7f{[]^'))

# Folder name of a null or empty partition value.
DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


def partition_folder(column: str, value: str | None) -> str:
    """The ``column=value`` folder name a partitioned write gives ``value``."""
    if value is None or value == "":
        return f"{column}={DEFAULT_PARTITION_NAME}"
    escaped = "".join(f"%{ord(ch):02X}" if ch in PATH_ESCAPED_CHARS else ch for ch in value)
    return f"{column}={escaped}"


def read_products_partition(
    spark: SparkSession, path: str, value: str, column: str = "category", schema: StructType = PRODUCT_SCHEMA
) -> DataFrame:
    """Rows of one partition of a partitioned product dataset.

    Only the partition's own folder is listed and read (``basePath`` keeps the
    partition column); the equality filter stays as a partition filter, so the
    plan also shows the pruning.  A value without a folder has no rows."""
    folder = f"{path.rstrip('/')}/{partition_folder(column, value)}"
    try:
        df = spark.read.schema(schema).option("basePath", path).parquet(folder)
    except AnalysisException:  # no folder: the value does not occur
        return spark.createDataFrame([], schema)
    return df.select(*schema.fieldNames()).where(F.col(column) == F.lit(value))
