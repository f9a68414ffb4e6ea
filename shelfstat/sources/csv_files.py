"""Positional typed scan of CSV files with Spark's CSV reader.

For product CSV files on storage (rather than file texts held in a table) the
scan is Spark's own reader: the header line of every file is skipped and the
eight fields bind by position, extra cells are dropped and short records are
padded with null.  Cells are read as text and then typed with the same strict
rules as :func:`shelfstat.sources.exports.typed_fields`, so both readers give
the same rows.  ``multi_line`` allows quoted line breaks, at the price of one
task per file; leave it off for large files without them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.schema import PRODUCT_COLUMNS, PRODUCT_TEXT_SCHEMA
from shelfstat.sources.exports import typed_fields


def read_product_text(spark: SparkSession, path: str, multi_line: bool = True, **options) -> DataFrame:
    """The eight fields as text, bound by position; header names are ignored."""
    reader = (
        spark.read.schema(PRODUCT_TEXT_SCHEMA)
        .option("header", "true")
        .option("escape", '"')
        .option("multiLine", str(multi_line).lower())
        .option("mode", "PERMISSIVE")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def read_products(spark: SparkSession, path: str, multi_line: bool = True, **options) -> DataFrame:
    """Typed product rows from CSV files: plain numbers parse, anything else is null."""
    text = read_product_text(spark, path, multi_line, **options)
    return text.select(*typed_fields({c: F.col(c) for c in PRODUCT_COLUMNS}))
