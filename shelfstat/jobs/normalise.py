"""Ingest step: rewrite every raw catalog export as a clean CSV file.

Each export keeps its own header and column order.  A cell equal to one of the
missing-value tokens is written empty; every other cell keeps its exact text
and is quoted (inner quotes doubled), so any standard CSV reader restores it,
line breaks and commas included; nothing is trimmed and no index column is
added.  The rewrite works on each file's text in place (records and cells are
split and re-joined with JVM expressions), so it needs no shuffle, and the
files land as ``<output>/file_id=<id>/part-*.txt``, one file per export,
replacing earlier output.

Command line::

    python -m shelfstat.jobs.normalise --input PATH --output DIR [--input-format table|csv]
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.functions.csv_text import csv_cells, csv_records, strip_bom
from shelfstat.sources.exports import (
    add_input_arguments,
    export_records,
    is_missing_token,
    open_exports,
    preview,
    records_by_name,
)


def quote_cell(cell: Column) -> Column:
    """A CSV cell: empty for a missing-value token, else quoted with inner quotes doubled."""
    quoted = F.concat(F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(is_missing_token(cell), F.lit("")).otherwise(quoted)


def _line(record: Column, empty_tokens: bool) -> Column:
    cells = csv_cells(record)
    if empty_tokens:
        cells = F.transform(cells, quote_cell)
    else:
        cells = F.transform(cells, lambda c: F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"')))
    line = F.array_join(cells, ",")
    # An empty line would not be a record.
    return F.when(line == "", F.lit('""')).otherwise(line)


def normalised_text(body: Column) -> Column:
    """The whole normalised file text: header line, then one line per record."""
    recs = csv_records(strip_bom(body))
    header = _line(F.get(recs, 0), empty_tokens=False)
    data = F.transform(F.slice(recs, 2, F.greatest(F.size(recs) - 1, F.lit(0))), lambda r: _line(r, True))
    return F.array_join(F.concat(F.array(header), data), "\n")


def normalise_exports(exports: DataFrame, out: str) -> None:
    """Write one normalised CSV per export under ``out``, replacing earlier output."""
    files = exports.select("file_id", normalised_text(F.col("body")).alias("value"))
    files.write.mode("overwrite").partitionBy("file_id").text(out)


def read_normalised(spark: SparkSession, out: str) -> DataFrame:
    """The normalised files as an exports DataFrame (one row per file)."""
    files = spark.read.text(out, wholetext=True)
    return files.select(
        F.col("file_id").cast("bigint").alias("file_id"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("timestamp_ntz").alias("exported_at"),
        F.col("value").alias("body"),
    )


def normalised_records(spark: SparkSession, out: str) -> DataFrame:
    """The normalised files read back: one row per record, text under the header names."""
    return records_by_name(export_records(read_normalised(spark, out)))


def normalised_preview(spark: SparkSession, out: str, n: int = 5) -> DataFrame:
    """The first ``n`` records of every normalised file."""
    return preview(read_normalised(spark, out), n)


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description="Rewrite raw catalog exports as clean CSV files.")
    add_input_arguments(p)
    p.add_argument("--output", required=True, help="folder that receives the normalised files")
    args = p.parse_args(argv)
    spark = SparkSession.builder.appName("shelfstat-normalise").getOrCreate()
    normalise_exports(open_exports(spark, args.input, args.input_format), args.output)
    shown = normalised_preview(spark, args.output).orderBy("file_id", "record_no")
    for row in shown.toLocalIterator():
        print(*("" if cell is None else str(cell)[:40] for cell in row), sep=" | ")


if __name__ == "__main__":
    main()
