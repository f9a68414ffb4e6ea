"""Queries over the ``catalog_exports`` table (one row per raw CSV file)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.operators import cleaning, history, reports
from shelfstat.sources import exports as ex
from shelfstat.sources.inference import inferred_scan
from shelfstat.sources.tables import read_table, write_parquet
from shelfstat.workspace import source_key, work_path


def read_exports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_exports").select("file_id", "file_name", "exported_at", "body")


def typed_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every data record as a typed product row, fields bound by position."""
    return ex.scan_exports(read_exports(spark, root))


def inferred_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every data record with every column, named from the headers, types inferred."""
    return inferred_scan(ex.export_records(read_exports(spark, root)))


def export_record_counts(spark: SparkSession, root: str) -> DataFrame:
    """Data records per export file."""
    return ex.record_counts(read_exports(spark, root))


def export_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first five records of each export as text under the header names."""
    return ex.preview(read_exports(spark, root))


def export_header_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each export's header matches the positional product schema."""
    return ex.header_check(read_exports(spark, root))


def malformed_csv_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Records whose cell count differs from their header's; written to a
    quarantine Parquet folder (replaced on every run) and returned from it."""
    out = out or work_path(spark, "quarantine", "malformed_csv_records", source_key(root))
    write_parquet(ex.malformed_records(ex.export_records(read_exports(spark, root))), out)
    return spark.read.parquet(out)


def scan_parse_losses(spark: SparkSession, root: str) -> DataFrame:
    """Numeric cells with a value that the typed scan turns into null, per file and field."""
    return ex.parse_losses(ex.export_records(read_exports(spark, root)))


def top_rated_from_exports(spark: SparkSession, root: str) -> DataFrame:
    """Top-rated list of the cleaned, positionally scanned export rows."""
    rows = cleaning.clean_products(typed_csv_scan(spark, root))
    return reports.top_rated(rows)


def category_summary_per_export(spark: SparkSession, root: str) -> DataFrame:
    """Category summary of each export file on its own, with its export time."""
    rows = ex.scan_exports(read_exports(spark, root), keys=["file_id", "exported_at"])
    summary = reports.category_summary(
        cleaning.clean_products(rows), by=["file_id", "exported_at", "category"], ordered=False
    )
    return summary.orderBy("file_id", F.desc("total_products"), "category")


def conformed_with_time(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of exports of any number style and column order, with their export time."""
    return ex.conformed(read_exports(spark, root), keys=("file_id", "exported_at", "record_no"))


def export_category_drift(spark: SparkSession, root: str) -> DataFrame:
    """Change of product count and mean price per category from each export to the next."""
    exports = read_exports(spark, root)
    cleaned = cleaning.clean_products(ex.conformed(exports))
    summaries = reports.category_summary(cleaned, by=["file_id", "category"], ordered=False)
    return history.category_drift(summaries, exports)
