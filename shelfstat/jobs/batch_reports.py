"""Batch reports job: scan catalog CSV exports, clean once, write both reports.

Writes ``sales_by_category`` (the category summary) and
``top_rated_products`` (the top-rated list, in report order) as Parquet
folders under the output folder, replacing what they held.  The typed rows are
cached once with a cleaning flag; one aggregate over the cache gives the
scanned and cleaned row counts, and both reports read the cleaned rows from
the cache instead of scanning and parsing the CSV text again.  Because
formatted numbers make rows vanish silently, the counts are returned and
logged.

Command line::

    python -m shelfstat.jobs.batch_reports --input PATH --output DIR \
        [--input-format table|csv] [--partition-by COLUMN ...]

``table`` reads a Parquet table of export files (``file_id``, ``file_name``,
``exported_at``, ``body``); ``csv`` reads a folder of CSV files.
"""

from __future__ import annotations

import argparse
import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.operators import cleaning, reports
from shelfstat.schema import PRODUCT_COLUMNS, TOP_N
from shelfstat.sources.csv_files import read_products
from shelfstat.sources.exports import scan_exports
from shelfstat.sources.tables import write_parquet

log = logging.getLogger(__name__)


@dataclass
class ReportRun:
    scanned: int
    cleaned: int
    sales_by_category: str
    top_rated_products: str


def run_reports(
    rows: DataFrame,
    out_dir: str,
    partition_by: list[str] | None = None,
    top_n: int = TOP_N,
) -> ReportRun:
    """Clean the typed product ``rows`` once and write both reports under ``out_dir``."""
    flagged = rows.select(*PRODUCT_COLUMNS, cleaning.is_clean().alias("_clean"))
    flagged = flagged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = flagged.agg(
            F.count(F.lit(1)).alias("scanned"), F.count_if(F.col("_clean")).alias("cleaned")
        ).first()
        cleaned = flagged.where(F.col("_clean")).drop("_clean")
        sales = f"{out_dir.rstrip('/')}/sales_by_category"
        top = f"{out_dir.rstrip('/')}/top_rated_products"
        write_parquet(reports.category_summary(cleaned), sales, partition_by)
        write_parquet(reports.top_rated(cleaned, top_n), top, partition_by)
    finally:
        flagged.unpersist()
    run = ReportRun(int(counts["scanned"]), int(counts["cleaned"]), sales, top)
    log.info("scanned %d rows, %d survived cleaning", run.scanned, run.cleaned)
    return run


def run_reports_from_exports(exports: DataFrame, out_dir: str, partition_by: list[str] | None = None) -> ReportRun:
    """Batch reports over an exports DataFrame (one row per CSV file text)."""
    return run_reports(scan_exports(exports, keys=[]), out_dir, partition_by)


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description="Write the category summary and top-rated list as Parquet.")
    p.add_argument("--input", required=True, help="export table (Parquet) or folder of CSV files")
    p.add_argument("--output", required=True, help="folder that receives both report folders")
    p.add_argument("--input-format", choices=["table", "csv"], default="table")
    p.add_argument("--partition-by", nargs="*", default=None, help="partition columns for both writes")
    args = p.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName("shelfstat-batch-reports").getOrCreate()
    if args.input_format == "table":
        run = run_reports_from_exports(spark.read.parquet(args.input), args.output, args.partition_by)
    else:
        run = run_reports(read_products(spark, args.input), args.output, args.partition_by)
    print(f"scanned {run.scanned} rows, {run.cleaned} survived cleaning")
    print(f"wrote {run.sales_by_category} and {run.top_rated_products}")


if __name__ == "__main__":
    main()
