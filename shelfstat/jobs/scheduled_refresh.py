"""Scheduled end-to-end refresh: normalise the raw exports, then run the batch reports.

The two steps run in order in one application: the normalised CSV files are
written and committed first (and kept as an output), then Spark's CSV reader
scans them positionally (missing-value tokens are now empty cells, hence
null), and the batch reports job writes ``sales_by_category`` and
``top_rated_products``.  Every output folder is replaced on each run, so a
scheduler can simply re-run the job.

Command line::

    python -m shelfstat.jobs.scheduled_refresh --input PATH --output DIR [--input-format table|csv]
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from shelfstat.jobs.batch_reports import ReportRun, run_reports
from shelfstat.jobs.normalise import normalise_exports
from shelfstat.sources.csv_files import read_products
from shelfstat.sources.exports import add_input_arguments, open_exports


def refresh(spark: SparkSession, exports: DataFrame, out_dir: str) -> ReportRun:
    """Normalise into ``<out_dir>/normalised``, then report into ``out_dir``."""
    normalised = f"{out_dir.rstrip('/')}/normalised"
    normalise_exports(exports, normalised)
    return run_reports(read_products(spark, normalised), out_dir)


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description="Normalise catalog exports, then write the batch reports.")
    add_input_arguments(p)
    p.add_argument("--output", required=True, help="folder for the normalised files and both reports")
    args = p.parse_args(argv)
    spark = SparkSession.builder.appName("shelfstat-scheduled-refresh").getOrCreate()
    run = refresh(spark, open_exports(spark, args.input, args.input_format), args.output)
    print(f"scanned {run.scanned} rows, {run.cleaned} survived cleaning")


if __name__ == "__main__":
    main()
