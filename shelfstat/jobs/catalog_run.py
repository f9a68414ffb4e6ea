"""The whole chain from a folder of CSV files: normalise, report, publish.

A run writes ``normalised``, ``sales_by_category``, ``top_rated_products`` and ``messages``
into the output folder.  Running it again replaces the first three and publishes only the
records that are not in ``messages`` yet, whether a run was stopped or files were added.

Command line::

    python -m shelfstat.jobs.catalog_run --input PATH --output DIR
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from shelfstat.jobs.scheduled_refresh import refresh
from shelfstat.sources.exports import read_export_files
from shelfstat.streaming.product_feed import await_all
from shelfstat.streaming.publish import publish, publish_progress


def run(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Process a CSV file or a folder of them; returns the publish progress of every file."""
    out = out_dir.rstrip("/")
    exports = read_export_files(spark, path)
    refresh(spark, exports, out)
    query, _, listener = publish(
        spark, exports, f"{out}/staging", f"{out}/checkpoint", sink_options={"path": f"{out}/messages"}
    )
    try:
        await_all(query)
    finally:
        spark.streams.removeListener(listener)
    return publish_progress(spark, exports, f"{out}/messages")


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description="Normalise, report on and publish a folder of catalog CSV files.")
    p.add_argument("--input", required=True, help="CSV file or folder of CSV files")
    p.add_argument("--output", required=True, help="folder for all results")
    args = p.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName("shelfstat-catalog-run").getOrCreate()
    for row in run(spark, args.input, args.output).orderBy("file_name").toLocalIterator():
        print(f"{row.file_name}: sent {row.sent} of {row.records} records")


if __name__ == "__main__":
    main()
