"""Queries over the ``listings`` table (typed product rows).

Every function takes the Spark session and the folder that holds the tables,
and returns a DataFrame.  Jobs that write folders put them under the session's
shared checkpoint folder (see :mod:`shelfstat.workspace`) and return what they
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstat.operators import cleaning, quality, reports
from shelfstat.schema import PRODUCT_SCHEMA
from shelfstat.sources.tables import (
    read_listings,
    read_parquet,
    read_products_partition,
    write_parquet,
)
from shelfstat.workspace import source_key, work_path

# The largest category of the catalog, used as the default partition to read back.
HOT_CATEGORY = "Electronics|Cables&Adapters|USBCables"


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    """Product rows that pass the three cleaning rules, unchanged."""
    return cleaning.clean_products(read_listings(spark, root))


def category_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-category count, mean price, mean rating and total ratings of cleaned rows."""
    return reports.category_summary(clean_products(spark, root))


def category_drilldown(spark: SparkSession, root: str) -> DataFrame:
    """The summary's metrics of cleaned rows at every level of the category path."""
    return reports.category_drilldown(clean_products(spark, root))


def top_rated_products(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most-reviewed cleaned rows rated above 4.5 with over 35,000 ratings."""
    return reports.top_rated(clean_products(spark, root))


def top_rated_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned row meeting the top-rated thresholds."""
    return reports.top_rated_candidates(clean_products(spark, root))


def cleaning_step_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows left after each cleaning step."""
    return cleaning.cleaning_step_counts(read_listings(spark, root))


def cleaning_rejects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rows removed by cleaning, tagged with the first rule they break.

    The rejects are written to a quarantine Parquet folder (replaced on every
    run) and returned as read back from it."""
    out = out or work_path(spark, "quarantine", "cleaning_rejects", source_key(root))
    write_parquet(cleaning.cleaning_rejects(read_listings(spark, root)), out)
    return spark.read.parquet(out)


def duplicate_product_ids(spark: SparkSession, root: str) -> DataFrame:
    """Product ids that occur in more than one row."""
    return quality.duplicate_product_ids(read_listings(spark, root))


def rating_range_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose rating is NaN or outside 0..5."""
    return quality.rating_range_violations(read_listings(spark, root))


def category_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Category strings of cleaned rows that differ only by case or spacing."""
    return quality.category_spelling_variants(clean_products(spark, root))


def price_inconsistencies(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows whose selling price, original price and discount disagree."""
    return quality.price_inconsistencies(clean_products(spark, root))


def write_clean_listings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the cleaned rows as Parquet, replacing the folder, and read it back."""
    out = out or work_path(spark, "clean_listings", source_key(root))
    write_parquet(clean_products(spark, root), out)
    return read_parquet(spark, out, PRODUCT_SCHEMA)


def write_listings_by_category(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the cleaned rows partitioned by category, replacing the whole
    dataset, and read it back with the explicit product schema."""
    out = out or work_path(spark, "listings_by_category", source_key(root))
    write_parquet(clean_products(spark, root), out, partition_by="category")
    return read_parquet(spark, out, PRODUCT_SCHEMA)


def read_category_partition(
    spark: SparkSession, root: str, category: str = HOT_CATEGORY, out: str | None = None
) -> DataFrame:
    """Rows of one category from the category-partitioned output; only that
    category's subfolder is read."""
    out = out or work_path(spark, "category_partition_read", source_key(root))
    write_parquet(clean_products(spark, root), out, partition_by="category")
    return read_products_partition(spark, out, category)
