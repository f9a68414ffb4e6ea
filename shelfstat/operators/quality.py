"""Data-quality checks for documented properties that the source never enforces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstat.schema import FLOAT_COLUMNS, PRODUCT_COLUMNS


def duplicate_product_ids(df: DataFrame) -> DataFrame:
    """Product ids carried by more than one row, with how many rows and how many
    distinct versions (all eight columns compared; null equals null, NaN equals NaN).

    A version is known by a digest of its row, so long names are not shuffled.
    Two aggregates, each with map-side partial aggregation: first by the whole
    row, which spreads the versions of a hot product over many tasks and folds
    exact copies before the shuffle; then by ``product_id`` over the versions,
    where each task sends at most one partial row per id.  No group is ever
    gathered whole."""
    # Adding 0 makes -0.0 and 0.0, which are equal, one text.
    fields = [(F.col(c) + F.lit(0).cast("float")).alias(c) if c in FLOAT_COLUMNS else F.col(c) for c in PRODUCT_COLUMNS]
    version = F.sha2(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), 256)
    versions = (
        df.where(F.col("product_id").isNotNull())
        .groupBy("product_id", version.alias("version"))
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    per_id = versions.groupBy("product_id").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_versions"),
    )
    return per_id.where(F.col("rows") > 1)


def rating_range_violations(df: DataFrame, low: float = 0.0, high: float = 5.0) -> DataFrame:
    """Rows whose rating is present but NaN or outside ``[low, high]``."""
    r = F.col("rating")
    bad = r.isNotNull() & (F.isnan(r) | (r < F.lit(low)) | (r > F.lit(high)))
    return df.where(bad).select(*PRODUCT_COLUMNS)


def category_key(c: str = "category"):
    """A category compared loosely: lower case, no spaces around the ``|`` separators
    and none at either end."""
    return F.lower(F.trim(F.regexp_replace(F.col(c), r"\s*\|\s*", "|")))


def category_spelling_variants(df: DataFrame) -> DataFrame:
    """Category strings that differ only by case or spacing, which the reports
    count as separate categories.

    One row per loose key with more than one spelling: the spellings (sorted) and
    how many rows each group holds.  A grouped aggregate by spelling first, then
    by key, both with partial aggregation; only distinct spellings are collected."""
    spellings = (
        df.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("category_key", category_key())
    )
    return (
        spellings.groupBy("category_key")
        .agg(
            F.array_sort(F.collect_list("category")).alias("spellings"),
            F.sum("rows").cast("bigint").alias("rows"),
        )
        .where(F.size("spellings") > 1)
    )


def price_inconsistencies(df: DataFrame) -> DataFrame:
    """Rows whose prices contradict each other: a selling price above the original
    price, or a discount outside 0..100 percent.  ``issue`` names the first problem."""
    dp, ap, pct = F.col("discounted_price"), F.col("actual_price"), F.col("discount_percentage")
    issue = (
        F.when(dp > ap, F.lit("price_above_original"))
        .when((pct < 0) | (pct > 100), F.lit("discount_out_of_range"))
    )
    return df.select(*PRODUCT_COLUMNS, issue.alias("issue")).where(F.col("issue").isNotNull())
