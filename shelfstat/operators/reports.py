"""The two catalog reports: the per-category summary and the top-rated list.

Both expect cleaned rows (see :mod:`shelfstat.operators.cleaning`).

The summary is one hash aggregate on ``category``: Spark computes partial
counts and sums in every task before the single shuffle, so even a category
holding a third of all rows sends one partial row per task.  The global sort
then ranges over the aggregated rows only.

The top-rated list is a filter followed by ``orderBy(...).limit(n)``, which
Spark plans as ``TakeOrderedAndProject``: every task keeps its own n best rows
and only those reach the final merge, so no full sort or shuffle of the input
happens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstat.schema import PRODUCT_COLUMNS, RATING_ABOVE, RATING_COUNT_ABOVE, TOP_N


def rounded_mean(c: str) -> Column:
    """Mean in double precision, rounded half up to 2 decimals.

    Spark rounds the double's shortest decimal form, so 20.125 gives 20.13 and
    a mean printed as 1.005 gives 1.01; an infinite mean stays infinite."""
    return F.round(F.avg(F.col(c)), 2)


def summary_aggregates() -> list[Column]:
    return [
        F.count("product_id").alias("total_products"),
        rounded_mean("discounted_price").alias("avg_discounted_price"),
        rounded_mean("rating").alias("avg_rating"),
        F.sum("rating_count").cast("bigint").alias("total_rating_count"),
    ]


def summary_order(by: list[str]) -> list[Column]:
    """Largest categories first; ties by category in code-point order."""
    return [F.desc("total_products")] + [F.asc(c) for c in by]


def category_summary(df: DataFrame, by: str | list[str] = "category", ordered: bool = True) -> DataFrame:
    """Per-category product count, mean selling price, mean rating and total ratings.

    ``by`` may add grouping columns in front of ``category`` (for example one
    report per export file).  Repeated rows count each time; the mean rating is
    not weighted by ``rating_count``."""
    keys = [by] if isinstance(by, str) else list(by)
    out = df.groupBy(*keys).agg(*summary_aggregates())
    return out.orderBy(*summary_order(keys)) if ordered else out


def meets_top_rated(rating_above: float = RATING_ABOVE, count_above: int = RATING_COUNT_ABOVE) -> Column:
    """``rating > rating_above AND rating_count > count_above``, both strict.

    The rating bound is cast to FLOAT so the comparison is on the stored
    32-bit values (the float 4.3 is above the double 4.3)."""
    return (F.col("rating") > F.lit(rating_above).cast("float")) & (
        F.col("rating_count") > F.lit(count_above)
    )


def top_rated_order() -> list[Column]:
    """Most ratings first, then product id, then the remaining columns, so ties
    have one answer."""
    rest = [c for c in PRODUCT_COLUMNS if c not in ("rating_count", "product_id")]
    return [F.desc("rating_count"), F.asc("product_id")] + [F.asc(c) for c in rest]


def top_rated_candidates(
    df: DataFrame, rating_above: float = RATING_ABOVE, count_above: int = RATING_COUNT_ABOVE
) -> DataFrame:
    """Every row meeting the top-rated thresholds, eight product columns, no cut."""
    return df.where(meets_top_rated(rating_above, count_above)).select(*PRODUCT_COLUMNS)


def top_rated(
    df: DataFrame,
    n: int = TOP_N,
    rating_above: float = RATING_ABOVE,
    count_above: int = RATING_COUNT_ABOVE,
) -> DataFrame:
    """The first ``n`` rows meeting the thresholds, by ``rating_count`` descending.

    Repeated rows may each take a place; ``n = 0`` gives no rows."""
    if n < 0:
        raise ValueError(f"n must be non-negative, got {n}")
    return top_rated_candidates(df, rating_above, count_above).orderBy(*top_rated_order()).limit(n)


def category_drilldown(df: DataFrame) -> DataFrame:
    """The summary's metrics at every level of the category path (``A|B|C`` is also in ``A|B``
    and ``A``), over the rows of the path itself and all below it.

    Rows are summed per category first, so only one row per category is repeated for its
    levels.  Means are over rows, not over subcategories."""
    sums = df.groupBy("category").agg(
        F.count("*").alias("rows"), F.count("product_id").alias("products"), F.sum("discounted_price").alias("price"),
        F.sum("rating").alias("rating"), F.sum("rating_count").alias("ratings"),
    )
    names = F.split("category", r"\|", -1)
    levels = F.explode(F.sequence(F.lit(1), F.size(names))).alias("level")
    at_level = sums.select("*", levels).withColumn("path", F.array_join(F.slice(names, F.lit(1), F.col("level")), "|"))
    return at_level.groupBy("path", "level").agg(
        F.sum("products").alias("total_products"),
        F.round(F.sum("price") / F.sum("rows"), 2).alias("avg_discounted_price"),
        F.round(F.sum("rating") / F.sum("rows"), 2).alias("avg_rating"),
        F.sum("ratings").alias("total_rating_count"),
    )
