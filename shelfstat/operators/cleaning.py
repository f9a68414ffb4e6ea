"""Cleaning rules for product rows and the views that make their effect visible.

The batch reports keep a row only when it passes three rules, applied in this
order:

1. ``category_present``: ``category`` is not null (the empty string is a category);
2. ``positive_values``: ``discounted_price > 0 AND rating > 0`` on the stored
   float values; null fails, NaN passes (Spark ranks NaN above every number)
   and positive infinity passes;
3. ``complete_rows``: no product field is null or NaN.

No other bound applies: ratings above 5, negative discounts, a selling price
above the original price and repeated rows all survive.  Every rule is a plain
column predicate, so the three collapse into one ``Filter`` whose null tests
reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstat.schema import FLOAT_COLUMNS, PRODUCT_COLUMNS

RULES = ("category_missing", "not_positive", "incomplete")
STEPS = ("input", "category_present", "positive_values", "complete_rows")


def _all(preds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, preds)


def category_present(category: str = "category") -> Column:
    return F.col(category).isNotNull()


def positive_values(*cols: str) -> Column:
    """All ``cols`` are greater than zero (null fails, NaN passes)."""
    cols = cols or ("discounted_price", "rating")
    return _all([F.col(c) > F.lit(0) for c in cols])


def complete_row(columns: list[str] | None = None) -> Column:
    """No column is null, and no floating-point column is NaN."""
    columns = columns or PRODUCT_COLUMNS
    preds = []
    for c in columns:
        p = F.col(c).isNotNull()
        if c in FLOAT_COLUMNS:
            p = p & ~F.isnan(F.col(c))
        preds.append(p)
    return _all(preds)


def is_clean() -> Column:
    return category_present() & positive_values() & complete_row()


def clean_products(df: DataFrame) -> DataFrame:
    """Rows that pass all three cleaning rules, all columns unchanged."""
    return df.where(is_clean())


def first_broken_rule() -> Column:
    """Name of the first rule a row breaks, or null for a clean row."""
    return (
        F.when(~category_present(), F.lit("category_missing"))
        # coalesce makes a null comparison count as a failure.
        .when(~F.coalesce(positive_values(), F.lit(False)), F.lit("not_positive"))
        .when(~complete_row(), F.lit("incomplete"))
    )


def cleaning_rejects(df: DataFrame) -> DataFrame:
    """Rows that cleaning removes, each with ``rule``, the first rule it breaks.

    Together with ``clean_products`` this gives back exactly the input rows."""
    rule = first_broken_rule()
    return df.select(*df.columns, rule.alias("rule")).where(F.col("rule").isNotNull())


def cleaning_step_counts(df: DataFrame) -> DataFrame:
    """Rows left after each cumulative cleaning step, in one scan.

    A single global aggregate of four conditional counts (partial counts per
    task, one tiny final merge), unpivoted into four ``(step, rows)`` rows."""
    s1 = category_present()
    s2 = s1 & positive_values()
    s3 = s2 & complete_row()
    counts = df.agg(
        F.count(F.lit(1)).alias("input"),
        F.count_if(s1).alias("category_present"),
        F.count_if(s2).alias("positive_values"),
        F.count_if(s3).alias("complete_rows"),
    )
    stack = ", ".join(f"'{s}', {s}" for s in STEPS)
    return counts.selectExpr(f"stack({len(STEPS)}, {stack}) AS (step, rows)")
