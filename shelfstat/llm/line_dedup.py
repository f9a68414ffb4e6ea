"""Removing lines that spread over many sites.

A line is known by a hash of its trimmed text.  HyperLogLog sketches of the sites on which
each line occurs are built in every task and merged by aggregation.  Lines whose estimate is
clearly below the limit are done; those near it get an exact distinct count.  A line that
has spread too far stays where it occurs first and is removed everywhere else.

Everything is a DataFrame operation: sketches, counts and joins run inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A line on this many sites is boilerplate.
MIN_SITES = 5
# Shorter lines are headings or single words, which texts share by chance.
MIN_CHARS = 20
# 2**12 registers: a relative standard error of 1.6 %.
SKETCH_BITS = 12
# Estimates within this share of the limit are checked exactly: over five standard errors.
NEAR = 0.1


# What may surround a line without making it another one; a line feed ends it.
BLANKS = " \t\r\x0b\x0c"


def trimmed(line: Column) -> Column:
    return F.trim(line, F.lit(BLANKS))


def spread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``line`` and ``first_doc`` of the lines on at least ``min_sites`` sites.

    ``lines`` has ``line`` (a hash), ``doc`` and ``site``; a null site is none."""
    sketched = (
        lines.groupBy("line")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
            F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"),
        )
        .where((F.col("sites") >= min_sites * (1 - NEAR)) & (F.col("first_doc") < F.col("last_doc")))
    )
    near = sketched.where(F.col("sites") <= min_sites * (1 + NEAR)).select("line")
    exact = lines.join(near, "line", "left_semi").groupBy("line").agg(F.count_distinct("site").alias("exact"))
    return (
        sketched.join(exact, "line", "left").where(F.coalesce("exact", "sites") >= min_sites).select("line", "first_doc")
    )


def remove_spread_lines(docs: DataFrame, min_sites: int = MIN_SITES, min_chars: int = MIN_CHARS, key: str = "doc_id",
                        text: str = "text", site: str = "source") -> DataFrame:
    """``docs`` with their texts freed of lines from other documents on many sites.

    Adds ``lines_removed``, or replaces it.  Null and empty texts stay as they are, and so do all lines
    under ``min_chars`` characters after trimming.  The document with the smallest key keeps
    a line.  A document whose lines all go keeps its row, with an empty text."""
    docs = docs.drop("lines_removed")
    each = F.transform(F.split(text, "\n"), trimmed)
    long_enough = F.array_distinct(F.filter(each, lambda line: F.length(line) >= min_chars))
    lines = docs.select(
        F.col(key).alias("doc"), F.col(site).cast("string").alias("site"), F.explode(long_enough).alias("_line")
    ).select(F.xxhash64("_line").alias("line"), "doc", "site")
    spread = spread_lines(lines, min_sites)
    gone = (
        lines.join(spread, "line").where("doc > first_doc").groupBy(F.col("doc").alias("_doc"))
        .agg(F.collect_set("line").alias("_gone"))
    )
    kept = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains("_gone", F.xxhash64(trimmed(line))))
    joined = docs.join(gone, F.col(key) == F.col("_doc"), "left").withColumn("_kept", F.when(F.col("_gone").isNotNull(), kept))
    removed = F.when(F.col("_kept").isNull(), 0).otherwise(F.size(F.split(text, "\n")) - F.size("_kept"))
    return joined.select(
        *(F.coalesce(F.array_join("_kept", "\n"), text).alias(text) if c == text else c for c in docs.columns),
        removed.alias("lines_removed"),
    )
