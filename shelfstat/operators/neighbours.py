"""The row before or after each row, for groups that no single task could sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(rows: DataFrame, name: str, value: str, by: list[str], order: list[str], bucket: Column,
                   following: bool = False) -> DataFrame:
    """``rows`` with column ``name``: ``value`` of the row before it in its group ``by``, or
    of the row after it if ``following``; null at the end.

    ``bucket`` must rise with ``order``, a day of a time for instance.  Only rows of one group
    and bucket are sorted together; the edge of the nearest other bucket comes from an
    aggregate of one row per group and bucket.  ``order`` has no ties or nulls in a group,
    ``by`` and ``value`` have no nulls."""
    turned = F.desc if following else F.asc
    edge = F.min if following else F.max
    rows = rows.withColumn("_bucket", bucket)
    inside = Window.partitionBy(*by, "_bucket").orderBy(*(turned(c) for c in order))
    across = Window.partitionBy(*by).orderBy(turned("_bucket"))
    edges = (
        rows.groupBy(*by, "_bucket")
        .agg(edge(F.struct(*order, F.col(value).alias("_value"))).alias("_edge"))
        .select(*by, "_bucket", F.lag("_edge._value").over(across).alias("_other"))
    )
    near = rows.withColumn(name, F.lag(value).over(inside)).join(edges, [*by, "_bucket"])
    return near.withColumn(name, F.coalesce(name, "_other")).drop("_bucket", "_other")
