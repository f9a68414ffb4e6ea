"""The reports as they stood at the end of every day of the message stream.

A product's state changes only on days with news of it.  So a day's summary is that of the
day before, plus the states that start and minus those that end: work follows the number of
messages and of result rows, not products times days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstat.operators import cleaning, current_state, reports
from shelfstat.schema import PRODUCT_COLUMNS, TOP_N


def daily_states(updates: DataFrame) -> DataFrame:
    """The state of each product at the end of every ``day`` with news of it, and the day of
    the next news, ``until``; null if there are none."""
    newest = updates.groupBy("product_id", F.to_date("timestamp").alias("day")).agg(current_state.latest_struct())
    until = F.lead("day").over(Window.partitionBy("product_id").orderBy("day"))
    return current_state.flatten_latest(newest, extra=["day"]).withColumn("until", until)


def _on_each_day(held: DataFrame, states: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """``held`` once for every day with news from its ``day`` to before its ``until``, within
    the range from ``first`` to ``last``."""
    days = states.select("day").distinct()
    ends = days.agg(F.min("day"), F.max("day")).first()
    start = F.greatest("day", F.lit(first or ends[0]).cast("date"))
    stop = F.least(F.date_sub("until", 1), F.lit(last or ends[1]).cast("date"))  # skips nulls
    spans = held.withColumns({"_start": start, "_stop": stop}).where("_start <= _stop").drop("day", "until")
    dates = spans.select("*", F.explode(F.sequence("_start", "_stop")).alias("day")).drop("_start", "_stop")
    return dates.join(days, "day", "left_semi")


def daily_summaries(states: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """The category summary at the end of every day with news, from :func:`daily_states`.

    An infinite price or rating is counted apart, since it could not be taken off again."""
    infinite = F.lit(float("inf"))

    def finite(c: str) -> Column:
        return F.when(F.col(c) < infinite, F.col(c).cast("double")).otherwise(0.0)

    parts = {
        "products": F.lit(1), "ratings": F.col("rating_count").cast("long"),
        "price": finite("discounted_price"), "endless_price": (F.col("discounted_price") == infinite).cast("int"),
        "stars": finite("rating"), "endless_stars": (F.col("rating") == infinite).cast("int"),
    }
    start, end = F.struct("day", F.lit(1).alias("sign")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("sign"))
    moves = cleaning.clean_products(states).select(
        "category", *(c.alias(name) for name, c in parts.items()), F.inline(F.array(start, end))
    )
    changes = moves.where("day IS NOT NULL").groupBy("category", "day").agg(*(F.sum(F.col(c) * F.col("sign")).alias(c) for c in parts))
    days = Window.partitionBy("category").orderBy("day")
    totals = changes.select("category", "day", F.lead("day").over(days).alias("until"), *(F.sum(c).over(days).alias(c) for c in parts))

    def mean(total: str) -> Column:
        return F.when(F.col(f"endless_{total}") > 0, infinite).otherwise(F.round(F.col(total) / F.col("products"), 2))

    return _on_each_day(totals.where("products > 0"), states, first, last).select(
        "day", "category", F.col("products").alias("total_products"), mean("price").alias("avg_discounted_price"),
        mean("stars").alias("avg_rating"), F.col("ratings").alias("total_rating_count"),
    )


def daily_top_rated(states: DataFrame, first: dt.date | None = None, last: dt.date | None = None, n: int = TOP_N) -> DataFrame:
    """The top-rated list at the end of every day with news, from :func:`daily_states`.

    Only states that meet the thresholds are repeated for their days."""
    listed = cleaning.clean_products(states).where(reports.meets_top_rated()).select(*PRODUCT_COLUMNS, "day", "until")
    place = F.row_number().over(Window.partitionBy("day").orderBy(*reports.top_rated_order()))
    ranked = _on_each_day(listed, states, first, last).withColumn("place", place)
    return ranked.where(F.col("place") <= n).select("day", "place", *PRODUCT_COLUMNS)
