"""Daily reports: every day equals the reports over the messages sent until then."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfstat.operators import cleaning, current_state, daily, reports
from shelfstat.plans.jobs import daily_reports_backfill_job
from shelfstat.plans.messages import category_summary_current_products, decoded_messages
from shelfstat.schema import PRODUCT_COLUMNS
from tests.oracle import spark_rows


def test_days_match_the_reports_of_their_time(spark, sf_small, odd_dir):
    for root in (sf_small, odd_dir):
        updates = current_state.updates(decoded_messages(spark, root)).persist()
        days = sorted(r.day for r in updates.select(F.to_date("timestamp").alias("day")).distinct().collect())
        states = daily.daily_states(updates).persist()
        summaries, lists = (spark_rows(f(states)) for f in (daily.daily_summaries, daily.daily_top_rated))
        assert len(summaries) == len(set(summaries)) and {r[0] for r in summaries} <= set(days)
        for day in {days[0], days[len(days) // 2], days[-1]}:
            then = cleaning.clean_products(current_state.current_products(updates.where(F.to_date("timestamp") <= F.lit(day))))
            assert {r[1:] for r in summaries if r[0] == day} == set(spark_rows(reports.category_summary(then, ordered=False)))
            assert [r[2:] for r in sorted(r for r in lists if r[0] == day)] == spark_rows(
                reports.top_rated(then).select(*PRODUCT_COLUMNS)
            )


def test_products_change_category_and_leave(spark):
    inf, day = float("inf"), [dt.date(2026, 1, d) for d in range(1, 6)]
    rows = [
        ("A", "x", 2.0, day[0], day[2]), ("A", "y", 3.0, day[2], None),
        ("B", "x", inf, day[0], day[1]), ("B", "x", 4.0, day[1], day[4]), ("B", None, 4.0, day[4], None),
    ]
    states = spark.createDataFrame(rows, "product_id string, category string, price float, day date, until date").selectExpr(
        "product_id", "'n' AS product_name", "category", "price AS discounted_price", "price AS actual_price",
        "float(1) AS discount_percentage", "float(4.6) AS rating", "40000 AS rating_count", "day", "until",
    )
    got = {tuple(r)[:4] for r in daily.daily_summaries(states).collect()}
    # No report for the fourth day, on which nothing was sent.
    assert got == {(day[0], "x", 2, inf), (day[1], "x", 2, 3.0), (day[2], "x", 1, 4.0), (day[2], "y", 1, 3.0), (day[4], "y", 1, 3.0)}
    listed = {(r.day, r.place, r.product_id) for r in daily.daily_top_rated(states, first=day[1], last=day[2], n=1).collect()}
    assert listed == {(day[1], 1, "A"), (day[2], 1, "A")}
    assert daily.daily_summaries(states.where("false")).count() == 0


def test_a_rerun_replaces_its_days_only(spark, sf_small):
    whole = set(spark_rows(daily_reports_backfill_job(spark, sf_small)))
    last = max(r[0] for r in whole)
    assert {r[1:] for r in whole if r[0] == last} == set(spark_rows(category_summary_current_products(spark, sf_small)))
    assert set(spark_rows(daily_reports_backfill_job(spark, sf_small, first=last))) == whole
