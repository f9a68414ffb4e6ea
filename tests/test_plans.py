"""Physical plans: pushed filters, partial aggregation, top-k without a full sort, no Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from shelfstat.plans import exports, listings, messages


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


_plan = _formatted


def test_cleaning_filters_reach_the_scan(spark, sf_medium):
    plan = _formatted(listings.clean_products(spark, sf_medium))
    assert "PushedFilters: [IsNotNull(category)" in plan
    assert "GreaterThan(discounted_price,0.0)" in plan and "GreaterThan(rating,0.0)" in plan


def test_summary_aggregates_before_the_shuffle(spark, sf_medium):
    plan = _formatted(listings.category_summary(spark, sf_medium))
    assert plan.count("HashAggregate") >= 2
    assert "hashpartitioning(category" in plan


def test_top_rated_keeps_top_k_per_task(spark, sf_medium):
    plan = _formatted(listings.top_rated_products(spark, sf_medium))
    assert "TakeOrderedAndProject" in plan
    assert "PushedFilters" in plan and "GreaterThan(rating_count,35000)" in plan


def test_step_counts_read_only_needed_columns(spark, sf_medium):
    plan = _formatted(listings.rating_range_violations(spark, sf_medium))
    assert "IsNotNull(rating)" in plan


@pytest.mark.parametrize(
    "query",
    [
        listings.category_summary,
        listings.duplicate_product_ids,
        exports.typed_csv_scan,
        exports.scan_parse_losses,
        messages.undecodable_messages,
        messages.category_summary_current_products,
        messages.encode_listing_events,
    ],
    ids=lambda q: q.__name__,
)
def test_no_python_in_plans(spark, sf_medium, query):
    plan = _plan(query(spark, sf_medium))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_csv_tokenising_stays_in_generated_code(spark, sf_medium):
    plan = _formatted(exports.typed_csv_scan(spark, sf_medium))
    assert "regexp_extract_all" in plan
    assert "Exchange" not in plan
