"""Listings queries against their DuckDB reference SQL, at two scales and on odd data."""

from __future__ import annotations

import os

import pytest

from shelfstat.plans import listings, listings_sql
from tests.oracle import bag_diff, duckdb_rows, same_bag, spark_rows

CASES = [
    ("clean_products", listings.clean_products, listings_sql.CLEANED_LISTINGS),
    ("category_summary", listings.category_summary, listings_sql.CATEGORY_SUMMARY),
    ("category_drilldown", listings.category_drilldown, listings_sql.CATEGORY_DRILLDOWN),
    ("top_rated_products", listings.top_rated_products, listings_sql.TOP_RATED_PRODUCTS),
    ("top_rated_candidates", listings.top_rated_candidates, listings_sql.TOP_RATED_CANDIDATES),
    ("cleaning_step_counts", listings.cleaning_step_counts, listings_sql.CLEANING_STEP_COUNTS),
    ("cleaning_rejects", listings.cleaning_rejects, listings_sql.CLEANING_REJECTS),
    ("duplicate_product_ids", listings.duplicate_product_ids, listings_sql.DUPLICATE_PRODUCT_IDS),
    ("rating_range_violations", listings.rating_range_violations, listings_sql.RATING_RANGE_VIOLATIONS),
    ("write_clean_listings", listings.write_clean_listings, listings_sql.CLEANED_LISTINGS),
    ("write_listings_by_category", listings.write_listings_by_category, listings_sql.LISTINGS_BY_CATEGORY),
    ("read_category_partition", listings.read_category_partition, listings_sql.HOT_CATEGORY_ROWS),
    ("category_spelling_variants", listings.category_spelling_variants, listings_sql.CATEGORY_SPELLING_VARIANTS),
    ("price_inconsistencies", listings.price_inconsistencies, listings_sql.PRICE_INCONSISTENCIES),
]

ORDERED = {"category_summary", "top_rated_products"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, query, sql):
    root = os.path.join(data_root, folder)
    got = spark_rows(query(spark, root))
    want = duckdb_rows(sql, root, ["listings"])
    assert same_bag(got, want), bag_diff(got, want)
    if name in ORDERED:
        assert got == want
