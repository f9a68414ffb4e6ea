"""Quality reports on a few made-up product rows with hand-written results."""

from __future__ import annotations

import pytest

from shelfstat.operators import quality
from shelfstat.schema import PRODUCT_SCHEMA

NAN = float("nan")
# id, name, category, selling price, original price, discount, rating, rating count
ROWS = [
    ("A", "Kettle", "Home|Kettles", 10.0, 20.0, 50.0, 4.0, 7),
    ("A", "Kettle", "Home|Kettles", 10.0, 20.0, 50.0, 4.0, 7),
    ("A", "Kettle", "home | kettles ", 30.0, 20.0, 50.0, 4.0, 7),
    ("B", None, "Home|Lamps", 5.0, 5.0, 0.0, NAN, None),
    ("B", None, "Home|Lamps", 5.0, 5.0, -0.0, NAN, None),
    ("C", "Fan", None, 9.0, 9.0, 100.0, 5.0, 1),
    ("D", "Fan", "Home|Fans", 9.0, 9.0, 100.5, 5.5, 1),
    ("E", "Fan", "HOME|Fans", 9.5, 9.0, -1.0, -0.5, 1),
    (None, "Fan", "Fans", 1.0, 2.0, None, 0.0, 1),
    (None, "Fan", "Fans", None, 2.0, 50.0, None, 1),
]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, PRODUCT_SCHEMA)


def test_repeated_ids_and_their_versions(rows):
    assert {tuple(r) for r in quality.duplicate_product_ids(rows).collect()} == {("A", 3, 2), ("B", 2, 1)}


def test_ratings_out_of_range(rows):
    assert sorted(r.product_id for r in quality.rating_range_violations(rows).collect()) == ["B", "B", "D", "E"]


def test_categories_spelled_differently(rows):
    found = {r.category_key: (r.spellings, r["rows"]) for r in quality.category_spelling_variants(rows).collect()}
    assert found == {
        "home|kettles": (["Home|Kettles", "home | kettles "], 3),
        "home|fans": (["HOME|Fans", "Home|Fans"], 2),
    }


def test_contradicting_prices(rows):
    assert sorted((r.product_id, r.discounted_price, r.issue) for r in quality.price_inconsistencies(rows).collect()) == [
        ("A", 30.0, "price_above_original"), ("D", 9.0, "discount_out_of_range"), ("E", 9.5, "price_above_original"),
    ]
