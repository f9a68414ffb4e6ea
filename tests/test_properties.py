"""Laws of cleaning and the reports on generated product rows, checked against plain Python."""

from __future__ import annotations

import math
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfstat.operators import cleaning, reports
from shelfstat.schema import PRODUCT_SCHEMA
from tests.plain_csv import f32

floats = st.one_of(
    st.none(),
    st.just(float("nan")),
    st.just(float("inf")),
    st.sampled_from([0.0, -1.0, 4.5, 4.6, 5.0, 7.0, 10.25, 20.0, 35.5]),
)
ints = st.one_of(st.none(), st.sampled_from([0, 5, 35000, 35001, 40000, 90000]))
rows = st.tuples(
    st.one_of(st.none(), st.sampled_from(["P1", "P2", "P3", "p1"])),
    st.one_of(st.none(), st.sampled_from(["name", "", "Ketle, 1L"])),
    st.one_of(st.none(), st.sampled_from(["A", "a", "A ", "", "B|C"])),
    floats, floats, floats, floats, ints,
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _clean(r) -> bool:
    pid, name, cat, dp, ap, pct, rating, n = r
    present = all(v is not None for v in r) and not any(isinstance(v, float) and math.isnan(v) for v in r)
    return cat is not None and dp is not None and rating is not None and dp > 0 and rating > 0 and present


def _key(r):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)


def _round2(x):
    return x if math.isinf(x) else float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@SETTINGS
@given(st.lists(rows, max_size=25))
def test_cleaning_laws(spark, data):
    df = spark.createDataFrame(data, PRODUCT_SCHEMA)
    cleaned = cleaning.clean_products(df)
    got = Counter(_key(r) for r in cleaned.collect())
    want = Counter(_key(tuple(f32(v) if isinstance(v, float) else v for v in r)) for r in data if _clean(r))
    assert got == want
    assert Counter(_key(r) for r in cleaning.clean_products(cleaned).collect()) == got
    rejected = Counter(_key(tuple(r)[:8]) for r in cleaning.cleaning_rejects(df).collect())
    assert got + rejected == Counter(_key(tuple(f32(v) if isinstance(v, float) else v for v in r)) for r in data)


@SETTINGS
@given(st.lists(rows, max_size=25))
def test_summary_matches_python(spark, data):
    kept = [tuple(f32(v) if isinstance(v, float) else v for v in r) for r in data if _clean(r)]
    df = spark.createDataFrame(data, PRODUCT_SCHEMA)
    got = [tuple(r) for r in reports.category_summary(cleaning.clean_products(df)).collect()]
    groups: dict[str, list] = {}
    for r in kept:
        groups.setdefault(r[2], []).append(r)
    want = [
        (c, len(g), _round2(sum(r[3] for r in g) / len(g)), _round2(sum(r[6] for r in g) / len(g)),
         sum(r[7] for r in g))
        for c, g in groups.items()
    ]
    want.sort(key=lambda w: (-w[1], w[0].encode("utf-8")))
    assert got == want
    assert sum(g[1] for g in got) == len(kept)


@SETTINGS
@given(st.lists(rows, max_size=25), st.integers(min_value=0, max_value=6))
def test_top_n_is_prefix_of_top_n_plus_one(spark, data, n):
    cleaned = cleaning.clean_products(spark.createDataFrame(data, PRODUCT_SCHEMA))
    a = [tuple(r) for r in reports.top_rated(cleaned, n).collect()]
    b = [tuple(r) for r in reports.top_rated(cleaned, n + 1).collect()]
    assert a == b[: len(a)] and len(a) <= n
