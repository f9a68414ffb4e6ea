"""Price quantiles from stored sketches against the sorted prices."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from shelfstat.operators import cleaning
from shelfstat.plans import exports, jobs
from shelfstat.sources.exports import conformed
from shelfstat.streaming import incremental


def within_bounds(rows: list, prices: dict) -> None:
    assert {r.category: r.total_products for r in rows} == {c: len(p) for c, p in prices.items()}
    for r in rows:
        values, n = sorted(prices[r.category]), len(prices[r.category])
        found = [r[name] for name in incremental.QUANTILES]
        assert found == sorted(found) and set(found) <= set(values)
        for value, q in zip(found, incremental.QUANTILES.values(), strict=True):
            assert bisect_left(values, value) <= (q + 0.01) * n and bisect_right(values, value) >= (q - 0.01) * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_of_all_exports(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    prices = defaultdict(list)
    for r in cleaning.clean_products(conformed(exports.read_exports(spark, root))).collect():
        prices[r.category].append(r.discounted_price)
    for _ in range(2):  # a second run finds nothing new
        within_bounds(jobs.category_price_quantiles_job(spark, root).collect(), prices)


def test_quantiles_of_many_prices_and_later_exports(spark, scratch):
    header = "product_id,product_name,category,discounted_price,actual_price,discount_percentage,rating,rating_count\n"
    prices = defaultdict(list)
    for file in range(3):
        lines = []
        for i in range(6000):
            price = float((i * 7919 + file * 13) % 5003 + 1) if i % 2 else 7.0
            category = "one price" if i % 2 == 0 else "many"
            prices[category].append(price)
            lines.append(f"p,n,{category},{price:g},2,3,4,5\n")
        export = spark.createDataFrame([(file, f"{file}.csv", header + "".join(lines))], "file_id long, file_name string, body string")
        export.selectExpr("file_id", "file_name", "timestamp_ntz'2026-01-01' AS exported_at", "body").write.mode("append").parquet(f"{scratch}/in")
        stream = incremental.stream_export_table(spark, f"{scratch}/in")
        incremental.start_price_summaries(stream, f"{scratch}/sketches", f"{scratch}/checkpoint").awaitTermination()
        within_bounds(incremental.price_quantiles(spark, f"{scratch}/sketches").collect(), prices)


def test_cleaning_parses_no_cell_again(spark, data_root):
    def parses(df) -> int:
        return df._jdf.queryExecution().optimizedPlan().toString().count("regexp")

    rows = conformed(exports.read_exports(spark, f"{data_root}/sf0.01"))
    assert parses(cleaning.clean_products(rows)) == parses(rows)
