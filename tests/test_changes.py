"""Publishing changes: equal to a plain comparison of exports, and nothing is sent twice."""

from __future__ import annotations

import json

from shelfstat.plans.exports import conformed_with_time
from shelfstat.plans.jobs import publish_changes_job
from shelfstat.streaming.changes import publish_changes

HEADER = "product_id,product_name,category,discounted_price,actual_price,discount_percentage,rating,rating_count\n"


def test_changes_match_plain_python(spark, sf_medium, odd_dir):
    for root in (sf_medium, odd_dir):
        files = {}
        for r in sorted(conformed_with_time(spark, root).collect(), key=lambda r: (r.exported_at, r.file_id, r.record_no)):
            if r.product_id is not None:
                files.setdefault((r.exported_at, r.file_id), {})[r.product_id] = (r.record_no, tuple(r)[4:])
        state, want = {}, set()
        for (_, file_id), products in files.items():
            for product, (number, fields) in products.items():
                if state.get(product) != fields:
                    want.add((file_id, number, product, "changed" if product in state else "new"))
                state[product] = fields
        for _ in range(2):  # the second run sends nothing
            got = [tuple(r) for r in publish_changes_job(spark, root).collect()]
            assert len(got) == len(want) and set(got) == want


def test_later_and_corrected_exports(spark, scratch):
    # Made-up exports: the second has another number style and order, then the first is corrected.
    def run(*bodies):
        rows = [(i, f"{i}.csv", body) for i, body in enumerate(bodies)]
        exports = spark.createDataFrame(rows, "file_id long, file_name string, body string").selectExpr(
            "file_id", "file_name", "timestamp_ntz'2026-01-01' AS exported_at", "body"
        )
        return sorted((r.run, r.file_id, r.record_no, r.product_id, r.change) for r in publish_changes(exports, scratch).collect())

    first = HEADER + "a,n,c,1,2,3,4,5\na,n,c,1299,2,3,4,5\nb,n,c,1,2,3,4,5\n"
    second = 'rating,product_id,product_name,category,discounted_price,actual_price,discount_percentage,rating_count\n4,a,n,c,"₹1,299",2,3%,5.0\n4,b,n,c,NA,2,3,5\n'
    sent = [(1, 0, 2, "a", "new"), (1, 0, 3, "b", "new")]
    assert run(first) == sent
    sent.append((2, 1, 2, "b", "changed"))
    assert run(first, second) == run(first, second) == sent
    sent += [(3, 0, 3, "b", "changed"), (3, 0, 4, "d", "new")]
    assert run(first + "d,n,c,1,2,3,4,5\n", second) == sent
    values = [json.loads(bytes(r.value)) for r in spark.read.parquet(f"{scratch}/messages").where("run = 1").collect()]
    assert {v["product_id"]: v["discounted_price"] for v in values} == {"a": 1299, "b": 1} and all("timestamp" in v for v in values)
