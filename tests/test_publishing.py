"""Publishing over several runs, stray quotes and the command lines."""

from __future__ import annotations

import csv
import io
import json
import logging

import pytest

from shelfstat.jobs import batch_reports, catalog_run, normalise, scheduled_refresh
from shelfstat.sources.exports import export_records
from shelfstat.streaming import publish
from shelfstat.streaming.product_feed import await_all

HEADER = "product_id,product_name,category,discounted_price,actual_price,discount_percentage,rating,rating_count\n"


def _exports(spark, *bodies):
    rows = [(i, f"{i}.csv", body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_id long, file_name string, body string").selectExpr(
        "file_id", "file_name", "timestamp_ntz'2026-01-01' AS exported_at", "body"
    )


# Made up for this test: quotes where the format has no place for them.
@pytest.mark.parametrize("body", [
    'a,b\n1,32" TV\n2,plain\n3,15" TV\n',
    'a,b\n"x" y,"p""q"\n"1"2"3,""\n\r\n5,"two\nlines"\r\n',
    'a,b\n"",\n"a,b" "c,d"\n,\n',
    'a,b\n1,"never closed\n2,x\n',
])
def test_stray_quotes(spark, body):
    got = [r.cells for r in export_records(_exports(spark, body)).orderBy("record_no").collect()]
    assert got == [r for r in csv.reader(io.StringIO(body, newline="")) if r][1:]


def test_record_of_one_token_survives(spark, scratch):
    normalise.normalise_exports(_exports(spark, "product_id\nNA\nx\n"), scratch + "/out")
    rows = normalise.normalised_records(spark, scratch + "/out").orderBy("record_no").collect()
    assert [(r.record_no, r.product_id) for r in rows] == [(1, None), (2, "x")]


def test_publishing_in_several_runs(spark, scratch, caplog):
    caplog.set_level(logging.INFO, logger=publish.__name__)
    first = HEADER + "".join(f"{i:03},n,c,1.50,2,3,4.5,1\n" for i in range(10))
    folder = f"{scratch}/messages"

    def run(exports, stop_after=None):
        query, total, listener = publish.publish(
            spark, exports, f"{scratch}/staging", f"{scratch}/checkpoint", sink_options={"path": folder},
            records_per_file=2, files_per_trigger=1, trigger={"processingTime": "0 seconds"} if stop_after else None,
        )
        try:
            if stop_after:
                while publish.sent_messages(spark, folder).count() < stop_after:
                    assert not query.awaitTermination(0.05)
                query.stop()
            else:
                await_all(query)
        finally:
            spark.streams.removeListener(listener)
        return total, listener

    def progress(exports):
        return [(r.records, r.sent) for r in publish.publish_progress(spark, exports, folder).orderBy("file_id").collect()]

    one = _exports(spark, first)
    run(one, stop_after=2)
    assert progress(one)[0][1] >= 2
    more = _exports(spark, first, HEADER + "007,0123,c,0.5,+2,NA,4,1\n", HEADER)
    total, listener = run(more)
    assert total == 11 and listener.total == 11
    assert progress(more) == [(10, 10), (1, 1), (0, 0)]
    values = [json.loads(bytes(r.value)) for r in publish.sent_messages(spark, folder).collect()]
    assert sorted(v["product_id"] for v in values) == sorted([f"{i:03}" for i in range(10)] + ["007"])
    last = next(v for v in values if v["product_name"] == "0123")
    assert (last["discounted_price"], last["actual_price"], last["discount_percentage"]) == (0.5, "+2", None)


def test_staging_completes_a_part_of_an_export(spark, scratch):
    exports = _exports(spark, HEADER + "a,n,c,1,2,3,4,5\n" * 5)
    publish.staged_records(exports).where("record_no < 3").write.parquet(f"{scratch}/staging")
    assert publish.stage(spark, exports, f"{scratch}/staging") == 5
    assert publish.stage(spark, exports, f"{scratch}/staging") == 5


def test_command_lines_take_csv_files(spark, scratch, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(HEADER + "x,n,c,1.5,2,3,4.9,40000\ny,n,c,2.5,2,3,4,1\n")
    source = ["--input", f"{scratch}/in", "--input-format", "csv"]
    batch_reports.main([*source, "--output", f"{scratch}/reports"])
    normalise.main([*source, "--output", f"{scratch}/clean"])
    scheduled_refresh.main([*source, "--output", f"{scratch}/refresh"])
    publish.main([*source, "--checkpoint", f"{scratch}/publish", "--path", f"{scratch}/messages"])
    for folder in ("reports", "refresh"):
        summary = spark.read.parquet(f"{scratch}/{folder}/sales_by_category").collect()
        assert [tuple(r) for r in summary] == [("c", 2, 2.0, 4.45, 40001)]
        assert [r.product_id for r in spark.read.parquet(f"{scratch}/{folder}/top_rated_products").collect()] == ["x"]
    assert normalise.normalised_records(spark, f"{scratch}/clean").count() == 2
    assert publish.sent_messages(spark, f"{scratch}/messages").count() == 2
    # The whole chain, from a single file first and from the folder with a second file next.
    catalog_run.main(["--input", f"{scratch}/in/a.csv", "--output", f"{scratch}/run"])
    (tmp_path / "in" / "b.csv").write_text(HEADER + "z,n,c,1,2,3,4,5\n")
    catalog_run.main(["--input", f"{scratch}/in", "--output", f"{scratch}/run"])
    assert "a.csv: sent 2 of 2 records" in capsys.readouterr().out
    assert publish.sent_messages(spark, f"{scratch}/run/messages").count() == 3


def test_columns_are_judged_once_for_each_file(spark):
    """Behind the split into records no expression looks at all records of a file again."""
    staged = publish.staged_records(_exports(spark, HEADER + "1,n,c,1.5,2,3,4.5,1\n"))
    plan = staged._jdf.queryExecution().optimizedPlan().toString()
    after_split, before = plan.split("posexplode", 1)
    assert "forall" not in after_split and "forall" in before
