"""Hand-built edge cases for cleaning, reports, the CSV dialect and message decoding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfstat.functions.events import decode_messages
from shelfstat.jobs.batch_reports import run_reports_from_exports
from shelfstat.operators import cleaning, reports
from shelfstat.sources.exports import export_records, scan_exports

# A small catalog export with one dirty case per line; made up for the test.
EXPORT = """product_id,Product_name,category,discounted_price,actual_Price,discount_percentage,rating,rating_count
P01,Cable,Tech|Cables,100,200,50,4.75,40000
P02,Charger,Tech|Cables,300,400,25,4.5,90000
P03,"Hub, 4 port",Tech|Cables,200,400,50,5,35000
P04,Kettle,Home&Kitchen,50,100,50,4.75,40000
P04,Kettle,Home&Kitchen,50,100,50,4.75,40000
P05,Pen,Office,10.25,5,-10,7,0
P06,Lamp,,20,40,50,4,10
P07,Mug,Office,0,10,100,4,10
P08,Mat,Office,5,10,50,0,10
P09,Rug,Office,5,,50,4,10
P10,Fan,Office,NaN,10,50,4,10
P11,Radio,Tech|Audio,"$1,099","$2,198",50%,4.75,"50,000"
P12,Clip,Office,5,10,50,4,12.0
P13,Tape,Office,5
P14,Desk,Office,30,60,50,3,5,extra
"""


def _exports(spark, body=EXPORT):
    return spark.createDataFrame(
        [(1, "edge.csv", dt.datetime(2026, 3, 1), body)],
        "file_id bigint, file_name string, exported_at timestamp_ntz, body string",
    )


def test_cleaning_steps(spark):
    rows = scan_exports(_exports(spark), keys=[])
    steps = {r.step: r.rows for r in cleaning.cleaning_step_counts(rows).collect()}
    assert steps == {"input": 15, "category_present": 14, "positive_values": 10, "complete_rows": 7}
    rejects = {r.product_id: r.rule for r in cleaning.cleaning_rejects(rows).collect()}
    assert rejects == {
        "P06": "category_missing", "P07": "not_positive", "P08": "not_positive", "P11": "not_positive",
        "P13": "not_positive", "P09": "incomplete", "P10": "incomplete", "P12": "incomplete",
    }


def test_category_summary_and_top_rated(spark):
    cleaned = cleaning.clean_products(scan_exports(_exports(spark), keys=[]))
    summary = [tuple(r) for r in reports.category_summary(cleaned).collect()]
    assert summary == [
        ("Tech|Cables", 3, 200.0, 4.75, 165000),
        ("Home&Kitchen", 2, 50.0, 4.75, 80000),
        ("Office", 2, 20.13, 5.0, 5),
    ]
    assert [r.product_id for r in reports.top_rated(cleaned).collect()] == ["P01", "P04", "P04"]
    assert [r.product_id for r in reports.top_rated(cleaned, n=1).collect()] == ["P01"]
    assert reports.top_rated(cleaned, n=0).count() == 0


def test_cleaning_is_idempotent_and_partitions_input(spark):
    rows = scan_exports(_exports(spark), keys=[])
    once = cleaning.clean_products(rows)
    assert sorted(map(tuple, cleaning.clean_products(once).collect())) == sorted(map(tuple, once.collect()))
    rejects = cleaning.cleaning_rejects(rows).drop("rule")
    assert once.count() + rejects.count() == rows.count()


def test_batch_job_counts(spark, scratch):
    run = run_reports_from_exports(_exports(spark), scratch)
    assert (run.scanned, run.cleaned) == (15, 7)
    top = spark.read.parquet(run.top_rated_products).collect()
    assert sorted(r.product_id for r in top) == ["P01", "P04", "P04"]


def test_csv_dialect(spark):
    # Quoted cells with a doubled quote, a comma and a line break; CRLF endings.
    body = 'name,price,n\r\n"32"" TV, black",1.5,3\r\n"two\r\nlines",2.5,4\r\n\r\n'
    recs = export_records(_exports(spark, body)).orderBy("record_no").collect()
    assert [list(r.cells) for r in recs] == [['32" TV, black', "1.5", "3"], ["two\r\nlines", "2.5", "4"]]


def test_byte_order_mark_and_blank_lines(spark):
    body = "\ufeffa,b\n\n1,2\n\n3,4"
    recs = export_records(_exports(spark, body)).orderBy("record_no").collect()
    assert list(recs[0].header) == ["a", "b"]
    assert [(r.record_no, list(r.cells)) for r in recs] == [(1, ["1", "2"]), (2, ["3", "4"])]


def test_message_decoding(spark):
    # Made-up feed messages, one per decoding case.
    bodies = [
        b'{"product_id":"P01","category":"Caf\xc3\xa9","rating":4.75,"rating_count":40000,'
        b'"timestamp":"2024-01-01T00:00:00.123456"}',
        b'{"product_id":"P02","category":null,"rating":null,"rating_count":null,'
        b'"timestamp":"2024-01-01T00:00:00.000000"}',
        b'{"product_id": "P03", "category": NaN, "rating": NaN, "rating_count": 12.0, '
        b'"timestamp": "2024-01-01T00:00:00"}',
        b'{"product_id": "P04", "Category": "Office", "rating": "4.5", "rating_count": 7, '
        b'"timestamp": "2024-01-01 00:00:00.5"}',
        b"not json",
    ]
    df = spark.createDataFrame(list(enumerate(bodies)), "msg_id long, value binary")
    out = {r.msg_id: r for r in decode_messages(df, keep=["msg_id"]).collect()}
    assert (out[0].category, out[0].rating, out[0].rating_count) == ("Café", 4.75, 40000)
    assert out[0].timestamp == dt.datetime(2024, 1, 1, 0, 0, 0, 123456)
    assert (out[1].category, out[1].rating, out[1].rating_count) == (None, None, None)
    assert (out[2].category, out[2].rating, out[2].rating_count) == (None, None, 12)
    assert (out[3].category, out[3].rating, out[3].rating_count) == ("Office", 4.5, 7)
    assert out[3].timestamp == dt.datetime(2024, 1, 1, 0, 0, 0, 500000)
    assert out[4]._corrupt_record == "not json" and out[4].product_id is None
    assert all(out[i]._corrupt_record is None for i in range(4))


def test_typed_scan_number_rules(spark):
    body = "h1,h2,h3,h4,h5,h6,h7,h8\n" + "\n".join(
        [
            'a,b,c,1e3,+2.5,.5,NaN,+17',
            'a,b,c,"1,299",₹5,58%,nan,17421.0',
            'a,b,c, 12,Inf,5.,4.3,3000000000',
            'a,,"",1299.0,-0,0,4.5,-5',
        ]
    )
    rows = scan_exports(_exports(spark, body), keys=[]).collect()
    r = [tuple(x) for x in rows]
    assert r[0][3:5] == (1000.0, 2.5) and r[0][5] == 0.5 and r[0][6] != r[0][6] and r[0][7] == 17
    assert r[1][3:] == (None, None, None, None, None)
    assert r[2][3] is None and r[2][4] is None and r[2][5] == 5.0 and r[2][7] is None
    assert r[3][1] is None and r[3][2] is None and r[3][3] == 1299.0 and r[3][7] == -5


def test_explicit_partition_values_stay_strings(spark, scratch):
    from shelfstat.schema import PRODUCT_SCHEMA
    from shelfstat.sources.tables import read_parquet, write_parquet

    df = spark.createDataFrame([("P1", "n", "007", 1.0, 1.0, 1.0, 1.0, 1)], PRODUCT_SCHEMA)
    write_parquet(df, scratch, partition_by="category")
    assert read_parquet(spark, scratch, PRODUCT_SCHEMA).select(F.col("category")).first()[0] == "007"
