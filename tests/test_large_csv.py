"""CSV files read in byte ranges give the rows of a whole-file reading, wherever they are cut."""

from __future__ import annotations

import csv
import io
import random
from collections import Counter

import pytest

from shelfstat.plans import exports
from shelfstat.sources import large_csv

# Made up for this test: line breaks, quotes and separators where they make a reader stumble.
CELLS = ["", "x", '"two\nlines"', '"a,b"', '"say ""hi""\n\n, then"', '32" TV', '"q" tail', '"\n"', '"""\n"""', '"crlf\r\nin cell"', "é", " "]


@pytest.fixture()
def cut_every(spark):
    """Sets the size of byte ranges for one test."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    yield lambda size: spark.conf.set(name, str(size))
    spark.conf.set(name, before)


def plain(text: str) -> list[tuple]:
    return [tuple(r) for r in csv.reader(io.StringIO(text, newline="")) if r][1:]


@pytest.mark.parametrize("size", [40, 1 << 20])
def test_any_cut_gives_the_same_records(spark, scratch, cut_every, size):
    rng = random.Random(size)
    texts = []
    for i in range(6):
        end = ["\n", "\r\n"][i % 2]
        rows = [",".join(rng.choices(CELLS, k=3)) for _ in range(16)]
        texts.append(["", "﻿", "\n\r\n"][i % 3] + end.join(['"head\ner",b,c', *rows]) + ["", end][i // 3])
    texts += ["", "a,b", "a,b\n1,\"never closed\n2,x"]
    for i, text in enumerate(texts):
        with open(f"{scratch}/{i}.csv", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    cut_every(size)
    found = large_csv.file_records(spark, scratch).collect()
    got = Counter((r.path.rpartition("/")[2], tuple(r.cells)) for r in found)
    want = Counter((f"{i}.csv", cells) for i, text in enumerate(texts) for cells in plain(text.removeprefix("﻿")))
    assert got == want


def test_exports_as_one_folder(spark, sf_small, scratch, cut_every):
    rows = exports.read_exports(spark, sf_small).collect()
    for r in rows:
        with open(f"{scratch}/{r.file_id}.csv", "w", encoding="utf-8", newline="") as file:
            file.write(r.body)
    cut_every(100_000)
    got = large_csv.read_large_products(spark, scratch)
    ids = got.selectExpr("CAST(regexp_extract(path, '([0-9]+)[.]csv$', 1) AS BIGINT) AS file_id", "* EXCEPT (path)")
    assert Counter(map(str, ids.collect())) == Counter(map(str, exports.typed_csv_scan(spark, sf_small).collect()))
