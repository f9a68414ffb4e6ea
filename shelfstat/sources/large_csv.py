"""Scanning CSV files of any size in parallel, quoted line breaks included.

A reader that starts in the middle of a file can't know whether it is inside a quoted cell,
so Spark's CSV reader reads a file with quoted line breaks in one task.  Here every task
takes a byte range and follows its lines for both cases.  For each line, regular expressions
say whether it ends inside a quoted cell, given that it starts outside or inside one; tasks
chain these answers, which is all that Python sees of the text.  A prefix scan over one row
per range then tells in which case each range really starts, and so where records begin.

Records within one line stay where they were read.  The lines of others are put together by a
shuffle of their own, and only the pieces at the ends of ranges are ordered over a whole file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstat.functions.csv_text import csv_cells, csv_records, strip_bom
from shelfstat.sources.exports import typed_scan

# The inside of a quoted section, cells that are complete, and a last one that is not.  A
# carriage return parts records, as a line feed does.
INSIDE = r'(?:[^"]++|"")*+'
COMPLETE = rf'(?:(?:"{INSIDE}"|(?!"))[^,\r]*+[,\r])*+'
OPEN_FROM_OUTSIDE = rf'^{COMPLETE}"{INSIDE}\z'
OPEN_FROM_INSIDE = rf'^{INSIDE}(?:\z|"[^,\r]*+[,\r]{COMPLETE}"{INSIDE}\z)'

RANGE = ["path", "start"]


def chained(outside: np.ndarray, inside: np.ndarray, state: bool) -> np.ndarray:
    """Whether each line starts inside a quoted cell, and whether one behind the last would.

    ``outside`` and ``inside`` say how a line ends that starts there; the first starts in
    ``state``.  A line that ends alike in both cases settles the state, and after it only
    lines that turn it count."""
    settles = np.concatenate([[True], outside == inside])
    turns = np.cumsum(np.concatenate([[False], outside & ~inside]))
    last = np.maximum.accumulate(np.where(settles, np.arange(len(settles)), 0))
    return np.concatenate([[state], outside])[last] ^ ((turns - turns[last]) % 2 == 1)


def followed(path: Column, start: Column, outside: Column, inside: Column, blank: Column) -> Column:
    """The line's number in its range and, for both cases, whether it starts inside a quoted
    cell and how many records have begun in the range so far.

    Lines must come in the order of the file, so this belongs right behind the scan."""

    def follow(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        current, line, states, records = None, 0, [False, True], [0, 0]
        for columns in batches:
            paths, starts, *flags = columns
            out, ins, empty = (f.to_numpy(zero_copy_only=False).astype(bool) for f in flags)
            keys = np.stack([paths.to_numpy(zero_copy_only=False), starts.to_numpy(zero_copy_only=False)])
            edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), keys.shape[1]]
            found: list[list[np.ndarray]] = [[] for _ in range(5)]
            for low, high in zip(edges, edges[1:], strict=False):
                if low == high:
                    continue
                if tuple(keys[:, low]) != current:
                    current, line, states, records = tuple(keys[:, low]), 0, [False, True], [0, 0]
                found[0].append(np.arange(line, line + high - low))
                line += high - low
                for case in (0, 1):
                    within = chained(out[low:high], ins[low:high], states[case])
                    number = records[case] + np.cumsum(~within[:-1] & ~empty[low:high])
                    found[1 + case].append(within[:-1])
                    found[3 + case].append(number)
                    states[case], records[case] = bool(within[-1]), int(number[-1])
            arrays = [pa.array(np.concatenate(f) if f else [], t) for f, t in zip(found, [pa.int64()] + [pa.bool_()] * 2 + [pa.int64()] * 2, strict=True)]
            yield pa.StructArray.from_arrays(arrays, names=["line", "in_0", "in_1", "record_0", "record_1"])

    result = "line long, in_0 boolean, in_1 boolean, record_0 long, record_1 long"
    return F.arrow_udf(follow, result).asNondeterministic()(path, start, outside, inside, blank)


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all files with their place, and what they do to the state of quoting."""
    text = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), "value"
    )
    first = (F.col("start") == 0) & F.startswith("value", F.lit("﻿"))
    value = F.when(first, strip_bom(F.col("value"))).otherwise(F.col("value"))
    flagged = text.select(
        *RANGE, value.alias("value"), value.rlike(OPEN_FROM_OUTSIDE).alias("outside"), value.rlike(OPEN_FROM_INSIDE).alias("inside"),
        (F.translate(value, "\r", "") == "").alias("blank"),
    )
    place = followed(F.xxhash64("path"), F.col("start"), F.col("outside"), F.col("inside"), F.col("blank"))
    return flagged.withColumn("at", place)


def range_starts(lines: DataFrame) -> DataFrame:
    """For each byte range whether it starts inside a quoted cell, and whether it has the header."""

    def end(case: str) -> Column:
        return F.max_by(F.when(F.col(f"at.{case}"), F.col("inside")).otherwise(F.col("outside")), "at.line")

    ranges = lines.groupBy(*RANGE).agg(end("in_0").alias("outside"), end("in_1").alias("inside"), F.bool_or(~F.col("blank")).alias("text"))
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    upto = earlier.rowsBetween(Window.unboundedPreceding, 0)
    turned = ranges.withColumn("turns", F.count_if(F.col("outside") & ~F.col("inside")).over(upto))
    settled = F.when(F.col("outside") == F.col("inside"), F.struct(F.col("outside").alias("state"), "turns"))
    last = turned.withColumn("last", F.last(settled, ignorenulls=True).over(earlier)).withColumn("before", F.coalesce(F.max("turns").over(earlier), F.lit(0)))
    odd = F.pmod(F.col("before") - F.coalesce("last.turns", F.lit(0)), F.lit(2)) == 1
    return last.select(
        *RANGE, (F.coalesce("last.state", F.lit(False)) != odd).alias("within"),
        (F.col("text") & ~F.coalesce(F.bool_or("text").over(earlier), F.lit(False))).alias("has_header"),
    )


def file_records(spark: SparkSession, path: str) -> DataFrame:
    """All data records of CSV files: ``path`` and the ``cells`` of each record.

    The first record of a file is its header and left out.  A cell that is never closed ends
    with the file, without its final line break.  Records are the same wherever
    ``spark.sql.files.maxPartitionBytes`` cuts the files."""
    lines = file_lines(spark, path)
    known = lines.join(range_starts(lines), RANGE)

    def really(name: str) -> Column:
        return F.when(F.col("within"), F.col(f"at.{name}_1")).otherwise(F.col(f"at.{name}_0"))

    starts_in = really("in")
    placed = known.select(
        *RANGE, "has_header", "value", F.col("at.line").alias("line"), really("record").alias("record"), starts_in.alias("starts_in"),
        F.when(starts_in, F.col("inside")).otherwise(F.col("outside")).alias("ends_in"),
    )
    alone = placed.where("NOT starts_in AND NOT ends_in").select("path", (F.col("has_header") & (F.col("record") == 1)).alias("header"), "value")

    # A piece is what a range holds of a record of several lines.
    last = F.max_by("ends_in", "line")
    pieces = placed.where("starts_in OR ends_in").groupBy(*RANGE, "record").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("line", "value"))), lambda x: x["value"]), "\n").alias("value"),
        F.min_by("starts_in", "line").alias("goes_on"), last.alias("open"), F.bool_or("has_header").alias("has_header"),
    )
    header = (F.col("has_header") & (F.col("record") == 1)).alias("header")
    whole = pieces.where("NOT goes_on AND NOT open").select("path", header, "value")
    # At most two pieces of a range lie at its ends.
    order = Window.partitionBy("path").orderBy("start", "record")
    ends = pieces.where("goes_on OR open").withColumn("number", F.count_if(~F.col("goes_on")).over(order))
    joined = ends.groupBy("path", "number").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("start", "record", "value"))), lambda x: x["value"]), "\n").alias("value"),
        F.bool_or(F.col("has_header") & (F.col("record") == 1) & ~F.col("goes_on")).alias("header"),
    )
    records = alone.unionByName(whole).unionByName(joined.select("path", "header", "value"))
    each = records.select("path", "header", F.posexplode(csv_records(F.col("value"))).alias("place", "record"))
    return each.where(~F.col("header") | (F.col("place") > 0)).select("path", csv_cells(F.col("record")).alias("cells"))


def read_large_products(spark: SparkSession, path: str) -> DataFrame:
    """Typed product rows of CSV files of any size, fields bound by position, with their ``path``."""
    return typed_scan(file_records(spark, path), ["path"])
