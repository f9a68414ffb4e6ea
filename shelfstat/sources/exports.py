"""Catalog CSV exports: scans and checks over whole-file CSV text.

An *exports* DataFrame has one row per CSV file: ``file_id``, ``file_name``,
``exported_at`` and ``body`` (the whole file text).  It is what the
``catalog_exports`` table holds, and what :func:`read_export_files` builds from
a folder of CSV files with Spark's ``binaryFile`` source (batch or stream).
Keeping one row per file lets every file carry its own header, which matters
because exports spell and order their columns differently.

:func:`export_records` splits each body into records and cells with JVM regular
expressions (:mod:`shelfstat.functions.csv_text`) and explodes the data
records; everything else here is built on that DataFrame with built-in
expressions.  There is no shuffle until a report groups the rows.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.functions.csv_text import cell_at, csv_cells, csv_records, first_record, strip_bom
from shelfstat.functions.numbers import (
    float_value,
    formatted_number,
    nonempty,
    plain_float,
    plain_int,
    whole_int_value,
)
from shelfstat.schema import (
    EXPORT_COLUMNS,
    FLOAT_COLUMNS,
    INT_COLUMNS,
    MISSING_VALUE_TOKENS,
    NUMERIC_COLUMNS,
    PRODUCT_COLUMNS,
    STRING_COLUMNS,
)

EXPORT_KEYS = ["file_id", "file_name", "exported_at"]

# Columns of Spark's binaryFile source (a stream needs them stated).
BINARY_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def read_export_files(spark: SparkSession, path: str, stream: bool = False, glob: str = "*.csv",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """An exports DataFrame from a folder of CSV files (one row per file).

    ``file_id`` is a 64-bit hash of the file path, ``exported_at`` the file's
    modification time.  With ``stream=True`` files are picked up as they arrive,
    oldest first, at most ``max_files_per_trigger`` per micro-batch."""
    if stream:
        reader = (
            spark.readStream.format("binaryFile")
            .schema(BINARY_FILE_SCHEMA)
            .option("pathGlobFilter", glob)
        )
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        raw = reader.load(path)
    else:
        raw = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    return raw.select(
        F.xxhash64("path").alias("file_id"),
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("exported_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
    )


def add_input_arguments(parser: ArgumentParser) -> None:
    """The options that name the catalog exports of a command line."""
    parser.add_argument("--input", required=True, help="export table (Parquet), or a CSV file or folder")
    parser.add_argument("--input-format", choices=["table", "csv"], default="table")


def open_exports(spark: SparkSession, path: str, input_format: str = "table") -> DataFrame:
    """An exports DataFrame from a Parquet table, or from a CSV file or a folder of them."""
    return read_export_files(spark, path) if input_format == "csv" else spark.read.parquet(path)


def computed_once(df: DataFrame, keys: list[str], fields: list[Column]) -> DataFrame:
    """``keys`` and the named ``fields`` of every row.

    Filters on fields would be pushed below a plain projection, each with its own copy of
    the expressions.  They stay above a generator."""
    return df.select(*keys, F.inline(F.array(F.struct(*fields))))


def _records() -> Column:
    return csv_records(strip_bom(F.col("body")))


def export_records(exports: DataFrame, first: int | None = None) -> DataFrame:
    """One row per data record: the file keys, the file's ``header`` cells,
    ``record_no`` (1-based position after the header) and the record's ``cells``;
    of every file only the ``first`` records, if given."""
    recs = _records()
    count = F.greatest(F.size(recs) - 1, F.lit(0))
    staged = exports.select(
        *EXPORT_KEYS,
        csv_cells(F.get(recs, 0)).alias("header"),
        F.slice(recs, 2, count if first is None else F.least(count, F.lit(first))).alias("_data"),
    )
    exploded = staged.select(
        *EXPORT_KEYS, "header", F.posexplode("_data").alias("_pos", "_record")
    )
    record_no = (F.col("_pos") + 1).cast("int").alias("record_no")
    return computed_once(exploded, [*EXPORT_KEYS, "header"], [record_no, csv_cells(F.col("_record")).alias("cells")])


def typed_fields(text: dict[str, Column]) -> list[Column]:
    """The eight typed product fields from their cell texts.

    Strings keep the text exactly (empty is null); a FLOAT takes a plain decimal
    number or ``NaN``; ``rating_count`` takes a plain 32-bit integer.  Anything
    else (currency signs, thousands separators, percent signs, ``17421.0`` for
    the count, missing-value tokens) is null."""
    out = [nonempty(text[c]).alias(c) for c in STRING_COLUMNS]
    out += [plain_float(text[c]).alias(c) for c in FLOAT_COLUMNS]
    out += [plain_int(text[c]).alias(c) for c in INT_COLUMNS]
    return out


def positional_text(cells: Column) -> dict[str, Column]:
    """Cell texts bound by position to the eight product fields; extra cells are
    dropped and absent ones are null."""
    return {c: cell_at(cells, i) for i, c in enumerate(PRODUCT_COLUMNS)}


def typed_scan(records: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Typed product rows from export records, bound by position (header names ignored)."""
    keys = ["file_id"] if keys is None else keys
    return records.select(*keys, *typed_fields(positional_text(F.col("cells"))))


def scan_exports(exports: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The typed positional scan of every export file."""
    return typed_scan(export_records(exports), keys)


def is_missing_token(text: Column) -> Column:
    return text.isin(*MISSING_VALUE_TOKENS)


def without_tokens(text: Column) -> Column:
    """The text, or null when absent or a missing-value token."""
    return F.when(~is_missing_token(text), text)


def records_by_name(records: DataFrame, columns: list[str] | None = None, keys: tuple[str, ...] = ("file_id", "record_no")) -> DataFrame:
    """Each record's cells under the header names, compared case-insensitively,
    so a file with reordered columns is read correctly.  Missing-value tokens
    and absent cells are null; cells beyond the header are dropped."""
    columns = columns or EXPORT_COLUMNS
    h, c = F.col("header"), F.col("cells")
    fields = []
    for name in columns:
        pos = F.array_position(F.transform(h, lambda x: F.lower(F.trim(x))), F.lit(name)).cast("int") - 1
        cell = F.when(pos >= 0, F.get(c, pos))
        fields.append(without_tokens(cell).alias(name))
    return records.select(*keys, *fields)


def conformed(exports: DataFrame, keys: tuple[str, ...] = ("file_id", "record_no")) -> DataFrame:
    """Typed product rows whatever a file's column order and number style, after their ``keys``.

    Fields bind by header name.  Numbers may have currency signs, thousands separators,
    spaces and a percent sign; ``17421.0`` is a whole count.  Missing-value tokens and
    cells that are no number are null."""
    text = records_by_name(export_records(exports), PRODUCT_COLUMNS, keys)
    numbers = {c: formatted_number(F.col(c)) for c in NUMERIC_COLUMNS}
    typed = [float_value(numbers[c]).alias(c) for c in FLOAT_COLUMNS]
    typed += [whole_int_value(numbers[c]).alias(c) for c in INT_COLUMNS]
    return computed_once(text, list(keys), [*map(F.col, STRING_COLUMNS), *typed])


def preview(exports: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` records of every file, as text under the header names."""
    return records_by_name(export_records(exports, first=n))


def record_counts(exports: DataFrame) -> DataFrame:
    """Number of data records per file (quoted line breaks and blank lines do not count)."""
    count = F.greatest(F.size(_records()) - 1, F.lit(0)).cast("long")
    return exports.select("file_id", "file_name", count.alias("records"))


def header_check(exports: DataFrame, expected: list[str] | None = None) -> DataFrame:
    """Whether each file's header names the product fields in positional order.

    Names compare case-insensitively with surrounding spaces ignored; extra
    trailing columns are allowed.  ``first_mismatch`` is the first 1-based
    position that differs (a missing position differs), null when all match."""
    expected = expected or PRODUCT_COLUMNS
    h = F.col("header")
    mismatch = [
        F.when(F.coalesce(F.lower(F.trim(F.get(h, i))) != F.lit(name), F.lit(True)), F.lit(i + 1))
        for i, name in enumerate(expected)
    ]
    first = F.coalesce(*mismatch).cast("int")
    headers = exports.select("file_id", "file_name", csv_cells(first_record(strip_bom(F.col("body")))).alias("header"))
    return headers.select(
        "file_id", "file_name", first.isNull().alias("header_ok"), first.alias("first_mismatch")
    )


def malformed_records(records: DataFrame) -> DataFrame:
    """Data records whose cell count differs from their file's header width."""
    cells = F.size("cells").cast("int")
    expected = F.size("header").cast("int")
    return records.where(cells != expected).select(
        "file_id", "record_no", cells.alias("cells"), expected.alias("expected")
    )


def parse_losses(records: DataFrame) -> DataFrame:
    """Per file and numeric field: cells that held a value (present and not a
    missing-value token) yet the typed scan turned into null.

    One pass: an unpivot of the five numeric fields and a grouped count with
    partial aggregation."""
    text = positional_text(F.col("cells"))
    typed = {c: e for c, e in zip(PRODUCT_COLUMNS, [
        *(nonempty(text[c]) for c in STRING_COLUMNS),
        *(plain_float(text[c]) for c in FLOAT_COLUMNS),
        *(plain_int(text[c]) for c in INT_COLUMNS),
    ])}
    lost = [
        F.struct(
            F.lit(c).alias("field"),
            (text[c].isNotNull() & ~is_missing_token(text[c]) & typed[c].isNull()).alias("lost"),
        )
        for c in NUMERIC_COLUMNS
    ]
    per_cell = records.select("file_id", F.inline(F.array(*lost)))
    return (
        per_cell.where("lost")
        .groupBy("file_id", "field")
        .agg(F.count(F.lit(1)).alias("lost"))
    )
