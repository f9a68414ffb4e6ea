"""Inferred-schema reading of catalog exports: names from the headers, types from the data.

Cells equal to a missing-value token are missing.  A column whose present
cells are all plain integers becomes INT (BIGINT when a value exceeds 32
bits), all plain decimals DOUBLE, all ``true``/``false`` BOOLEAN, anything
else STRING.  Inference costs one distributed aggregate whose result is one
row per column (or per file and column), so only that small summary ever
reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstat.functions.numbers import PLAIN_DECIMAL, PLAIN_INTEGER
from shelfstat.sources.exports import without_tokens


def _names(header: Column) -> Column:
    """Lower-cased names of a header, each unique: a blank one becomes ``column_N`` by its
    place, and the second ``rating`` becomes ``rating_2``."""
    plain = F.transform(
        header,
        lambda h, i: F.when(F.trim(h) == "", F.concat(F.lit("column_"), (i + 1).cast("string"))).otherwise(F.lower(F.trim(h))),
    )

    def numbered(name: Column, i: Column) -> Column:
        earlier = F.size(F.filter(F.slice(plain, F.lit(1), i), lambda other: other == name))
        return F.when(earlier > 0, F.concat(name, F.lit("_"), (earlier + 1).cast("string"))).otherwise(name)

    return F.transform(plain, numbered)


def header_names(records: DataFrame) -> list[str]:
    """Distinct header names over all files, in header order."""
    names = (
        records.select("file_id", "header")
        .dropDuplicates(["file_id"])
        .select(F.posexplode(_names(F.col("header"))).alias("pos", "name"))
        .groupBy("name")
        .agg(F.min("pos").alias("pos"))
        .orderBy("pos", "name")
        .collect()
    )
    return [r["name"] for r in names]


def _type_tests(v: Column) -> list[Column]:
    missing = v.isNull()
    return [
        F.count(v),
        F.bool_and(missing | (v.rlike(PLAIN_INTEGER) & v.try_cast("int").isNotNull())),
        F.bool_and(missing | (v.rlike(PLAIN_INTEGER) & v.try_cast("bigint").isNotNull())),
        F.bool_and(missing | v.rlike(PLAIN_DECIMAL)),
        F.bool_and(missing | F.lower(v).isin("true", "false")),
    ]


def _decide(present: int, is_int: bool, is_long: bool, is_dec: bool, is_bool: bool) -> str:
    if not present:
        return "string"
    if is_int:
        return "int"
    if is_long:
        return "bigint"
    if is_dec:
        return "double"
    if is_bool:
        return "boolean"
    return "string"


def named_text(records: DataFrame, names: list[str]) -> DataFrame:
    """file_id, record_no and one text column per header name (tokens as null)."""
    h, c = F.col("header"), F.col("cells")
    names_here = _names(h)
    cols = []
    for n in names:
        pos = F.array_position(names_here, F.lit(n)).cast("int") - 1
        cols.append(without_tokens(F.when(pos >= 0, F.get(c, pos))).alias(n))
    return records.select("file_id", "record_no", *cols)


def infer_types(text: DataFrame, names: list[str]) -> dict[str, str]:
    """Spark SQL type name per column, from one aggregate over all records."""
    tests = []
    for i, n in enumerate(names):
        tests += [t.alias(f"t{i}_{k}") for k, t in enumerate(_type_tests(F.col(f"`{n}`")))]
    row = text.agg(*tests).collect()[0]
    return {n: _decide(*(row[f"t{i}_{k}"] for k in range(5))) for i, n in enumerate(names)}


def inferred_scan(records: DataFrame) -> DataFrame:
    """All columns of every export under their lower-cased header names, typed by inference."""
    names = header_names(records)
    text = named_text(records, names)
    types = infer_types(text, names)
    typed = [F.col(f"`{n}`").try_cast(types[n]).alias(n) if types[n] != "string" else F.col(f"`{n}`")
             for n in names]
    return text.select("file_id", "record_no", *typed)
