"""Folders and plain files that tasks on all executors share."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.workspace import work_path


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A folder of its own for this call, under the session's shared checkpoint folder."""
    return work_path(spark, purpose, uuid.uuid4().hex)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back: it is computed once, and
    a lost executor takes none of it along."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """A short list of long work, dealt to as many tasks as the session's shuffles have.  With
    a number given, adaptive execution does not merge its small partitions."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


# Bits that stand for the values of a column, and bits in a number.
MARKS, WORD = 1 << 24, 64


def marked(df: DataFrame, column: str, among: DataFrame, flag: str) -> DataFrame:
    """``df`` with ``flag``: false if the value of ``column`` is surely not in ``among``.

    Every value in ``among`` sets the bit that its hash names.  The bits take a few megabytes
    at most, so each task has them, and rows without a partner need not move for a join."""
    bit = F.pmod(F.xxhash64(column), F.lit(MARKS))
    word, place = F.floor(bit / WORD).alias("_word"), (bit % WORD).cast("int")
    bits = among.select(word, place.alias("_place")).distinct().groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _place))").alias("_bits"))
    found = df.select("*", word, place.alias("_place")).join(F.broadcast(bits), "_word", "left")
    return found.select(*df.columns, F.expr("coalesce(getbit(_bits, _place) = 1, false)").alias(flag))


def create(folder: str, name: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``folder``, which then exists, and the path of a file in it."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    return system, f"{path}/{name}"


def open_input(uri: str):
    """A file for reading at any position."""
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)
