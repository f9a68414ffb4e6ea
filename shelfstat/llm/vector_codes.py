"""Compressing vectors to a few bytes each by product quantisation.

Vectors are cut into parts, and each part position has a codebook: the entries that stand
for the parts.  Codebooks are fitted by Lloyd's method.  Parts live with the entry they
belong to: rows are partitioned by position, entry and a salt that spreads crowded entries.
The parts of an entry are summed where they live, so a new codebook costs a shuffle of one
row per owner, and after each round only the parts whose nearest entry changed move.

All numbers are integers, so results don't depend on the order in which rows are added up.
Codebooks have a fixed number of entries and are the only thing that the driver sees.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstat.llm.storage import written
from shelfstat.llm.vector_search import finite

PARTS, ENTRIES, ROUNDS = 4, 256, 4
# Parts of one position and entry in a partition, at most about; and the fewest salts.
RESIDENTS, LEAST_SALTS = 100_000, 32
# Distances held at once.
DISTANCES = 1 << 22

OWNER = ("position", "entry", "salt")


@dataclass(frozen=True)
class Codes:
    """``rows`` has the encoded vectors, ``codebooks`` the entries of each part position."""

    rows: DataFrame
    codebooks: list[np.ndarray]


def nearest_entry(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry to every part, the first among equals, and its squared distance."""
    largest = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    found, errors = np.empty(len(parts), np.int32), np.empty(len(parts), np.int64)
    exact = int(largest) ** 2 * 4 * max(1, parts.shape[1]) < 1 << 53  # doubles hold all sums
    step = max(1, DISTANCES // (len(entries) * (1 if exact else max(1, parts.shape[1]))))
    for start in range(0, len(parts), step):
        some = parts[start : start + step]
        if exact:
            products = some.astype(float) @ entries.T.astype(float)
            distances = (some * some).sum(axis=1)[:, None] + (entries * entries).sum(axis=1) - 2 * products
        else:
            distances = ((some[:, None] - entries) ** 2).sum(axis=2)
        at = distances.argmin(axis=1)
        found[start : start + step] = at
        errors[start : start + step] = distances[np.arange(len(some)), at]
    return found, errors


def nearest(codebooks: list[np.ndarray]) -> Column:
    """The number and the squared distance of the entry nearest to ``part``."""

    def look_up(position: pa.Array, part: pa.Array) -> pa.Array:
        positions = position.to_numpy(zero_copy_only=False)
        entry, error = np.zeros(len(positions), np.int32), np.zeros(len(positions), np.int64)
        values = part.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(part.value_lengths().to_numpy(zero_copy_only=False))
        for number, entries in enumerate(codebooks):
            own = np.flatnonzero(positions == number)
            width = entries.shape[1]
            rows = values[(ends[own] - width)[:, None] + np.arange(width)]
            entry[own], error[own] = nearest_entry(rows, entries)
        return pa.StructArray.from_arrays([pa.array(entry), pa.array(error)], names=["entry", "error"])

    return F.arrow_udf(look_up, "entry int, error long")("position", "part")


def first_codebooks(vectors: DataFrame, entries: int, cuts: list[int]) -> list[np.ndarray]:
    found = vectors.orderBy("id", "values").limit(entries).select("values").collect()
    matrix = np.array([row["values"] for row in found], np.int64).reshape(len(found), cuts[-1])
    return [matrix[:, a:b] for a, b in zip(cuts, cuts[1:], strict=False)]


def moved_codebooks(residents: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Every entry replaced by the mean of its parts, rounded down; unused ones stay."""
    widest = max(entries.shape[1] for entries in codebooks)
    sums = [F.sum(F.get("part", F.lit(i)).cast("decimal(38,0)")).alias(f"s{i}") for i in range(widest)]
    own = residents.groupBy(*OWNER).agg(F.count("*").alias("n"), *sums)  # where the rows are
    total = own.groupBy("position", "entry").agg(F.sum("n").alias("n"), *[F.sum(f"s{i}").alias(f"s{i}") for i in range(widest)])
    codebooks = [entries.copy() for entries in codebooks]
    for position, entry, n, *values in total.collect():
        width = codebooks[position].shape[1]
        codebooks[position][entry] = [int(v) // n for v in values[:width]]
    return codebooks


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 1024,
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codes:
    """Encode every vector by the entries nearest to its parts.

    A component x counts as floor(``scale`` * x).  The first entries are the parts of the
    vectors with the smallest keys.  ``rows`` has ``key``, ``label``, ``code`` (an array with
    an entry number for each part) and ``error`` (the squared distance to what the code
    stands for).  Vectors that are null or hold null or non-finite components take no part,
    nor do those of another length than the vector of the smallest key.  Repeated rows and
    keys count and come back as often as they are there."""
    spark = vectors.sparkSession
    scaled = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long"))
    kept = written(
        vectors.where(finite(vector)).select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), F.col(label).alias("label"), scaled.alias("values")),
        "vector-codes",
    )
    count, first = kept.agg(F.count("*"), F.min(F.struct("id", "values"))).first()
    width = len(first["values"]) if first else 0
    cuts = [i * width // parts for i in range(parts + 1)]
    kept = kept.where(F.size("values") == width)
    codebooks = first_codebooks(kept, entries, cuts)

    salts = max(LEAST_SALTS, count // RESIDENTS)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cut = F.posexplode(F.array(*[F.slice("values", a + 1, b - a) for a, b in zip(cuts, cuts[1:], strict=False)])).alias("position", "part")
    salt = F.pmod(F.xxhash64("row"), F.lit(salts)).alias("salt")
    carried = ["row", "id", "label", "part"]
    columns = [*OWNER, *carried]

    def dealt(moving: DataFrame) -> DataFrame:
        return moving.select("position", F.col("near.entry").alias("entry"), "salt", *carried).repartition(partitions, *OWNER)

    residents = dealt(kept.select("row", "id", "label", salt, cut).withColumn("near", nearest(codebooks)))
    earlier: list[DataFrame] = []
    for done in range(rounds if first else 0):
        if done:
            placed = residents.withColumn("near", nearest(codebooks)).persist(StorageLevel.MEMORY_AND_DISK)
            stays = F.col("near.entry") == F.col("entry")
            earlier = [residents, placed]
            residents = placed.where(stays).select(*columns).unionAll(dealt(placed.where(~stays)))
        residents.persist(StorageLevel.MEMORY_AND_DISK)
        codebooks = moved_codebooks(residents, codebooks)
        for table in earlier:
            table.unpersist()

    near = residents.select("row", "id", "label", "position", nearest(codebooks).alias("near"))
    code = F.array(*[F.max(F.when(F.col("position") == i, F.col("near.entry"))) for i in range(parts)])
    coded = near.groupBy("row").agg(F.first("id").alias(key), F.first("label").alias(label), code.alias("code"), F.sum("near.error").alias("error"))
    rows = written(coded.drop("row"), "vector-codes")
    residents.unpersist()
    return Codes(rows, codebooks)
