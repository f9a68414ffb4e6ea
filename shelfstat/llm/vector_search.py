"""Searching all vectors of a table for the best partners of given ones.

Vectors are dealt out to shards at random.  A task builds an index of its shard in memory
and then streams the queries through it.  The search has two phases.  First every query
looks into one shard only; the score of the last of its best partners there is a floor that
any better partner must reach.  With its floor each query then visits the other shards, of
which most parts can be passed over.  The best of all shards are merged at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstat.llm.batches import runs, slices
from shelfstat.llm.storage import written

# Vectors in a shard, at most about; and the fewest shards, to employ several tasks.
SHARD_VECTORS = 200_000
LEAST_SHARDS = 8


class Index(Protocol):
    def search(self, query: np.ndarray, own_id: int, k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of up to ``k`` partners: the best, apart from those below ``floor``."""


def finite(vector: str) -> Column:
    """Whether a vector is there and holds nothing but finite numbers."""
    infinity = F.lit(float("inf"))
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinity))


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores in order, ties to the smaller id."""
    if len(scores) > 4 * k:
        high = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        ids, scores = ids[high], scores[high]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def median_splits(points: np.ndarray, leaf: int) -> tuple[np.ndarray, np.ndarray]:
    """The leaves of a kd-tree: an order of the points, and where each leaf starts and the
    last one ends.  Every node is halved at the median of its widest dimension."""
    order = np.arange(len(points))
    bounds, stack = [], [(0, len(points))]
    while stack:
        low, high = stack.pop()
        if high - low <= leaf:
            bounds.append(low)
            continue
        part = points[order[low:high]]
        middle = (high - low) // 2
        halves = np.argpartition(part[:, np.argmax(np.ptp(part, axis=0))], middle)
        order[low:high] = order[low:high][halves]
        stack += [(low, low + middle), (low + middle, high)]
    return order, np.array([*sorted(bounds), len(points)])


def search(vectors: DataFrame, queries: Column, k: int, index: Callable[[np.ndarray, np.ndarray], Index], score_type: str) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's best partners.

    ``vectors`` has ``id``, a whole number, and ``vector``, an array of doubles without nulls;
    ``queries`` says which rows are queries.  Every row but the query's own is a candidate.
    Of rows with the same id one counts.  Vectors of different lengths are no partners."""
    vectors = written(vectors.select("id", "vector", queries.alias("is_query")).where("id IS NOT NULL"), "vectors")
    shards = max(LEAST_SHARDS, -(-vectors.count() // SHARD_VECTORS))
    home = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    length = F.size("vector").alias("length")
    nothing = F.lit(float("-inf"))
    stored = vectors.select(length, home.alias("shard"), F.lit(0).alias("role"), "id", "vector", nothing.alias("floor"))
    asked = vectors.where("is_query").dropDuplicates(["id"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (width, _), parts in runs(batches, 2):
            held: list[tuple[np.ndarray, np.ndarray]] = []
            shard = None
            for part in parts:
                for rows in slices(iter([part])):
                    role, ids, floors = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("role", "id", "floor"))
                    matrix = rows.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                    if (role == 0).any():
                        held.append((ids[role == 0], matrix[role == 0]))
                    if (role == 1).any() and held:
                        if shard is None:
                            own, first = np.unique(np.concatenate([i for i, _ in held]), return_index=True)
                            shard = index(own, np.concatenate([m for _, m in held])[first])
                        found = [(i, *shard.search(q, i, k, f)) for i, q, f in zip(ids[role == 1], matrix[role == 1], floors[role == 1], strict=True)]
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(np.repeat([i for i, _, _ in found], [len(p) for _, p, _ in found])),
                                pa.array(np.concatenate([p for _, p, _ in found])),
                                pa.array(np.concatenate([s for _, _, s in found]).astype(float)),
                            ],
                            names=["query_id", "vec_id", "score"],
                        )

    def visited(asking: DataFrame) -> DataFrame:
        rows = stored.unionByName(asking).repartition(shards, "length", "shard")
        return rows.sortWithinPartitions("length", "shard", "role").mapInArrow(visit, "query_id long, vec_id long, score double")

    first = written(visited(asked.select(length, home.alias("shard"), F.lit(1).alias("role"), "id", "vector", nothing.alias("floor"))), "nearest")
    floors = first.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    others = F.explode(F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != home)).alias("shard")
    rest = visited(
        asked.join(floors, "id", "left").select(length, others, F.lit(1).alias("role"), "id", "vector", F.coalesce("floor", nothing).alias("floor"))
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        first.unionByName(rest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", F.col("score").cast(score_type).alias("score"))
    )
