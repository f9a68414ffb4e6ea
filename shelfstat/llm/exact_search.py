"""Exact search for the highest integer inner products.

Each shard is a kd-tree with median splits and a tight bounding box around every leaf.  No
vector of a box scores more than the sum of the larger products of the query's components
with the box's two sides.  Leaves are visited best bound first, until the next bound is below
the k-th score found so far, in this shard or in those before.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstat.llm.vector_search import best, finite, median_splits, search

LEAF_VECTORS = 256
# A component's steps to 1.
SCALE = 1024


class BoxTree:
    """Vectors of whole numbers.  Sums below 2**53 are exact in double precision."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order, self.starts = median_splits(vectors, LEAF_VECTORS)
        self.ids, self.vectors = ids[order], vectors[order]
        self.low = np.minimum.reduceat(self.vectors, self.starts[:-1])
        self.high = np.maximum.reduceat(self.vectors, self.starts[:-1])

    def search(self, query: np.ndarray, own_id: int, k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
        bounds = self.high @ np.maximum(query, 0) + self.low @ np.minimum(query, 0)
        ids, scores = np.empty(0, np.int64), np.empty(0)
        for leaf in np.argsort(-bounds):
            if bounds[leaf] < floor:
                break
            rows = slice(self.starts[leaf], self.starts[leaf + 1])
            reached = self.vectors[rows] @ query
            good = (reached >= floor) & (self.ids[rows] != own_id)
            if good.any():
                ids, scores = best(np.append(ids, self.ids[rows][good]), np.append(scores, reached[good]), k)
                if len(scores) == k:
                    floor = max(floor, scores[-1])
        return ids, scores


def highest_products(vectors: DataFrame, queries: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each query's ``k`` highest inner products of components in steps of 1/1024.

    Rows whose vector is null, or holds a null or a number that isn't finite, take no part."""
    steps = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    usable = vectors.where(finite(vector)).select(F.col(key).alias("id"), steps.alias("vector"), queries.alias("is_query"))
    return search(usable, F.col("is_query"), k, BoxTree, "long")
