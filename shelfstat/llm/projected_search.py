"""Approximate search for the largest inner products.

Vectors are projected to a few dimensions with normally distributed weights.  The normal
distribution is stable: the squared distance of two projections is the squared distance of
the vectors times a chi-square variable.  A kd-tree over the projections yields candidates
in the order of their projected distance to the query, and their true scores are computed.
The search ends when a vector closer than the k-th found would, with the wanted probability,
have shown up by now.

The largest inner product becomes the smallest distance by one more component that brings
all vectors to the same length.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstat.llm.vector_search import best, finite, median_splits, search

DIMENSIONS = 10
LEAF_VECTORS = 128
# The probability with which each true neighbour is found.
CONFIDENCE = 0.97


def chi_square_quantile(share: float, dimensions: int) -> float:
    """Where the chi-square distribution of an even number of dimensions reaches ``share``."""

    def reached(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))

    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if reached(middle) < share else (low, middle)
    return high


class ProjectedTree:
    """Vectors no longer than ``length``, indexed by their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, length: float, confidence: float):
        self.weights = np.random.default_rng(7).standard_normal((vectors.shape[1] + 1, DIMENSIONS))
        self.length, self.limit = length, chi_square_quantile(confidence, DIMENSIONS)
        lacking = np.sqrt(np.maximum(0, length**2 - np.einsum("ij,ij->i", vectors, vectors)))
        projected = np.column_stack([vectors, lacking]) @ self.weights
        order, self.starts = median_splits(projected, LEAF_VECTORS)
        self.ids, self.vectors, projected = ids[order], vectors[order], projected[order]
        self.low = np.minimum.reduceat(projected, self.starts[:-1])
        self.high = np.maximum.reduceat(projected, self.starts[:-1])

    def search(self, query: np.ndarray, own_id: int, k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
        # The query gets the common length as well; its scores keep their order.
        stretch = self.length / math.sqrt(query @ query)
        place = (query * stretch) @ self.weights[:-1]
        away = np.maximum(0, np.maximum(self.low - place, place - self.high))
        distance = np.einsum("ij,ij->i", away, away)
        leaves = np.argsort(distance)
        ids, scores = np.empty(0, np.int64), np.empty(0)
        done, step = 0, 1
        while done < len(leaves):
            # The squared distance of the k-th partner, and the test that ends the search.
            if distance[leaves[done]] > self.limit * 2 * (self.length**2 - floor * stretch):
                break
            rows = np.concatenate([np.arange(self.starts[leaf], self.starts[leaf + 1]) for leaf in leaves[done : done + step]])
            reached = self.vectors[rows] @ query
            good = (reached >= floor) & (self.ids[rows] != own_id)
            if good.any():
                ids, scores = best(np.append(ids, self.ids[rows][good]), np.append(scores, reached[good]), k)
                if len(scores) == k:
                    floor = max(floor, scores[-1])
            done, step = done + step, min(2 * step, 8)
        return ids, scores


def nearest(vectors: DataFrame, queries: Column, k: int = 20, confidence: float = CONFIDENCE, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """Each query's ``k`` largest inner products, found with the given probability.

    Rows whose vector is null or zero, or holds a null or a number that isn't finite, take no
    part."""
    values = F.transform(vector, lambda x: x.cast("double"))
    usable = vectors.where(finite(vector) & F.exists(vector, lambda x: x != 0)).select(
        F.col(key).alias("id"), values.alias("vector"), queries.alias("is_query")
    )
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    length = math.sqrt(usable.agg(F.max(squares)).first()[0] or 1.0)
    return search(usable, F.col("is_query"), k, lambda ids, rows: ProjectedTree(ids, rows, length, confidence), "double")
