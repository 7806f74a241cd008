"""Exact search for the largest inner products, with a table of distances to pivots.

Queries and candidates meet in blocks.  A block picks pivots that lie far apart
among its candidates and stores every candidate's distance to each of them.  The
distances of a query and a candidate to one pivot differ by no more than the two
lie apart, so the largest difference over all pivots bounds their distance from
below and, with their lengths, their inner product from above.  A query's
candidates are evaluated in the order of these bounds until the next bound is
below the k-th best product found.  The result equals that of comparing
everything.

Where vectors have no structure, as random ones of many dimensions, the bounds
exclude little and nearly every pair is evaluated.

Odd input: see ``integer_vectors``.  Only vectors of equal length are compared.
A row is no neighbour of its own id.  Without candidates a query has no rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellforge.llm.integer_vectors import blocks, exact_type, matrix, rounded
from cellforge.session import cut_lineage

#: Pivots of a block, and how many candidates a query evaluates before it checks which others are left.
PIVOTS, FIRST = 32, 512
FOUND = "query_id long, vec_id long, score long"


def far_apart(points: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``n`` pivots, each the point farthest from those before, and all points' distances to them."""
    pivots, table = [], []
    nearest = np.full(len(points), np.inf)
    at = int((points**2).sum(axis=1).argmax())
    while len(pivots) < n and nearest[at] > 0:
        pivots.append(points[at])
        table.append(np.sqrt(((points - points[at]) ** 2).sum(axis=1)))
        nearest = np.minimum(nearest, table[-1])
        at = int(nearest.argmax())
    return np.array(pivots), np.array(table)


def upper_bounds(query: np.ndarray, square: np.ndarray, pivots: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For every point, a number that its inner product with the query can't exceed."""
    apart, gap = np.zeros(len(square)), np.empty(len(square))
    for to_pivot, row in zip(np.sqrt(((pivots - query) ** 2).sum(axis=1)), table, strict=True):
        np.subtract(row, to_pivot, out=gap)
        np.abs(gap, out=gap)
        np.maximum(apart, gap, out=apart)
    length = query @ query
    # distances carry rounding errors, which the last term outweighs
    return (length + square - apart**2) / 2 + 1e-9 * (length + square)


def best_products(query: np.ndarray, points: np.ndarray, ids: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and products of the ``k`` best points, evaluated in the order of their upper bounds."""
    places, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    todo = np.flatnonzero(bounds > -np.inf)
    for step in (FIRST, len(points)):
        if len(todo) > step:
            order = np.argpartition(-bounds[todo], step)
            now, todo = todo[order[:step]], todo[order[step:]]
        else:
            now, todo = todo, todo[:0]
        # one pass over all points is faster than picking many of them
        products = (points @ query)[now] if 8 * len(now) > len(points) else points[now] @ query
        if len(places) == k:
            now, products = now[products >= scores[-1]], products[products >= scores[-1]]
        elif len(now) > k:
            good = products >= np.partition(products, len(now) - k)[len(now) - k]
            now, products = now[good], products[good]
        places, scores = np.append(places, now), np.append(scores, products.astype(np.int64))
        best = np.lexsort((ids[places], -scores))[:k]
        places, scores = places[best], scores[best]
        if len(places) == k:
            todo = todo[bounds[todo] >= scores[-1]]
        if not len(todo):
            break
    return places, scores


def _tile(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = [(np.empty(0, np.int64),) * 3]
        if queries.num_rows and candidates.num_rows:
            q, c = matrix(queries), matrix(candidates)
            q_ids, ids = queries["id"].to_numpy(), candidates["id"].to_numpy()
            pivots, table = far_apart(c.astype(np.float64), PIVOTS)
            exact = exact_type(q, c)
            points, asked = c.astype(exact), q.astype(exact)
            square = (c.astype(np.float64) ** 2).sum(axis=1)
            for i, own in enumerate(q.astype(np.float64)):
                bounds = upper_bounds(own, square, pivots, table)
                bounds[ids == q_ids[i]] = -np.inf
                places, scores = best_products(asked[i], points, ids, bounds, k)
                found.append((np.full(len(places), q_ids[i]), ids[places], scores))
        return pa.table([np.concatenate(column) for column in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    return search


def largest_products(queries: DataFrame, candidates: DataFrame, k: int = 20, scale: int = 64, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The ``k`` candidates with the largest integer inner product for every query: query_id, rank, vec_id, score."""
    asked, known = (cut_lineage(rounded(side, scale, vec_id, embedding), "vectors") for side in (queries, candidates))
    left, right = blocks(asked, known)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = left.cogroup(right).applyInArrow(_tile(k), FOUND).withColumn("rank", F.row_number().over(best))
    return found.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
