"""Nearest neighbours by inner product, as a blocked matrix product.

Queries and candidates are cut into blocks, and each pair of blocks is one
tile.  A tile first multiplies the vectors rounded to 8-bit codes.  The rounding
errors bound how far each product can be off, so only pairs that may still be
among a query's nearest are computed again from the original vectors, in double
precision.  A heap keeps the best of a tile, and the tiles' results are merged.
The result equals that of comparing everything.

Odd input: a vector that is null, empty, zero or has null or non-finite
components takes no part.  Only vectors of equal length are compared.  A row is
no neighbour of its own id.  Ties go to the smaller id; of more than ``k + 1``
equal vectors only the smallest ids can be found, so the others are left out
before the search.  Without candidates a query has no rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block of queries and of candidates.
QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 4096
FOUND = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """(id, v, size) of the vectors that take part."""
    v = F.col(embedding).cast("array<double>")
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.filter(finite & F.exists(v, lambda x: x != 0)).select(
        F.col(vec_id).cast("long").alias("id"), v.alias("v"), F.size(v).alias("size")
    )


def _codes(v: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes, their scale, the length of the rounded vector and of what rounding lost."""
    scale = np.abs(v).max(axis=1, keepdims=True) / 127
    codes = np.rint(v / scale).astype(np.int8)
    rounded = codes * scale
    return codes, scale, np.linalg.norm(rounded, axis=1), np.linalg.norm(v - rounded, axis=1)


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["v"].combine_chunks()
    return table["id"].to_numpy(), values.flatten().to_numpy().reshape(len(values), -1)


def _tile(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        rows: list[tuple[int, int, float]] = []
        if queries.num_rows and candidates.num_rows:
            (q_ids, q), (c_ids, c) = _matrix(queries), _matrix(candidates)
            c_codes, c_scale, c_long, c_lost = _codes(c)
            # sums of products of 8-bit codes are exact in single precision up to this length
            exact = np.float32 if q.shape[1] <= 1040 else np.float64
            right = c_codes.T.astype(exact)
            for start in range(0, len(q), 256):
                part, own = q[start : start + 256], q_ids[start : start + 256]
                codes, scale, long, lost = _codes(part)
                product = (codes.astype(exact) @ right) * scale * c_scale.T
                off = lost[:, None] * (c_long + c_lost) + long[:, None] * c_lost
                off += 1e-9 * (long + lost)[:, None] * (c_long + c_lost)
                product[own[:, None] == c_ids] = -np.inf
                least = product - off
                nth = np.partition(least, -min(k, len(c)), axis=1)[:, -min(k, len(c))]
                for i, near in enumerate(product + off >= nth[:, None]):
                    places = np.flatnonzero(near & (c_ids != own[i]))
                    scores = (c[places] * part[i]).sum(axis=1)
                    best = heapq.nsmallest(k, zip((-scores).tolist(), c_ids[places].tolist(), strict=True))
                    rows += [(int(own[i]), vec, -score) for score, vec in best]
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())], ["query_id", "vec_id", "score"])

    return search


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 20, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The ``k`` candidates with the largest inner product for every query: query_id, rank, vec_id, score."""
    asked, known = usable(queries, vec_id, embedding), usable(candidates, vec_id, embedding)
    copies = Window.partitionBy("v").orderBy("id")
    known = known.withColumn("nth", F.row_number().over(copies)).filter(F.col("nth") <= k + 1).drop("nth")
    q_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    c_blocks = max(1, -(-candidates.count() // CANDIDATE_BLOCK))

    def block(n: int):
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = asked.withColumn("q", block(q_blocks)).withColumn("c", every(c_blocks))
    right = known.withColumn("c", block(c_blocks)).withColumn("q", every(q_blocks))
    tiles = left.groupBy("size", "q", "c").cogroup(right.groupBy("size", "q", "c"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        tiles.applyInArrow(_tile(k), FOUND)
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
