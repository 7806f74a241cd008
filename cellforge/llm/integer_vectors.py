"""Vectors as whole numbers, and the blocks in which searches compare them.

A component x becomes floor(scale * x), so inner products are exact integers
and ties are real ties.  A vector that is null, empty or holds null or
non-finite components takes no part, nor does one whose rounded length would
not leave room for its products in 64 bits.  Of rows that share an id, the one
with the smallest vector counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

#: Components of all vectors in a block of queries and of candidates.
QUERY_BLOCK, CANDIDATE_BLOCK = 1 << 21, 1 << 20


def rounded(vectors: DataFrame, scale: int, vec_id: str = "vec_id", embedding: str = "embedding", *more: Column) -> DataFrame:
    """(id, v array<long>, size) and the columns ``more`` of the vectors that take part."""
    v = F.col(embedding).cast("array<double>")
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    length = F.aggregate(v, F.lit(0.0), lambda total, x: total + F.floor(x * scale).cast("double") * F.floor(x * scale).cast("double"))
    fits = F.size(v).between(1, 1 << 24) & (length < 2.0**62)
    coded = vectors.filter(F.col(vec_id).isNotNull() & F.when(finite, fits)).select(
        F.col(vec_id).cast("long").alias("id"), F.struct(F.transform(v, lambda x: F.floor(x * scale)).alias("v"), F.size(v).alias("size"), *more).alias("row")
    )
    return coded.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


def blocks(queries: DataFrame, candidates: DataFrame) -> tuple[GroupedData, GroupedData]:
    """Both sides grouped so that every query block meets every candidate block of its vector length once."""
    n_queries, n_candidates = (
        1 + (side.agg(F.sum("size")).first()[0] or 0) // block for side, block in ((queries, QUERY_BLOCK), (candidates, CANDIDATE_BLOCK))
    )

    def own(n: int):
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = queries.withColumn("q", own(n_queries)).withColumn("c", every(n_candidates))
    right = candidates.withColumn("c", own(n_candidates)).withColumn("q", every(n_queries))
    return left.groupBy("size", "q", "c"), right.groupBy("size", "q", "c")


def matrix(table: pa.Table, name: str = "v") -> np.ndarray:
    """A column of equally long vectors as a matrix of 64-bit integers."""
    values = table[name].combine_chunks()
    return values.flatten().to_numpy().reshape(len(values), -1)


def exact_type(*matrices: np.ndarray) -> type:
    """The fastest number type in which products of rows of these matrices are exact."""
    longest = max(float((m.astype(np.float64) ** 2).sum(axis=1).max()) for m in matrices)
    return np.float32 if longest < 1 << 24 else np.float64 if longest < 1 << 53 else np.int64
