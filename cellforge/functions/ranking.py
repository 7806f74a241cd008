"""Distributed ordering, ranking and exact quantiles.

A window partitioned by a data key (a sample, a contig, a gene) puts the
whole group into one task, which does not scale when one key holds a large
share of the rows.  The helpers here instead sort globally with a
range-partitioned shuffle and derive contiguous positions from per-partition
row counts, so every group may span many tasks:

* ``ordered_index``   -- 0-based position of every row in a global order.
* ``rank_within``     -- 1-based rank inside a group, from the global order.
* ``exact_quantiles`` -- linear-interpolation quantiles per group, with an
                         optional number of implicit zeros (sparse data).
* ``running_sum``     -- prefix sums over the global order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColLike = str | Column


def _cols(cols: Sequence[ColLike]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    if not keys:
        return left.crossJoin(right) if how == "inner" else left.join(right, how=how)
    cond = None
    r = right
    renamed = {}
    for k in keys:
        rk = f"__r_{k}"
        r = r.withColumnRenamed(k, rk)
        renamed[k] = rk
    for k in keys:
        c = left[k].eqNullSafe(r[renamed[k]])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    return out.drop(*renamed.values())


def ordered_index(df: DataFrame, order: Sequence[ColLike], index_col: str = "_idx") -> DataFrame:
    """Attach a contiguous 0-based position in the global order ``order``.

    The frame is range-partitioned and sorted; each row's position is the
    number of rows in earlier partitions (a table with one row per
    partition, broadcast) plus its position inside its partition (taken from
    ``monotonically_increasing_id``, whose low 33 bits count rows within a
    partition).  The sorted frame is persisted so that the per-partition
    counts and the rows read the same partitioning.
    """
    s = df.sort(*_cols(order))
    s = s.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    s = s.withColumn("_loc", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    s = s.persist(StorageLevel.MEMORY_AND_DISK)
    counts = s.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    out = s.join(F.broadcast(offsets), "_pid")
    return out.withColumn(index_col, (F.col("_off") + F.col("_loc")).cast("long")).drop(
        "_pid", "_mid", "_loc", "_off"
    )


def rank_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[ColLike],
    rank_col: str = "rank",
    size_col: str | None = None,
) -> DataFrame:
    """1-based row number inside each group under ``order`` (unique positions).

    Equivalent to ``row_number().over(Window.partitionBy(group).orderBy(order))``
    but a large group is spread over many tasks.
    """
    ix = ordered_index(df, [*group, *order], "_gidx")
    first = ix.groupBy(*group).agg(F.min("_gidx").alias("_first"), F.count(F.lit(1)).alias("_gsize"))
    out = _null_safe_join(ix, first, group)
    out = out.withColumn(rank_col, (F.col("_gidx") - F.col("_first") + 1).cast("long"))
    if size_col:
        out = out.withColumnRenamed("_gsize", size_col)
    else:
        out = out.drop("_gsize")
    return out.drop("_gidx", "_first")


def exact_quantiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    totals: DataFrame | None = None,
    total_col: str = "n",
    fill: float = 0.0,
) -> DataFrame:
    """Quantiles with linear interpolation between order statistics, per group.

    ``df`` holds the stored values.  With ``totals`` (columns ``group`` and
    ``total_col``) each group has ``total - stored`` further implicit values
    equal to ``fill`` that sort before every stored value (zeros of a
    non-negative sparse matrix).  The result has one row per group of
    ``totals`` (or of ``df``) with ``total_col`` and one column per
    probability.  Position ``h = p (n - 1)``; value ``v[floor h] + (h -
    floor h) (v[ceil h] - v[floor h])``, the numpy / pandas default.
    """
    names = list(names) if names else [f"q{int(round(p * 100)):02d}" for p in probs]
    base = df.select(*group, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    ix = ordered_index(base, [*group, "_v"], "_gidx")
    stats = ix.groupBy(*group).agg(F.min("_gidx").alias("_first"), F.count(F.lit(1)).alias("_nnz"))
    if totals is not None:
        stats = _null_safe_join(
            totals.select(*group, F.col(total_col).cast("long").alias("_n")), stats, group, "left"
        )
        stats = stats.withColumn("_nnz", F.coalesce("_nnz", F.lit(0)))
    else:
        stats = stats.withColumn("_n", F.col("_nnz"))
    stats = stats.withColumn("_nzero", F.col("_n") - F.col("_nnz"))
    pos_cols = []
    for i, p in enumerate(probs):
        h = F.lit(float(p)) * (F.col("_n") - 1)
        stats = stats.withColumn(f"_h{i}", h).withColumn(f"_lo{i}", F.floor(h).cast("long")).withColumn(
            f"_hi{i}", F.ceil(h).cast("long")
        )
        pos_cols += [F.col(f"_lo{i}"), F.col(f"_hi{i}")]
    stats = stats.withColumn("_need", F.array(*pos_cols))
    pos_names = [c for i in range(len(probs)) for c in (f"_lo{i}", f"_hi{i}")]
    picked = _null_safe_join(
        ix.select(*group, "_v", "_gidx"),
        stats.select(*group, "_first", "_nzero", "_need", *pos_names).where(F.col("_first").isNotNull()),
        group,
    )
    picked = picked.withColumn("_full", F.col("_gidx") - F.col("_first") + F.col("_nzero")).where(
        F.array_contains("_need", F.col("_full"))
    )
    aggs = []
    for i in range(len(probs)):
        aggs.append(F.max(F.when(F.col("_full") == F.col(f"_lo{i}"), F.col("_v"))).alias(f"_vlo{i}"))
        aggs.append(F.max(F.when(F.col("_full") == F.col(f"_hi{i}"), F.col("_v"))).alias(f"_vhi{i}"))
    got = picked.groupBy(*group).agg(*aggs)
    out = _null_safe_join(stats, got, group, "left")
    sel = [*group, F.col("_n").alias(total_col)]
    for i, nm in enumerate(names):
        lo_v = F.when(F.col(f"_lo{i}") < F.col("_nzero"), F.lit(fill)).otherwise(F.col(f"_vlo{i}"))
        hi_v = F.when(F.col(f"_hi{i}") < F.col("_nzero"), F.lit(fill)).otherwise(F.col(f"_vhi{i}"))
        frac = F.col(f"_h{i}") - F.col(f"_lo{i}")
        q = F.when(F.col("_n") > 0, lo_v + frac * (hi_v - lo_v))
        sel.append(q.alias(nm))
    return out.select(*sel)


def running_sum(df: DataFrame, order: Sequence[ColLike], value: str, out_col: str) -> DataFrame:
    """Inclusive prefix sum of ``value`` over the global order ``order``.

    Each partition of the sorted frame computes its local prefix sums in one
    pass (Arrow batches, carrying the sum across batches); a broadcast table
    of per-partition totals supplies the offset of every partition.
    """
    s = df.sort(*_cols(order)).select("*", F.spark_partition_id().alias("_pid"))
    s = s.persist(StorageLevel.MEMORY_AND_DISK)
    totals = s.groupBy("_pid").agg(F.sum(value).alias("_t"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", F.coalesce(F.sum("_t").over(w), F.lit(0)).alias("_off"))
    value_type = s.schema[value].dataType
    schema = T.StructType([*s.schema.fields, T.StructField("_local", value_type)])

    def local_prefix(batches):
        carry = 0
        for pdf in batches:
            cs = pdf[value].cumsum() + carry
            if len(cs):
                carry = cs.iloc[-1]
            yield pdf.assign(_local=cs)

    local = s.mapInPandas(local_prefix, schema)
    out = local.join(F.broadcast(offsets), "_pid")
    return out.withColumn(out_col, (F.col("_off") + F.col("_local")).cast(value_type)).drop(
        "_pid", "_off", "_local"
    )


def lead_in_order(df: DataFrame, order: Sequence[ColLike], cols: Sequence[str], suffix: str = "_next") -> DataFrame:
    """Values of ``cols`` from the next row in the global order (null for the last)."""
    ix = ordered_index(df, order, "_li")
    nxt = ix.select((F.col("_li") - 1).alias("_li"), *[F.col(c).alias(c + suffix) for c in cols])
    return ix.join(nxt, "_li", "left").drop("_li")

