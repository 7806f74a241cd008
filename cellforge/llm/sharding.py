"""Uniform shuffle of a table into shards of exact size.

A matrix of row counts, source partition by shard, is drawn from the
hypergeometric law that a uniform permutation of all rows would give.  Each
source partition then permutes its own rows and cuts them by its line of the
matrix, the rows move to their shards, and each shard permutes them again.
Shard sizes differ by one row at most.

Odd input: the position of a row in the source, not its content, decides, so
null keys and repeated rows are dealt like any other and keep their number.
An empty table gives an empty one.  Input columns called ``shard`` or ``slot``
are replaced.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellforge.session import cut_lineage

#: Above this population the exact sampler gives way to its normal limit.
EXACT_POPULATION = 1_000_000_000


def draw(rng: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """Number of good items among ``taken`` of ``good + bad``, drawn without replacement."""
    total = good + bad
    if not (good and taken):
        return 0
    if total < EXACT_POPULATION:
        return int(rng.hypergeometric(good, bad, taken))
    share = good / total
    spread = (taken * share * (1 - share) * (total - taken) / (total - 1)) ** 0.5
    return int(min(good, taken, max(0, taken - bad, round(rng.normal(taken * share, spread)))))


def count_matrix(sources: list[int], n_shards: int, seed: int) -> list[list[int]]:
    """Rows that each source partition sends to each shard; columns add up to equal shard sizes."""
    rng = np.random.default_rng(seed)
    total = sum(sources)
    room = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    matrix = []
    for rows in sources:
        left, rest, line = rows, sum(room), []
        for s in range(n_shards):
            rest -= room[s]
            sent = draw(rng, room[s], rest, left)
            line.append(sent)
            left -= sent
        room = [r - sent for r, sent in zip(room, line, strict=True)]
        matrix.append(line)
    return matrix


def shuffle_to_shards(rows: DataFrame, n_shards: int, seed: int = 7, slot_block_rows: int = 100_000) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards - 1``) and ``slot`` (the row's place there, gapless from 0).

    The driver holds one count for each source partition and shard.  A shard
    is ordered in blocks of about ``slot_block_rows`` rows by leading bits of
    the random key, so no task sorts a whole shard.
    """
    spark = rows.sparkSession
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    placed = cut_lineage(
        rows.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.monotonically_increasing_id().alias("place")), "placed"
    ).withColumn("source", F.shiftright("place", 33))
    sizes = sorted((r["source"], r["count"]) for r in placed.groupBy("source").count().collect())
    total = sum(n for _, n in sizes)
    matrix = count_matrix([n for _, n in sizes], n_shards, seed)
    ends = spark.createDataFrame(
        [(source, np.cumsum(line).tolist()) for (source, _), line in zip(sizes, matrix, strict=True)], "source long, ends array<long>"
    )

    local = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "place"), "place")
    sent = (
        placed.withColumn("nth", F.row_number().over(local) - 1)
        .join(ends, "source")
        .withColumn("shard", F.size(F.filter("ends", lambda end: end <= F.col("nth"))))
        .withColumn("key", F.xxhash64(F.lit(seed + 1), "place"))
        .withColumn("block", F.pmod(F.shiftright("key", 32), F.lit(max(1, -(-total // (n_shards * slot_block_rows))))))
        .select("row", "place", "shard", "key", "block")
    )
    sent = cut_lineage(sent, "sent")
    before = (
        sent.groupBy("shard", "block")
        .count()
        .withColumn("start", F.sum("count").over(Window.partitionBy("shard").orderBy("block")) - F.col("count"))
        .drop("count")
    )
    within = Window.partitionBy("shard", "block").orderBy("key", "place")
    return (
        sent.withColumn("nth", F.row_number().over(within) - 1)
        .join(before, ["shard", "block"])
        .select("row.*", F.col("shard").cast("int").alias("shard"), (F.col("start") + F.col("nth")).cast("long").alias("slot"))
    )
