"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellforge.session import cut_lineage

#: Links that a task contracts at a time.
CHUNK = 1 << 16
LINKS = "u long, v long"


def _attach_to_smallest(links: DataFrame) -> DataFrame:
    """For every ``u``, hang its partners ``v`` and ``u`` itself on the smallest of them."""
    smallest = links.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return links.join(smallest, "u")


def _larger_first(links: DataFrame) -> DataFrame:
    return (
        links.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    )


def smallest_reachable(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of links (u, v) and the smallest node that each one reaches."""
    nodes, ends = np.unique(np.concatenate([u, v]), return_inverse=True)
    u, v = ends[: len(u)], ends[len(u) :]
    root = np.arange(len(nodes))
    while (root[u] != root[v]).any():
        np.minimum.at(root, np.maximum(root[u], root[v]), np.minimum(root[u], root[v]))
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def _contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of every chunk replaced by links from its nodes to the smallest one they reach."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= 2 * CHUNK:
            yield _stars(held)
            held, rows = [], 0
    if rows:
        yield _stars(held)


def _stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    links = pa.Table.from_batches(batches)
    nodes, roots = smallest_reachable(links["u"].to_numpy(), links["v"].to_numpy())
    hung = nodes != roots
    return pa.RecordBatch.from_arrays([pa.array(nodes[hung]), pa.array(roots[hung])], ["u", "v"])


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (u, v), with the smallest reachable node as root.

    Every round first contracts chunks of links within tasks.  If one chunk
    held all links, that is the result.  Otherwise every node hangs its larger
    partners, then its smaller ones, on its smallest partner, and rounds go on
    until nothing changes.  Their number grows with the logarithm of the
    component size.  Links to oneself are ignored, repeated ones count once; no
    links give an empty table.
    """
    edges = cut_lineage(_larger_first(links), "links")
    mark = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen != mark and seen[0]:
            mark, chunks = seen, -(-seen[0] // CHUNK)
            if chunks > 1:
                edges = cut_lineage(_hung(edges.repartition(chunks, "v").mapInArrow(_contracted, LINKS)), "links")
                continue
            edges = cut_lineage(edges.coalesce(1).mapInArrow(_contracted, LINKS), "links")
        return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(edges.select(F.col("v"), F.col("v")).distinct())


def _hung(edges: DataFrame) -> DataFrame:
    """Links after every node has hung its larger and then its smaller partners on the smallest."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = _larger_first(_attach_to_smallest(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")))
    hung = _attach_to_smallest(large)
    return _larger_first(hung.select(F.col("v").alias("u"), F.col("m").alias("v")).union(hung.select("u", F.col("m").alias("v"))))
