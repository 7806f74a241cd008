"""Hard negatives for contrastive training, found in packed trees of boxes.

An anchor's positives are the rows of its own label with the largest inner
products.  Its hard negatives for a positive are the rows of other labels that
come next below it: similar, but by a margin less so than the positive.

Anchors and rows meet in blocks.  A block packs its rows into boxes by sorting
and slicing along a few axes, label by label, and boxes into larger ones.  A box
knows the range of every coordinate, so the inner products of its rows with an
anchor lie between two sums over the coordinates.  A queue opens the box with
the highest possible product first.  It drops boxes that hold no wanted label,
lie outside the window of scores, or lie strictly below the last result so far.
The result equals that of comparing everything; vectors without structure only
take longer.

Odd input: see ``integer_vectors``.  Rows without a label take no part.  Only
vectors of equal length are compared.  Ties go to the smaller id.  An anchor
without positives, or a positive without rows in its window, has no rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellforge.llm.integer_vectors import blocks, exact_type, matrix, rounded
from cellforge.session import cut_lineage

#: Rows of a leaf, boxes of a larger box, and axes along which rows are sliced.
LEAF, FANOUT, AXES = 256, 8, 3


def sliced(points: np.ndarray, places: np.ndarray, axes: list[int]) -> np.ndarray:
    """``places`` in an order in which every run of ``LEAF`` rows fills a small box (sort-tile-recursive)."""
    leaves = -(-len(places) // LEAF)
    if leaves < 2 or not axes:
        return places
    width = LEAF * -(-leaves // round(leaves ** (1 / len(axes)) + 0.5))
    places = places[np.argsort(points[places, axes[0]], kind="stable")]
    return np.concatenate([sliced(points, places[i : i + width], axes[1:]) for i in range(0, len(places), width)])


class BoxTree:
    """Rows of one block in nested boxes; level 0 holds the leaves."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray, exact: type) -> None:
        axes = np.argsort(-points.var(axis=0), kind="stable")[:AXES].tolist()
        order = np.concatenate([sliced(points, np.flatnonzero(labels == label), axes) for label in np.unique(labels)])
        self.ids, self.labels, self.points = ids[order], labels[order], points[order].astype(exact)
        starts = np.arange(0, len(order), LEAF)
        rows = np.column_stack([self.labels, self.points.astype(np.float64)])
        self.levels = [(np.minimum.reduceat(rows, starts), np.maximum.reduceat(rows, starts))]
        while len(self.levels[-1][0]) > 1:
            low, high = self.levels[-1]
            starts = np.arange(0, len(low), FANOUT)
            self.levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def bounds(self, level: int, first: int, last: int, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible product of the query with a row of each box."""
        low, high = (side[first:last, 1:] for side in self.levels[level])
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        # sums of large products carry rounding errors, which the margin outweighs
        margin = 1e-9 * (np.maximum(np.abs(low), np.abs(high)) @ np.abs(query))
        return low @ up + high @ down - margin, high @ up + low @ down + margin

    def best(self, query: np.ndarray, own: int, label: int, same: bool, windows: np.ndarray, k: int) -> list[list[tuple[int, int]]]:
        """For each window (low, high) of scores, the ``k`` best (-score, id) among rows of the same or of other labels."""
        found: list[list[tuple[int, int]]] = [[] for _ in windows]
        need, most = windows[:, 0].astype(np.float64), windows[:, 1].astype(np.float64)
        exact_query = query.astype(self.points.dtype)
        top = len(self.levels) - 1
        queue = [(-np.inf, -np.inf, top, 0)]
        while queue:
            high, low, level, box = heapq.heappop(queue)
            if not ((-high >= need) & (low <= most)).any():
                continue
            if level:
                first = box * FANOUT
                last = min(first + FANOUT, len(self.levels[level - 1][0]))
                lows, highs = self.bounds(level - 1, first, last, query)
                least, greatest = (side[first:last, 0] for side in self.levels[level - 1])
                wanted = (least <= label) & (label <= greatest) if same else (least != label) | (greatest != label)
                for i in np.flatnonzero(wanted):
                    heapq.heappush(queue, (-highs[i], lows[i], level - 1, first + int(i)))
                continue
            rows = slice(box * LEAF, (box + 1) * LEAF)
            scores = self.points[rows] @ exact_query
            fits = ((self.labels[rows] == label) == same) & (self.ids[rows] != own) & (scores >= need.min())
            ids, scores = self.ids[rows][fits], scores[fits].astype(np.int64)
            for j, (low, high) in enumerate(windows):
                inside = (scores >= max(low, need[j])) & (scores <= high)
                if inside.any():
                    found[j] = heapq.nsmallest(k, [*found[j], *zip((-scores[inside]).tolist(), ids[inside].tolist(), strict=True)])
                    if len(found[j]) == k:
                        need[j] = -found[j][-1][0]
        return found


def _searched(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[int, int, np.ndarray, BoxTree, int]]:
    """(place, id, vector, tree, label) of every anchor of a block, with the tree of the block's rows."""
    if anchors.num_rows and rows.num_rows:
        q, points = matrix(anchors), matrix(rows)
        names = anchors["label"].to_pylist() + rows["label"].to_pylist()
        codes = {label: i for i, label in enumerate(dict.fromkeys(names))}
        labels = np.array([codes[name] for name in names])
        tree = BoxTree(rows["id"].to_numpy(), labels[len(q) :], points, exact_type(q, points))
        for i, own in enumerate(anchors["id"].to_pylist()):
            yield i, own, q[i].astype(np.float64) if tree.points.dtype != np.int64 else q[i], tree, int(labels[i])


def _positives(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    everything = np.array([[-np.inf, np.inf]])

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(own, vec, -score) for _, own, v, tree, label in _searched(anchors, rows) for score, vec in tree.best(v, own, label, True, everything, k)[0]]
        return _table(found, ["id", "positive_id", "positive_score"])

    return search


def _negatives(k: int, percent: tuple[int, int]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        positives = anchors["positives"].to_pylist()
        for i, own, v, tree, label in _searched(anchors, rows):
            scores = [p["positive_score"] for p in positives[i]]
            windows = np.array([(-(-percent[0] * s // 100), percent[1] * s // 100) for s in scores], np.int64)
            for p, best in zip(positives[i], tree.best(v, own, label, False, windows, k), strict=True):
                found += [(own, p["positive_id"], vec, p["positive_score"], -score) for score, vec in best]
        return _table(found, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    return search


def _table(rows: list[tuple[int, ...]], names: list[str]) -> pa.Table:
    return pa.table([pa.array(column, pa.int64()) for column in (zip(*rows, strict=True) if rows else [()] * len(names))], names)


def _first(found: DataFrame, k: int, of: list[str], score: str, vec_id: str) -> DataFrame:
    best = Window.partitionBy(*of).orderBy(F.desc(score), vec_id)
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def hard_negatives(
    anchors: DataFrame,
    rows: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """For every anchor and each of its positives, the best negatives that score ``percent`` of the positive's score.

    Columns: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    asked, known = (
        cut_lineage(rounded(side.filter(F.col(label).isNotNull()), scale, vec_id, embedding, F.col(label).alias("label")), "labelled-vectors") for side in (anchors, rows)
    )
    left, right = blocks(asked, known)
    near = left.cogroup(right).applyInArrow(_positives(n_positives), "id long, positive_id long, positive_score long")
    near = _first(near, n_positives, ["id"], "positive_score", "positive_id")
    positives = near.groupBy("id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    left, right = blocks(cut_lineage(asked.join(positives, "id"), "anchors"), known)
    columns = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
    found = left.cogroup(right).applyInArrow(_negatives(n_negatives, percent), ", ".join(f"{c} long" for c in columns))
    return _first(found, n_negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
