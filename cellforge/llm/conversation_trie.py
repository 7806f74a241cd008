"""The prefix trie of conversations, with subtree totals by an Euler tour.

Conversations that begin with the same turns share a path from the root.  A
node stands for one distinct sequence of first turns, so a trainer or a server
can process a shared beginning once; ``saved_tokens`` says what that saves.

1. Turns are hashed and sorted once.  A scan along the sorted rows gives every
   turn the hash of its whole prefix, also where a conversation spans several
   partitions.  Equal prefixes of equal depth are one node.
2. Every node has an enter and an exit arc, and each arc names the next one of
   a walk around the tree.
3. The walk is ranked as a list.  Arcs of one run of nodes are joined to
   segments within a task, then segments find what follows them by pointer
   jumping, which takes as many rounds as the logarithm of their number.
4. The sums before a node's two arcs differ by the totals of its subtree.

No step gathers a conversation, a node's members or its children in memory.

Odd input: a null role or text counts as empty, a null turn comes first, and
turns with the same number follow each other by a hash of their content.  Rows
without a conversation id are left out.  Conversations without turns count if
``conversations`` names them.  Without any conversation there are no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellforge.functions.ranking import lead_in_order, ordered_index
from cellforge.session import cut_lineage, sized_broadcast

#: Arcs that a task ranks at a time.
CHUNK = 1 << 20
EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()
NODE = ["depth", "h1", "h2"]
PREFIX = "conv long, depth long, h1 long, h2 long, p1 long, p2 long, size long, part int"
RANKED = "arc long, segment long, onward long, rank long, leaves long, saved long, own_leaves long, own_saved long"

#: Odd multipliers of two rolling hashes modulo 2 ** 64, and their inverses.
_TIMES = np.random.default_rng(11).integers(0, 1 << 63, (2, 1), np.uint64) * np.uint64(2) + np.uint64(1)
_BACK = np.array([[pow(int(b), -1, 1 << 64)] for b in _TIMES[:, 0]], np.uint64)


def _powers(base: np.ndarray, n: int) -> np.ndarray:
    """base ** 0 to base ** n, for both hashes."""
    steps = np.repeat(base, n + 1, axis=1)
    steps[:, 0] = 1
    return np.cumprod(steps, axis=1, dtype=np.uint64)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Depth and prefix hash of every turn, as far as this partition knows the conversation."""
    part = TaskContext.get().partitionId()
    conv, depth, state = None, 0, np.zeros((2, 1), np.uint64)
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        ids = batch["conv"].to_numpy()
        turn = np.stack([batch[c].to_numpy() for c in ("t1", "t2")]).view(np.uint64)
        place = np.arange(n)
        first = np.maximum.accumulate(np.where(np.append(True, ids[1:] != ids[:-1]), place, 0))
        up = _powers(_TIMES, n)
        sums = np.zeros((2, n + 1), np.uint64)
        np.cumsum(turn * _powers(_BACK, n)[:, 1:], axis=1, out=sums[:, 1:])
        prefix = up[:, 1:] * (sums[:, 1:] - sums[:, first])
        depths = place - first + 1
        if ids[0] == conv:
            k = int((first == 0).sum())
            prefix[:, :k] += state * up[:, 1 : k + 1]
            depths[:k] += depth
        before = (prefix - turn) * _BACK
        conv, depth, state = ids[-1], depths[-1], prefix[:, -1:]
        h1, h2, p1, p2 = (pa.array(x.view(np.int64)) for x in (*prefix, *before))
        yield pa.RecordBatch.from_arrays(
            [batch["conv"], pa.array(depths), h1, h2, p1, p2, batch["size"], pa.array(np.full(n, part, np.int32))],
            ["conv", "depth", "h1", "h2", "p1", "p2", "size", "part"],
        )


def _continued(carried: dict[int, tuple[int, int, int, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add what earlier partitions hold of the conversation with which a partition begins."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = {c: batch[c].to_numpy().copy() for c in batch.schema.names}
            for part in np.unique(table["part"]):
                conv, depth, *state = carried.get(int(part), (None, 0, 0, 0))
                rows = np.flatnonzero((table["part"] == part) & (table["conv"] == conv)) if depth else []
                if len(rows):
                    for h, p, base, value in zip(("h1", "h2"), ("p1", "p2"), _TIMES[:, 0], state, strict=True):
                        for name, steps in ((h, table["depth"][rows]), (p, table["depth"][rows] - 1)):
                            lift = np.array([pow(int(base), int(s), 1 << 64) for s in steps], np.uint64) * np.uint64(value)
                            table[name][rows] = (table[name][rows].view(np.uint64) + lift).view(np.int64)
                    table["depth"][rows] += depth
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in table.values()], list(table))

    return join


def prefixes(turns: DataFrame) -> DataFrame:
    """(conv, depth, h1, h2, p1, p2, size): the hash of every turn's prefix and of the prefix before it.

    ``turns`` has conv, turn, t1, t2 (two hashes of the turn) and size.
    """
    ordered = turns.sort("conv", F.asc_nulls_first("turn"), "t1", "t2").select("conv", "t1", "t2", "size")
    local = cut_lineage(ordered.mapInArrow(_scan, PREFIX), "prefixes")
    ends = local.groupBy("part").agg(F.min("conv").alias("first"), F.max(F.struct("conv", "depth", "h1", "h2")).alias("last"))
    carried: dict[int, tuple[int, int, int, int]] = {}
    before = (None, 0, 0, 0)
    for row in ends.orderBy("part").collect():  # one row for each partition
        conv, depth, *state = row["last"]
        state = [h % (1 << 64) for h in state]
        if row["first"] == before[0]:
            carried[row["part"]] = before
            if conv == before[0]:
                state = [(h + c * pow(int(b), depth, 1 << 64)) % (1 << 64) for h, c, b in zip(state, before[2:], _TIMES[:, 0], strict=True)]
                depth += before[1]
        before = (conv, depth, *state)
    return local.mapInArrow(_continued(carried), PREFIX).drop("part") if carried else local.drop("part")


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, ...], int, int]]:
    """(node, first row, end) of every run of rows of one node."""
    ends = np.stack([batch[c].to_numpy() for c in NODE], axis=1)
    cuts = np.flatnonzero(np.append(True, (ends[1:] != ends[:-1]).any(axis=1))).tolist() if len(ends) else []
    return zip(map(tuple, ends[cuts].tolist()), cuts, [*cuts[1:], len(ends)], strict=True)


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Comma-joined ids of each node, in pieces of a batch at most, from rows sorted by node and id."""
    for batch in batches:
        convs = batch["conv"].to_pylist()
        yield from _digest_rows([(*node, convs[a], ",".join(map(str, convs[a:b]))) for node, a, b in _runs(batch)], ["conv", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined ids, from its pieces in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for here, a, b in _runs(batch):
            if here != node:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = here, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(",".join(batch["ids"][a:b].to_pylist()).encode())
        yield from _digest_rows(done, ["ends_sha256"])
    if node is not None:
        yield from _digest_rows([(*node, digest.hexdigest())], ["ends_sha256"])


def _digest_rows(rows: list[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], [*NODE, *names])


def _segments(chunk: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Join the arcs of each chunk to segments; every arc gets the sums before it in its segment."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= chunk:
                yield _ranked(pa.Table.from_batches(held))
                held, rows = [], 0
        if rows:
            yield _ranked(pa.Table.from_batches(held))

    return join


def _ranked(chunk: pa.Table) -> pa.RecordBatch:
    arc, onward, leaves, saved = (chunk[c].to_numpy() for c in ("arc", "onward", "leaves", "saved"))
    n = len(arc)
    at = np.minimum(np.searchsorted(arc, onward), n - 1)
    inside = arc[at] == onward
    before = np.arange(n)  # of a segment's first arc: itself
    before[at[inside]] = np.flatnonzero(inside)
    sums = np.stack([np.ones(n, np.int64), leaves, saved])[:, before]
    sums[:, before == np.arange(n)] = 0
    while (further := before[before] != before).any():
        sums[:, further] += sums[:, before[further]]
        before = before[before]
    onward = pa.array(onward, mask=inside)
    columns = [pa.array(arc), pa.array(arc[before]), onward, *map(pa.array, sums), pa.array(leaves), pa.array(saved)]
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in RANKED.split(", ")])


def tour_sums(arcs: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """(arc, rank, leaves, saved): sums over the arcs before each one, all less the same constant.

    ``arcs`` (arc, onward, leaves, saved) is one list; ``onward`` of its last arc is -1.
    """
    chunks = arcs.repartitionByRange("arc").sortWithinPartitions("arc")
    local = cut_lineage(chunks.mapInArrow(_segments(chunk), RANKED), "tour")
    jumps = local.filter("onward is not null").select(
        "segment", F.nullif("onward", F.lit(-1)).alias("onward"), (F.col("rank") + 1).alias("n"),
        (F.col("leaves") + F.col("own_leaves")).alias("l"), (F.col("saved") + F.col("own_saved")).alias("s"),
    )
    jumps = cut_lineage(jumps, "jumps")
    while jumps.filter("onward is not null").limit(1).count():
        then = jumps.select(F.col("segment").alias("onward"), F.col("onward").alias("next"), *(F.col(c).alias(f"{c}_") for c in "nls"))
        sums = (F.coalesce(F.col(c) + F.col(f"{c}_"), c).alias(c) for c in "nls")
        jumps = cut_lineage(jumps.join(then, "onward", "left").select("segment", F.col("next").alias("onward"), *sums), "jumps")
    placed = local.join(sized_broadcast(jumps.drop("onward")), "segment")
    return placed.select("arc", *((F.col(c) - F.col(left)).alias(c) for c, left in (("rank", "n"), ("leaves", "l"), ("saved", "s"))))


def conversation_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    chunk: int = CHUNK,
) -> DataFrame:
    """One row for each distinct beginning of a conversation.

    Columns: conv_id (smallest member), depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens, ends_sha256 (of the sorted ids that end
    here) and n_nodes (of the subtree).  Text is measured in UTF-8 bytes.
    """
    said = [F.coalesce(F.col(c), F.lit("")) for c in (role, text)]
    hashed = turns.filter(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv"), F.col(turn).alias("turn"),
        F.xxhash64(*said).alias("t1"), F.xxhash64(F.lit(1), *said).alias("t2"), F.octet_length(said[1]).cast("long").alias("size"),
    )
    paths = prefixes(hashed)
    named = paths.select("conv")
    if conversations is not None:
        named = named.union(conversations.filter(F.col(conv_id).isNotNull()).select(F.col(conv_id).cast("long")))
    zero = F.lit(0).cast("long")
    roots = named.distinct().select("conv", *(zero.alias(c) for c in (*NODE, "p1", "p2", "size")))
    paths = cut_lineage(paths.union(roots), "paths")

    last = paths.groupBy("conv").agg(F.max(F.struct(*NODE)).alias("end")).select("end.*", "conv")
    listed = last.sort(*NODE, "conv").mapInArrow(_listed, "depth long, h1 long, h2 long, conv long, ids string")
    ended = listed.repartition(*NODE).sortWithinPartitions(*NODE, "conv").mapInArrow(_digests, "depth long, h1 long, h2 long, ends_sha256 string")

    nodes = paths.groupBy(*NODE).agg(
        F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.first("p1").alias("p1"), F.first("p2").alias("p2"), F.first("size").alias("size")
    )
    nodes = cut_lineage(ordered_index(nodes.join(ended, NODE, "left"), ["conv", "depth"], "node"), "nodes")
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("h1").alias("p1"), F.col("h2").alias("p2"), F.col("node").alias("parent"), F.col("conv").alias("parent_conv_id"))
    tree = cut_lineage(nodes.join(above, ["depth", "p1", "p2"], "left"), "tree")

    below = tree.filter("parent is not null").select("parent", "node")
    children = below.groupBy(F.col("parent").alias("node")).agg(F.min("node").alias("first_child"), F.count("*").alias("n_children"))
    siblings = lead_in_order(below, ["parent", "node"], ["parent", "node"]).filter("parent = parent_next").select("node", F.col("node_next").alias("sibling"))
    tree = cut_lineage(tree.join(children, "node", "left").join(siblings, "node", "left"), "linked")

    enter, leave = F.col("node") * 2, F.col("node") * 2 + 1
    saved = (F.col("n_convs") - 1) * F.col("size")
    arcs = tree.select(
        F.inline(
            F.array(
                F.struct(enter.alias("arc"), F.coalesce(F.col("first_child") * 2, leave).alias("onward"), F.col("first_child").isNull().cast("long").alias("leaves"), saved.alias("saved")),
                F.struct(leave.alias("arc"), F.coalesce(F.col("sibling") * 2, F.col("parent") * 2 + 1, F.lit(-1)).alias("onward"), zero.alias("leaves"), zero.alias("saved")),
            )
        )
    )
    way = F.when(F.col("arc") % 2 == 1, 1).otherwise(-1)
    totals = tour_sums(arcs, chunk).groupBy(F.shiftright("arc", 1).alias("node")).agg(*(F.sum(way * F.col(c)).alias(c) for c in ("rank", "leaves", "saved")))
    return tree.join(totals, "node").select(
        F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"),
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256"),
        F.expr("(rank + 1) div 2").alias("n_nodes"),
    )
