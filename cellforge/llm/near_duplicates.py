"""Near-duplicate documents by a MinHash LSH forest.

Each distinct shingle set gets a MinHash signature.  The forest sorts the
signatures in several orders; sets that share a long prefix in one of them are
candidates.  How long the prefix must be depends on the region: a crowded one
is split by further values until its parts are small, and neighbours in sorted
order stay candidates in every region.  Candidates are confirmed on the full
sets of their whole texts, and linked documents form components.

Confirmation runs twice.  First every set is compared with its two partners
that met it in most orders, which joins large groups of copies with few
comparisons.  Then every other candidate pair that still lies in two components
is compared as well.

Documents with a long common template crowd a region without being near
duplicates, and sorted order says little about which of them are.  Components
that meet in a crowded region are therefore compared in full, every set of one
with every set of the others.  This takes time with the square of their sets,
in tiles of bounded size that run side by side.

Odd input: documents without words or text are linked with nothing.  Repeated
rows and documents that share an id are separate rows of one group, of which
one is kept; a null id is no group's name unless all its ids are null.  Input
columns named like a result are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellforge.functions.components import connected_components
from cellforge.llm.shingles import mixed, shingle_sets
from cellforge.session import cut_lineage, sized_broadcast

#: MinHash values in all, sorted orders, and values in one order's key.
VALUES, ORDERS, DEPTH = 128, 32, 8
#: Values that candidates share at least, and the largest region whose pairs are all candidates.
SHARED, REGION = 5, 12
THRESHOLD_PERCENT = 75
#: Shingles in one block of a crowd, where each set counts as ``SET_WEIGHT`` more.
BLOCK, SET_WEIGHT = 1 << 19, 512
#: Shingles in at most so many sets of a tile are counted pair by pair, others by matrix products of so many columns.
RARE, COLUMNS = 8, 4096
SKETCH = "struct<n: bigint, same: binary, keys: array<binary>>"

_rng = np.random.default_rng(21)
_FLIP = _rng.integers(0, 1 << 32, (VALUES, 1), np.uint32)
_TIMES = _rng.integers(0, 1 << 32, (VALUES, 1), np.uint32) | np.uint32(1)
_ORDER = np.stack([_rng.permutation(VALUES)[:DEPTH] for _ in range(ORDERS)])


def signature(shingles: np.ndarray) -> np.ndarray:
    """The MinHash values of a non-empty set, 16 bits each."""
    low = np.full(VALUES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(shingles), 4096):
        part = (shingles[start : start + 4096] >> np.uint64(32)).astype(np.uint32)
        low = np.minimum(low, ((part ^ _FLIP) * _TIMES).min(axis=1))
    return (low * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.uint16)


def sketch(texts: pa.Array) -> pa.Array:
    """Set size, a 128-bit name that equal sets share, and the forest's sort keys."""
    sizes, names, keys = [], [], []
    for found in shingle_sets(texts):
        sizes.append(len(found))
        if len(found):
            names.append(np.array([found.sum(), mixed(found).sum()], np.uint64).tobytes())
            keys.append([row.tobytes() for row in signature(found)[_ORDER].astype(">u2")])
        else:
            names.append(None)
            keys.append(None)
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(keys, pa.list_(pa.binary()))], ["n", "same", "keys"]
    )


def alike(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether two texts' full shingle sets reach the threshold."""
    out = []
    for a, b in zip(shingle_sets(left), shingle_sets(right), strict=True):
        common = len(a) + len(b) - len(np.unique(np.concatenate([a, b])))
        out.append(100 * common >= THRESHOLD_PERCENT * (len(a) + len(b) - common))
    return pa.array(out, pa.bool_())


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles sets i and j share, for i < j; the rest of the matrix has no meaning."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.lexsort((row, column, often[column]))
    row, column, often = row[order], column[order], often[column[order]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    first, last = np.searchsorted(often, [2, RARE + 1])
    for t in range(1, RARE):
        at = first + np.flatnonzero(column[first + t : last] == column[first : max(first, last - t)])
        np.add.at(common, (row[at], row[at + t]), 1)
    row, column = row[last:], column[last:]
    nth = np.cumsum(np.diff(column, prepend=column[:1]) != 0)
    for start in range(0, int(nth[-1]) + 1 if len(nth) else 0, COLUMNS):
        a, b = np.searchsorted(nth, [start, start + COLUMNS])
        part = np.zeros((len(sets), int(nth[b - 1]) - start + 1), np.float32)
        part[row[a:b], nth[a:b] - start] = 1
        common += part @ part.T
    return common


def _tile_links(tile: pa.Table) -> pa.Table:
    """The components (u, v) of a tile's sets that have near duplicates in each other."""
    sets = [np.frombuffer(s, np.uint64) for s in tile["shingles"].to_pylist()]
    roots, sizes = tile["root"].to_numpy(), np.array([len(s) for s in sets])
    common = common_counts(sets).astype(np.float64)
    near = (100 + THRESHOLD_PERCENT) * common >= THRESHOLD_PERCENT * (sizes[:, None] + sizes)
    i, j = np.nonzero(np.triu(near & (roots[:, None] != roots), 1))
    u, v = np.unique(np.sort(np.stack([roots[i], roots[j]]), axis=0), axis=1)
    return pa.table({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})


def packed_shingles(texts: pa.Array) -> pa.Array:
    return pa.array([s.tobytes() for s in shingle_sets(texts)], pa.binary())


def neighbours(shared: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Candidate places in one sorted run: (i, t, crowded) pairs place i with place i + t.

    ``shared[i]`` is how many leading values places i and i + 1 have in common.
    """
    open_ = np.ones(len(shared) + 1, bool)
    pairs = {t: [] for t in range(1, REGION)}
    for depth in range(SHARED, DEPTH + 1):
        cuts = np.flatnonzero(np.concatenate([[True], shared < depth, [True]]))
        sizes = np.diff(cuts)
        end = np.repeat(cuts[1:], sizes)
        small = np.repeat(sizes <= REGION, sizes) & open_
        places = np.flatnonzero(small)
        for t in pairs:
            places = places[places + t < end[places]]
            if not len(places):
                break
            pairs[t].append(places)
        if depth == SHARED:
            wide = ~small
            crowded = np.flatnonzero(wide)
            for t in (1, 2):
                pairs[t].append(crowded[crowded + t < end[crowded]])
        open_ &= ~small
    found = ((np.unique(np.concatenate(p)), t) for t, p in pairs.items() if p)
    return ((places, t, wide[places]) for places, t in found)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs among sorted (tree, key, rep) rows; the last rows of a batch are seen again with the next."""
    carried = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if carried is None else [carried, batch]).combine_chunks()
        n = table.num_rows
        if not n:
            continue
        tree = table["tree"].to_numpy()
        reps = table["rep"].to_numpy()
        keys = np.frombuffer(b"".join(table["key"].to_pylist()), ">u2").reshape(n, DEPTH)
        equal = (keys[1:] == keys[:-1]) & (tree[1:] == tree[:-1])[:, None]
        shared = np.logical_and.accumulate(equal, axis=1).sum(axis=1)
        before = 0 if carried is None else carried.num_rows
        for places, t, crowded in neighbours(shared):
            fresh = places + t >= before
            places, crowded = places[fresh], crowded[fresh]
            a, b = reps[places], reps[places + t]
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(crowded)], ["u", "v", "crowded"])
        carried = table.slice(max(0, n - REGION)).to_batches()[0]


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    left = texts.select(F.col("rep").alias("u"), F.col("body").alias("left"))
    right = texts.select(F.col("rep").alias("v"), F.col("body").alias("right"))
    joined = pairs.select("u", "v").join(left, "u").join(right, "v")
    return cut_lineage(joined.select("u", "v", F.arrow_udf(alike, "boolean")("left", "right").alias("linked")).filter("linked").select("u", "v"), "confirmed")


def _apart(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs that lie in two components, with ``u_root`` and ``v_root``."""
    of = lambda end: roots.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root"))
    named = pairs.join(of("u"), "u", "left").join(of("v"), "v", "left")
    named = named.withColumn("u_root", F.coalesce("u_root", "u")).withColumn("v_root", F.coalesce("v_root", "v"))
    return named.filter("u_root <> v_root")


def _crowd_links(pairs: DataFrame, roots: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (u, v) between the components that meet in crowded regions, from a comparison of all their sets."""
    meet = _apart(pairs.filter("crowded"), roots).select(F.col("u_root").alias("u"), F.col("v_root").alias("v"))
    crowds = connected_components(meet.distinct()).select(F.col("node").alias("root"), F.col("root").alias("crowd"))
    members = sets.select("rep").join(roots.withColumnRenamed("node", "rep"), "rep", "left").withColumn("root", F.coalesce("root", "rep"))
    members = texts.join(sized_broadcast(cut_lineage(members.join(crowds, "root"), "crowd-members")), "rep")
    members = cut_lineage(members.select("rep", "root", "crowd", F.arrow_udf(packed_shingles, "binary")("body").alias("shingles")), "crowd-sets")
    weight = F.sum(F.length("shingles") / 8 + SET_WEIGHT)
    parts = lambda total: F.ceil(F.col(total) / BLOCK)
    whole = members.groupBy("crowd", "root").agg(weight.alias("own"))
    whole = whole.join(whole.groupBy("crowd").agg(F.sum("own").alias("all")), "crowd")
    # A component larger than a block has blocks of its own, which needn't be compared with each other.
    large = F.col("own") > BLOCK
    split = F.when(large, F.pmod(F.xxhash64("rep"), parts("own"))).otherwise(F.pmod(F.xxhash64("root"), parts("all")))
    dealt = members.join(whole.drop("crowd"), "root").withColumn("block", F.struct(F.when(large, F.col("root")).otherwise(-1).alias("only"), split.alias("part")))
    dealt = cut_lineage(dealt.select("crowd", "block", "root", "shingles"), "crowd-blocks")
    blocks = dealt.select("crowd", "block").distinct()
    tiles = blocks.withColumnRenamed("block", "x").join(blocks.withColumnRenamed("block", "y"), "crowd")
    tiles = tiles.filter("x <= y and (x.only < 0 or x.only <> y.only)")
    sides = tiles.select("crowd", "x", "y", F.explode(F.array_distinct(F.array("x", "y"))).alias("block"))
    return dealt.join(sides, ["crowd", "block"]).select("crowd", "x", "y", "root", "shingles").groupBy("crowd", "x", "y").applyInArrow(_tile_links, "u long, v long").distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (smallest id of the group) and ``kept`` (one row of each group)."""
    spark = docs.sparkSession
    given = [c for c in docs.columns if c not in ("n_shingles", "component_id", "kept")]
    rows = cut_lineage(
        docs.select(
            F.struct(*(F.col(f"`{c}`") for c in given)).alias("row"),
            F.monotonically_increasing_id().alias("place"),
            F.arrow_udf(sketch, SKETCH)(F.col(text)).alias("sketch"),
        ).select("row", "place", "sketch.*"),
        "sketches",
    )
    name = F.struct(F.col(f"row.{doc_id}").isNull().alias("unnamed"), F.col(f"row.{doc_id}").alias("id"), F.col("place").alias("place"))
    sets = cut_lineage(rows.filter("same is not null").groupBy("same").agg(F.min("place").alias("rep"), F.min(name).alias("first")), "sets")

    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    leaves = rows.select("place", "keys").join(sets.select(F.col("rep").alias("place")), "place")
    forest = cut_lineage(leaves.select(F.col("place").alias("rep"), F.posexplode("keys").alias("tree", "key")), "forest")
    ordered = forest.repartitionByRange(width, "tree", "key", "rep").sortWithinPartitions("tree", "key", "rep")
    pairs = cut_lineage(
        ordered.mapInArrow(_candidates, "u long, v long, crowded boolean").groupBy("u", "v").agg(F.count("*").alias("votes"), F.bool_or("crowded").alias("crowded")), "pairs"
    )

    texts = rows.select(F.col("place").alias("rep"), F.col(f"row.{text}").alias("body"))
    ends = pairs.select("votes", "u", "v", F.explode(F.array("u", "v")).alias("end"))
    best = Window.partitionBy("end").orderBy(F.desc("votes"), "u", "v")
    chosen = ends.withColumn("nth", F.row_number().over(best)).filter("nth <= 2").select("u", "v").distinct()
    links = _confirmed(chosen, texts)

    roots = cut_lineage(connected_components(links), "roots")
    links = links.union(_confirmed(_apart(pairs.join(chosen, ["u", "v"], "left_anti"), roots), texts))
    roots = cut_lineage(connected_components(links), "roots")
    roots = connected_components(links.union(_crowd_links(pairs, roots, sets, texts)))

    grouped = sets.join(roots.withColumnRenamed("node", "rep"), "rep", "left").withColumn("root", F.coalesce("root", "rep"))
    winners = grouped.groupBy("root").agg(F.min("first").alias("winner"))
    named = grouped.join(winners, "root").select("same", "winner")
    return rows.join(named, "same", "left").select(
        "row.*",
        F.col("n").alias("n_shingles"),
        F.when(F.col("winner").isNull(), F.col(f"row.{doc_id}")).otherwise(F.col("winner.id")).alias("component_id"),
        F.coalesce(F.col("winner.place") == F.col("place"), F.lit(True)).alias("kept"),
    )
