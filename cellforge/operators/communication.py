"""Ligand-receptor communication between cell groups.

Ligand-receptor pairs name genes by symbol; a receptor may be a complex of
several subunits joined by ``_``.  Group expression of a gene is the
trimean (Q1 + 2 Q2 + Q3) / 4 of its normalised values over all cells of the
group, zeros included (implicit-zero quantiles, distributed).  The
probability of a link is ``LR / (Kh + LR)`` with L the ligand trimean in the
source group and R the geometric mean of the receptor subunits' trimeans in
the target group.  Permutation p-values reshuffle the cells' groups, keep
their sizes and compare the probabilities of all permutations in one job.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellforge.functions.ranking import exact_quantiles, ordered_index
from cellforge.operators.de import one_sided_ranksum
from cellforge.session import collect_bounded, cut_lineage

GROUP_LIMIT = 100_000
# Largest number of reshuffled labels that a worker keeps; beyond it they are computed where needed.
TABLE = 1 << 24


def lr_members(lr: DataFrame) -> DataFrame:
    """Member symbols of every distinct interaction: (interaction_name, role, position, symbol)."""
    pairs = lr.select("interaction_name", "ligand", "receptor").distinct()
    lig = pairs.select("interaction_name", F.lit("ligand").alias("role"), F.lit(0).alias("position"), F.col("ligand").alias("symbol"))
    rec = pairs.select(
        "interaction_name", F.lit("receptor").alias("role"), F.posexplode(F.split("receptor", "_")).alias("position", "symbol")
    ).select("interaction_name", "role", "position", "symbol")
    return lig.unionByName(rec).where(F.length("symbol") > 0).distinct()


def signalling_genes(lr: DataFrame, features: DataFrame) -> DataFrame:
    """Genes whose symbol is a ligand or receptor subunit: (gene_key, gene_symbol)."""
    syms = lr_members(lr).select(F.col("symbol").alias("gene_symbol")).distinct()
    return features.join(syms, "gene_symbol").select("gene_key", "gene_symbol").distinct()


def group_trimean(values: DataFrame, cells: DataFrame, genes: DataFrame, group: str = "group") -> DataFrame:
    """Trimean per (group, gene) over all cells of the group, zeros included.

    ``cells``: (cell_id, group [, perm ...]) -- any extra key columns of
    ``cells`` besides cell_id are grouping keys as well.
    """
    keys = [c for c in cells.columns if c != "cell_id"]
    sizes = cells.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_cells"))
    gk = [int(r["gene_key"]) for r in collect_bounded(genes.select("gene_key").distinct(), 1_000_000, "signalling genes")]
    arr = F.array(*[F.lit(k).cast("long") for k in gk]) if gk else F.array().cast("array<bigint>")
    totals = sizes.select(*keys, "n_cells", F.explode(arr).alias("gene_key"))
    v = values.join(genes.select("gene_key"), "gene_key", "left_semi").join(cells, "cell_id").where(F.col("value") != 0)
    q = exact_quantiles(
        v, [*keys, "gene_key"], "value", [0.25, 0.5, 0.75], names=["q1", "q2", "q3"], totals=totals, total_col="n_cells"
    )
    return q.select(*keys, "gene_key", ((F.col("q1") + 2 * F.col("q2") + F.col("q3")) / 4.0).alias("trimean"), "n_cells")


def overexpressed_genes(values: DataFrame, cells: DataFrame, genes: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Signalling genes higher in a group than in the rest (one-sided tie-corrected rank-sum)."""
    v = values.join(genes.select("gene_key"), "gene_key", "left_semi")
    rs = one_sided_ranksum(v, cells)
    return rs.where((F.col("pval") < alpha) & (F.col("nnz_group") > 0)).select("group", "gene_key", "pval", "lfc")


def overexpressed_interactions(lr: DataFrame, over: DataFrame, features: DataFrame) -> DataFrame:
    """Interactions with at least one over-expressed member symbol."""
    over_syms = over.join(features.select("gene_key", "gene_symbol"), "gene_key").select(
        F.col("gene_symbol").alias("symbol")
    ).distinct()
    members = lr_members(lr).select("interaction_name", "symbol").distinct()
    hit = members.join(over_syms, "symbol").groupBy("interaction_name").agg(
        F.countDistinct("symbol").cast("int").alias("n_members_overexpressed")
    )
    meta = lr.groupBy("interaction_name").agg(F.min("pathway_name").alias("pathway_name"), F.min("annotation").alias("annotation"))
    return hit.join(meta, "interaction_name").select("interaction_name", "pathway_name", "annotation", "n_members_overexpressed")


def symbol_expression(trimeans: DataFrame, features: DataFrame, keys: list[str]) -> DataFrame:
    """Per (keys, symbol): the largest trimean among genes sharing the symbol."""
    return trimeans.join(features.select("gene_key", F.col("gene_symbol").alias("symbol")), "gene_key").groupBy(
        *keys, "symbol"
    ).agg(F.max("trimean").alias("expr"))


def communication_probability(
    trimeans: DataFrame,
    pairs: DataFrame,
    lr: DataFrame,
    features: DataFrame,
    min_cells: int = 10,
    kh: float = 0.5,
    extra_keys: tuple[str, ...] = (),
) -> DataFrame:
    """prob per (source, target, interaction) over groups with >= ``min_cells`` cells."""
    keys = [*extra_keys, "group"]
    eligible = trimeans.where(F.col("n_cells") >= min_cells)
    expr = symbol_expression(eligible, features, keys)
    groups = eligible.select(*keys).distinct()
    members = lr_members(lr).join(pairs.select("interaction_name"), "interaction_name", "left_semi")
    lig = members.where(F.col("role") == "ligand").select("interaction_name", "symbol")
    rec = members.where(F.col("role") == "receptor").select("interaction_name", "symbol")
    n_sub = rec.groupBy("interaction_name").agg(F.count(F.lit(1)).alias("_k"))
    # ligand level per (source, interaction); absent symbols give 0
    lig_rows = lig.join(expr, "symbol", "left").select(*keys, "interaction_name", F.col("expr").alias("L"))
    rec_rows = rec.join(expr, "symbol", "left").select(*keys, "interaction_name", "symbol", F.col("expr").alias("_e"))
    r_agg = rec_rows.groupBy(*keys, "interaction_name").agg(
        F.count(F.lit(1)).alias("_seen"), F.min("_e").alias("_min"), F.sum(F.log(F.col("_e"))).alias("_lsum")
    ).join(n_sub, "interaction_name")
    r_val = F.when((F.col("_seen") == F.col("_k")) & (F.col("_min") > 0), F.exp(F.col("_lsum") / F.col("_k"))).otherwise(0.0)
    r_rows = r_agg.select(*keys, "interaction_name", r_val.alias("R"))
    src = lig_rows.where(F.col("group").isNotNull()).withColumnRenamed("group", "source")
    tgt = r_rows.withColumnRenamed("group", "target")
    meta = lr.groupBy("interaction_name").agg(F.min("pathway_name").alias("pathway_name"))
    # every ordered pair of eligible groups for every interaction
    inter = pairs.select("interaction_name").distinct()
    pair_keys = list(extra_keys)
    st = _ordered_pairs(groups, pair_keys)
    full = _with_interactions(st, inter)
    full = full.join(src, [*pair_keys, "source", "interaction_name"], "left").join(
        tgt, [*pair_keys, "target", "interaction_name"], "left"
    )
    lr_val = F.coalesce("L", F.lit(0.0)) * F.coalesce("R", F.lit(0.0))
    out = full.withColumn("_lr", lr_val).withColumn("prob", F.col("_lr") / (F.lit(kh) + F.col("_lr")))
    return out.join(meta, "interaction_name").select(*pair_keys, "source", "target", "interaction_name", "pathway_name", "prob")


def _ordered_pairs(groups: DataFrame, keys: list[str]) -> DataFrame:
    """Every ordered (source, target) pair of groups sharing ``keys`` (groups are few)."""
    g = groups.groupBy(*keys).agg(F.array_sort(F.collect_set("group")).alias("_gs")) if keys else groups.agg(
        F.array_sort(F.collect_set("group")).alias("_gs")
    )
    return g.select(*keys, F.explode("_gs").alias("source"), "_gs").select(*keys, "source", F.explode("_gs").alias("target"))


def _with_interactions(pairs: DataFrame, inter: DataFrame, limit: int = 1_000_000) -> DataFrame:
    names = [r["interaction_name"] for r in collect_bounded(inter, limit, "interactions")]
    arr = F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>")
    return pairs.select("*", F.explode(arr).alias("interaction_name"))


def shuffled(places: np.ndarray, n: int, key: int) -> np.ndarray:
    """Where a random order of ``n`` things, chosen by ``key``, puts the things at ``places``.

    Each thing finds its new place alone: the halves of its number are mixed in
    turns, which never sends two numbers to one place, until it is below ``n``.
    """
    half = np.uint64(max(1, -(-int(n - 1).bit_length() // 2)))
    low = np.uint64((1 << int(half)) - 1)
    out = places.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & low
        for turn in range(4):
            mixed = (right + np.uint64((key * 4 + turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ (mixed >> np.uint64(32) & low)
        out[todo] = left << half | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def _group_at(ends: np.ndarray, cells: np.ndarray, key: int) -> np.ndarray:
    return np.searchsorted(ends, shuffled(cells, int(ends[-1]), key), "right").astype(np.int32)


@lru_cache(maxsize=1)
def _label_table(ends: tuple[int, ...], n_perm: int, seed: int) -> np.ndarray:
    """The groups of all cells in all permutations, kept by a worker where they are few."""
    return np.array([_group_at(np.array(ends), np.arange(ends[-1]), seed * n_perm + p) for p in range(n_perm)])


def _labels_of(ends: np.ndarray, n_perm: int, seed: int):
    """For each permutation in turn, the groups that it gives to cells; group g has the places below ``ends[g]``."""

    def labels(cells: np.ndarray) -> Iterator[np.ndarray]:
        if n_perm * ends[-1] <= TABLE:
            yield from _label_table(tuple(ends.tolist()), n_perm, seed)[:, cells]
        else:
            yield from (_group_at(ends, cells, seed * n_perm + p) for p in range(n_perm))

    return labels


def permuted_trimeans(values: DataFrame, cells: DataFrame, genes: DataFrame, n_perm: int, seed: int = 0) -> DataFrame:
    """(perm, group, gene_key, trimean) after reshuffling the cells' groups ``n_perm`` times.

    The order of a gene's values doesn't depend on groups, so all values are
    sorted once.  Each run of sorted values counts its cells per permutation
    and group, which tells every run which of its values are quartiles.  A gene
    may span many runs; permutations are computed from cell numbers, not stored.
    """
    spark = cells.sparkSession
    sizes = {r["group"]: r["count"] for r in collect_bounded(cells.groupBy("group").count().orderBy("group"), GROUP_LIMIT, "groups")}
    if not sizes:
        return spark.createDataFrame([], "perm int, group string, gene_key long, trimean double")
    names, n = list(sizes), np.array(list(sizes.values()), np.int64)
    labels = _labels_of(np.cumsum(n), n_perm, seed)
    numbered = ordered_index(cells.select("cell_id"), ["cell_id"], "cell")
    entries = values.where("value > 0").join(genes.select("gene_key").distinct(), "gene_key").join(numbered, "cell_id")
    entries = entries.select("gene_key", "value", "cell").sort("gene_key", "value", "cell").withColumn("run", F.spark_partition_id())
    entries = cut_lineage(entries, "sorted-values")

    def count(run: pa.Table) -> pa.Table:
        found = np.array([np.bincount(x, minlength=len(n)) for x in labels(run["cell"].to_numpy())])
        return pa.table({"gene_key": run["gene_key"][:1], "run": run["run"][:1], "counts": pa.array([found.ravel().tolist()], pa.list_(pa.int64()))})

    counts = cut_lineage(entries.groupBy("gene_key", "run").applyInArrow(count, "gene_key long, run int, counts array<long>"), "run-counts")

    def place(gene: pa.Table) -> pa.Table:
        gene = gene.sort_by("run")
        each = np.array(gene["counts"].to_pylist())
        before = np.cumsum(each, axis=0) - each
        zeros = np.tile(n, n_perm) - each.sum(axis=0)
        return pa.table({"gene_key": gene["gene_key"], "run": gene["run"], "first": pa.array((before + zeros).tolist(), pa.list_(pa.int64()))})

    firsts = counts.groupBy("gene_key").applyInArrow(place, "gene_key long, run int, first array<long>")

    def pick(run: pa.Table, first: pa.Table) -> pa.Table:
        run = run.sort_by([("value", "ascending"), ("cell", "ascending")])
        value, start = run["value"].to_numpy(), np.array(first["first"][0].as_py()).reshape(n_perm, -1)
        out = np.zeros(start.shape)
        for p, label in enumerate(labels(run["cell"].to_numpy())):
            sorted_values = value[np.argsort(label, kind="stable")]
            count = np.bincount(label, minlength=len(n))
            begin = np.cumsum(count) - count
            for share, weight in ((0.25, 0.25), (0.5, 0.5), (0.75, 0.25)):
                at = share * (n - 1)
                for rank, part in ((np.floor(at), 1 - at % 1), (np.floor(at) + 1, at % 1)):
                    here = rank.astype(np.int64) - start[p]
                    inside = (here >= 0) & (here < count)
                    out[p, inside] += weight * part[inside] * sorted_values[(begin + here)[inside]]
        return pa.table({"gene_key": run["gene_key"][:1], "trimeans": pa.array([out.ravel().tolist()], pa.list_(pa.float64()))})

    parts = entries.groupBy("gene_key", "run").cogroup(firsts.groupBy("gene_key", "run")).applyInArrow(pick, "gene_key long, trimeans array<double>")
    rows = parts.select("gene_key", F.posexplode("trimeans").alias("at", "part")).groupBy("gene_key", "at").agg(F.sum("part").alias("trimean"))
    group = F.element_at(F.array(*map(F.lit, names)), F.col("at") % len(n) + 1)
    return rows.select((F.expr(f"at div {len(n)}") + 1).cast("int").alias("perm"), group.alias("group"), "gene_key", "trimean")


def permutation_pvalues(
    values: DataFrame,
    cells: DataFrame,
    genes: DataFrame,
    observed: DataFrame,
    pairs: DataFrame,
    lr: DataFrame,
    features: DataFrame,
    n_perm: int = 100,
    seed: int = 0,
    min_cells: int = 10,
) -> DataFrame:
    """Share of label permutations whose probability reaches the observed one."""
    sizes = cells.groupBy("group").agg(F.count(F.lit(1)).alias("n_cells"))
    tri = cut_lineage(permuted_trimeans(values, cells, genes, n_perm, seed), "permuted-trimeans").join(sizes, "group")
    perm_prob = communication_probability(tri, pairs, lr, features, min_cells, extra_keys=("perm",))
    # a permutation in which no gene is expressed has no rows; its probabilities are zero and reach only zero
    cmp = observed.join(
        perm_prob.select("source", "target", "interaction_name", F.col("prob").alias("_perm")), ["source", "target", "interaction_name"], "left"
    )
    counts = cmp.groupBy("source", "target", "interaction_name", "pathway_name", "prob").agg(F.count_if(F.col("_perm") >= F.col("prob") - F.lit(1e-12)).alias("_ge"))
    pval = F.when(F.col("prob") <= 0, F.lit(1.0)).otherwise(F.col("_ge") / F.lit(float(n_perm)))
    return counts.select("source", "target", "interaction_name", "pathway_name", "prob", pval.alias("pval"))


def significant_links(net: DataFrame, alpha: float = 0.05) -> DataFrame:
    return net.where((F.col("pval") < alpha) & (F.col("prob") > 0))


def aggregate_network(links: DataFrame) -> DataFrame:
    """Count and summed probability of significant links per (level, pathway, source, target).

    ``level`` is ``all`` for the whole network (pathway ``*``) and
    ``pathway`` for per-pathway networks.
    """
    overall = links.groupBy("source", "target").agg(
        F.count(F.lit(1)).alias("n_links"), F.sum("prob").alias("weight")
    ).select(F.lit("all").alias("level"), F.lit("*").alias("pathway_name"), "source", "target", "n_links", "weight")
    per = links.groupBy("pathway_name", "source", "target").agg(
        F.count(F.lit(1)).alias("n_links"), F.sum("prob").alias("weight")
    ).select(F.lit("pathway").alias("level"), "pathway_name", "source", "target", "n_links", "weight")
    return overall.unionByName(per)


def lr_contribution(prob: DataFrame) -> DataFrame:
    """Share of each interaction in its pathway's total probability."""
    t = prob.groupBy("pathway_name", "interaction_name").agg(F.sum("prob").alias("total_prob"))
    w = Window.partitionBy("pathway_name")
    tot = F.sum("total_prob").over(w)
    return t.withColumn("share", F.when(tot != 0, F.col("total_prob") / tot))


def _betweenness(pdf):
    """Weighted betweenness (Brandes; distance = 1 / weight) and information centrality on one small directed pathway graph."""
    import heapq

    import pandas as pd

    nodes = sorted(set(pdf["source"]).union(pdf["target"]))
    adj = {u: [] for u in nodes}
    for s, t, w in zip(pdf["source"], pdf["target"], pdf["weight"]):
        if s != t and w > 0:
            adj[s].append((t, 1.0 / w))
    bc = dict.fromkeys(nodes, 0.0)
    for s in nodes:
        dist = {s: 0.0}
        sigma = dict.fromkeys(nodes, 0.0)
        sigma[s] = 1.0
        preds = {u: [] for u in nodes}
        order = []
        heap = [(0.0, s)]
        done = set()
        while heap:
            d, u = heapq.heappop(heap)
            if u in done:
                continue
            done.add(u)
            order.append(u)
            for v, w in adj[u]:
                nd = d + w
                if v not in dist or nd < dist[v] - 1e-15:
                    dist[v] = nd
                    sigma[v] = sigma[u]
                    preds[v] = [u]
                    heapq.heappush(heap, (nd, v))
                elif abs(nd - dist[v]) <= 1e-15:
                    sigma[v] += sigma[u]
                    preds[v].append(u)
        delta = dict.fromkeys(nodes, 0.0)
        for w_ in reversed(order):
            for v in preds[w_]:
                delta[v] += sigma[v] / sigma[w_] * (1 + delta[w_])
            if w_ != s:
                bc[w_] += delta[w_]
    return pd.DataFrame({"pathway_name": pdf["pathway_name"].iloc[0], "group": nodes, "betweenness": [bc[u] for u in nodes], "information_flow": information_centrality(nodes, pdf["source"], pdf["target"], pdf["weight"])})


def information_centrality(nodes: list[str], source: list[str], target: list[str], weight: list[float]) -> np.ndarray:
    """How well each node reaches all others over every path at once.

    Links conduct as wires of their weight, in both directions.  A node's value
    is the number of nodes in its connected part over the sum of its resistances
    to them; a node without links has none to reach and gets zero.
    """
    place = {name: i for i, name in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for s, t, x in zip(source, target, weight, strict=True):
        if s != t:
            w[place[s], place[t]] += x
            w[place[t], place[s]] += x
    inverse = np.linalg.pinv(np.diag(w.sum(axis=1)) - w, hermitian=True)
    own = np.diag(inverse)
    joined = np.linalg.matrix_power((w > 0) + np.eye(len(nodes)), len(nodes)) > 0
    apart = ((own[:, None] + own - 2 * inverse) * joined).sum(axis=1)
    return np.divide(joined.sum(axis=1), apart, out=np.zeros(len(nodes)), where=joined.sum(axis=1) > 1)


def pathway_roles(links: DataFrame) -> DataFrame:
    """Per (pathway, group): outgoing, incoming, betweenness and information centrality, each row-scaled.

    Pathway graphs have one node per cell group, so betweenness runs as a
    small pandas function per pathway (many pathways in parallel).
    """
    edges = links.groupBy("pathway_name", "source", "target").agg(F.sum("prob").alias("weight"))
    out = edges.groupBy("pathway_name", F.col("source").alias("group")).agg(F.sum("weight").alias("outgoing"))
    inc = edges.groupBy("pathway_name", F.col("target").alias("group")).agg(F.sum("weight").alias("incoming"))
    btw = edges.groupBy("pathway_name").applyInPandas(_betweenness, "pathway_name string, group string, betweenness double, information_flow double")
    roles = out.join(inc, ["pathway_name", "group"], "full").join(btw, ["pathway_name", "group"], "full")
    roles = roles.select(
        "pathway_name",
        "group",
        F.coalesce("outgoing", F.lit(0.0)).alias("outgoing"),
        F.coalesce("incoming", F.lit(0.0)).alias("incoming"),
        F.coalesce("betweenness", F.lit(0.0)).alias("betweenness"),
        F.coalesce("information_flow", F.lit(0.0)).alias("information_flow"),
    )
    w = Window.partitionBy("pathway_name")
    for c in ("outgoing", "incoming", "betweenness", "information_flow"):
        mx = F.max(c).over(w)
        roles = roles.withColumn(f"{c}_scaled", F.when(mx > 0, F.col(c) / mx).otherwise(0.0))
    return roles
