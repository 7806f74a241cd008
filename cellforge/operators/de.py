"""Differential expression between groups of cells.

All tests work from sparse sums: per (group, gene) the number of nonzero
cells and the sums of values and squared values; zeros enter only through
the group sizes.  The rank-sum test ranks the nonzero values of each gene
with a distributed global order (zeros of a gene share one tie block whose
average rank is known in closed form), so no per-gene window holds a whole
gene.  P-values are Arrow UDFs; Benjamini-Hochberg and ranks are windows
over one comparison's genes (bounded by the gene catalogue).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellforge.functions.columns import lfc_log2_expm1
from cellforge.functions.ranking import running_sum
from cellforge.functions.stats import bh_adjust, normal_pvalue, normal_upper_pvalue, t_pvalue, welch_df
from cellforge.session import collect_bounded

GROUP_LIMIT = 100_000

DE_COLUMNS = ["group", "reference", "gene_key", "score", "lfc", "pval", "pval_adj", "rank"]


def group_sizes(cells: DataFrame, keys: list[str]) -> DataFrame:
    return cells.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def group_moments(values: DataFrame, cells: DataFrame, keys: list[str]) -> DataFrame:
    """Per (keys, gene): nonzero count, sum and sum of squares over the group's cells."""
    v = values.join(cells, "cell_id")
    return v.groupBy(*keys, "gene_key").agg(
        F.count_if(F.col("value") != 0).alias("nnz"),
        F.sum("value").alias("s1"),
        F.sum(F.col("value") * F.col("value")).alias("s2"),
    )


def _mean_var(n: Column, s1: Column, s2: Column) -> tuple[Column, Column]:
    m = s1 / n
    v = F.try_divide(s2 - n * m * m, n - 1)
    return m, F.greatest(v, F.lit(0.0))


def _explode_groups(genes: DataFrame, groups: list, name: str = "group") -> DataFrame:
    arr = F.array(*[F.lit(g) for g in groups]) if groups else F.array().cast("array<string>")
    return genes.select("*", F.explode(arr).alias(name))


def _finish(df: DataFrame, by: list[str]) -> DataFrame:
    out = bh_adjust(df, "pval", by)
    w = Window.partitionBy(*by).orderBy(F.col("score").desc_nulls_last(), F.col("gene_key"))
    return out.withColumn("rank", F.row_number().over(w))


def ttest_vs_rest(values: DataFrame, cells: DataFrame, overestimate_var: bool = False) -> DataFrame:
    """Welch t-test of every group (>= 2 cells) against all other cells.

    ``values``: (cell_id, gene_key, value) with zeros absent; ``cells``:
    (cell_id, group).  One row per (group, gene) with a nonzero among the
    cells.
    """
    sizes = group_sizes(cells, ["group"])
    n_all = cells.count()
    groups = [r["group"] for r in collect_bounded(sizes.where("n >= 2").orderBy("group"), GROUP_LIMIT, "groups")]
    mom = group_moments(values, cells, ["group"])
    tot = mom.groupBy("gene_key").agg(F.sum("nnz").alias("T_nnz"), F.sum("s1").alias("T1"), F.sum("s2").alias("T2"))
    tot = tot.where("T_nnz > 0")
    rows = _explode_groups(tot, groups).join(mom, ["group", "gene_key"], "left").join(sizes, "group")
    n1 = F.col("n").cast("double")
    n2 = F.lit(float(n_all)) - n1
    s1 = F.coalesce("s1", F.lit(0.0))
    s2 = F.coalesce("s2", F.lit(0.0))
    m1, v1 = _mean_var(n1, s1, s2)
    m2, v2 = _mean_var(n2, F.col("T1") - s1, F.col("T2") - s2)
    rows = rows.select("group", "gene_key", m1.alias("m1"), v1.alias("v1"), m2.alias("m2"), v2.alias("v2"), n1.alias("n1"), n2.alias("n2"))
    n_rest = F.col("n1") if overestimate_var else F.col("n2")
    denom = F.sqrt(F.col("v1") / F.col("n1") + F.col("v2") / n_rest)
    score = F.when(denom > 0, (F.col("m1") - F.col("m2")) / denom)
    dof = welch_df(F.col("v1"), F.col("n1"), F.col("v2"), n_rest)
    rows = rows.withColumn("score", score).withColumn("_df", dof)
    rows = rows.withColumn("pval", F.when(F.col("score").isNotNull(), t_pvalue(F.col("score"), F.col("_df"))))
    rows = rows.withColumn("lfc", lfc_log2_expm1(F.col("m1"), F.col("m2"))).withColumn("reference", F.lit("rest"))
    return _finish(rows, ["group"]).select(*DE_COLUMNS)


def gene_value_ranks(values: DataFrame, cells: DataFrame, by: list[str]) -> DataFrame:
    """Average ranks of nonzero values per (by, gene) among all cells, zeros included.

    Returns (by, gene_key, value, rank, ties) plus ``n_zero`` of the gene.
    The zero block occupies ranks 1..n_zero; a nonzero value's average rank
    is n_zero + (count of smaller nonzeros) + (ties + 1) / 2, with the
    counts of smaller values from a distributed prefix sum.
    """
    v = values.join(cells, "cell_id").where(F.col("value") != 0)
    distinct = v.groupBy(*by, "gene_key", "value").agg(F.count(F.lit(1)).alias("ties"))
    cum = running_sum(distinct, [*by, "gene_key", "value"], "ties", "_cum")
    start = cum.groupBy(*by, "gene_key").agg(F.min(F.col("_cum") - F.col("ties")).alias("_start"), F.sum("ties").alias("_nnz"))
    out = cum.join(start, [*by, "gene_key"])
    if by:
        out = out.join(group_sizes(cells, by), by)
    else:
        out = out.withColumn("n", F.lit(cells.count()))
    n_zero = F.col("n") - F.col("_nnz")
    below = F.col("_cum") - F.col("ties") - F.col("_start")
    return out.select(
        *by,
        "gene_key",
        "value",
        "ties",
        (n_zero + below + (F.col("ties") + 1) / 2.0).alias("rank"),
        n_zero.alias("n_zero"),
        F.col("n").alias("n_all"),
    )


def ranksum_vs_rest(values: DataFrame, cells: DataFrame, tie_correct: bool = False, one_sided: bool = False) -> DataFrame:
    """Rank-sum z of every group against the rest, per gene, zeros included.

    Returns (group, gene_key, score, n1, n2, m1, m2, nnz_group) for every
    group with cells and every gene with a nonzero among ``cells``.
    """
    ranks = gene_value_ranks(values, cells.select("cell_id"), [])
    sizes = group_sizes(cells, ["group"])
    groups = [r["group"] for r in collect_bounded(sizes.orderBy("group"), GROUP_LIMIT, "groups")]
    v = values.join(cells, "cell_id").where(F.col("value") != 0)
    ranked = v.join(ranks.select("gene_key", "value", "rank"), ["gene_key", "value"])
    per = ranked.groupBy("group", "gene_key").agg(
        F.sum("rank").alias("_rsum"),
        F.count(F.lit(1)).alias("_nnz"),
        F.sum("value").alias("_s1"),
    )
    gene = ranks.groupBy("gene_key").agg(
        F.first("n_zero").alias("n_zero"),
        F.first("n_all").alias("n_all"),
        F.sum(F.pow(F.col("ties").cast("double"), 3) - F.col("ties")).alias("_tnz"),
        F.sum(F.col("value") * F.col("ties")).alias("_T1"),
    )
    rows = _explode_groups(gene, groups).join(per, ["group", "gene_key"], "left").join(sizes, "group")
    n = F.col("n_all").cast("double")
    n1 = F.col("n").cast("double")
    n2 = n - n1
    nz = F.col("n_zero").cast("double")
    zeros_in_group = n1 - F.coalesce("_nnz", F.lit(0)).cast("double")
    r = F.coalesce("_rsum", F.lit(0.0)) + zeros_in_group * (nz + 1) / 2.0
    var = n1 * n2 * (n + 1) / 12.0
    if tie_correct:
        t_sum = F.col("_tnz") + (nz * nz * nz - nz)
        var = n1 * n2 / 12.0 * ((n + 1) - F.try_divide(t_sum, n * (n - 1)))
    score = F.when(var > 0, (r - n1 * (n + 1) / 2.0) / F.sqrt(var))
    s1 = F.coalesce("_s1", F.lit(0.0))
    return rows.select(
        "group",
        "gene_key",
        score.alias("score"),
        n1.alias("n1"),
        n2.alias("n2"),
        (s1 / n1).alias("m1"),
        F.try_divide(F.col("_T1") - s1, n2).alias("m2"),
        F.coalesce("_nnz", F.lit(0)).alias("nnz_group"),
    )


def wilcoxon_vs_rest(values: DataFrame, cells: DataFrame) -> DataFrame:
    """Rank-sum markers with normal approximation (no tie correction)."""
    sizes = group_sizes(cells, ["group"]).where("n >= 2").select("group")
    rows = ranksum_vs_rest(values, cells).join(sizes, "group", "left_semi")
    rows = rows.withColumn("pval", normal_pvalue(F.col("score")))
    rows = rows.withColumn("lfc", lfc_log2_expm1(F.col("m1"), F.col("m2"))).withColumn("reference", F.lit("rest"))
    return _finish(rows, ["group"]).select(*DE_COLUMNS)


def ttest_vs_reference(values: DataFrame, cells: DataFrame, reference: str, min_cells: int = 2) -> DataFrame:
    """Welch t-test of every condition against a reference condition within every subset.

    ``cells``: (cell_id, subset, group).  One row per (subset, group, gene)
    with a nonzero in either side.
    """
    sizes = group_sizes(cells, ["subset", "group"])
    ref_sizes = sizes.where(F.col("group") == reference).where(F.col("n") >= min_cells).select(
        "subset", F.col("n").alias("n2")
    )
    tests = sizes.where((F.col("group") != reference) & (F.col("n") >= min_cells)).join(ref_sizes, "subset").select(
        "subset", "group", F.col("n").alias("n1"), "n2"
    )
    mom = group_moments(values, cells, ["subset", "group"])
    ref = mom.where(F.col("group") == reference).select(
        "subset", "gene_key", F.col("nnz").alias("r_nnz"), F.col("s1").alias("r1"), F.col("s2").alias("r2")
    )
    grp = mom.where(F.col("group") != reference).join(tests.select("subset", "group"), ["subset", "group"], "left_semi")
    keys = grp.select("subset", "group", "gene_key").unionByName(
        ref.where("r_nnz > 0").join(tests.select("subset", "group"), "subset").select("subset", "group", "gene_key")
    ).distinct()
    rows = keys.join(grp, ["subset", "group", "gene_key"], "left").join(ref, ["subset", "gene_key"], "left").join(
        tests, ["subset", "group"]
    )
    n1 = F.col("n1").cast("double")
    n2 = F.col("n2").cast("double")
    m1, v1 = _mean_var(n1, F.coalesce("s1", F.lit(0.0)), F.coalesce("s2", F.lit(0.0)))
    m2, v2 = _mean_var(n2, F.coalesce("r1", F.lit(0.0)), F.coalesce("r2", F.lit(0.0)))
    rows = rows.select("subset", "group", "gene_key", m1.alias("m1"), v1.alias("v1"), m2.alias("m2"), v2.alias("v2"), n1.alias("n1"), n2.alias("n2"))
    denom = F.sqrt(F.col("v1") / F.col("n1") + F.col("v2") / F.col("n2"))
    rows = rows.withColumn("score", F.when(denom > 0, (F.col("m1") - F.col("m2")) / denom))
    rows = rows.withColumn("_df", welch_df(F.col("v1"), F.col("n1"), F.col("v2"), F.col("n2")))
    rows = rows.withColumn("pval", F.when(F.col("score").isNotNull(), t_pvalue(F.col("score"), F.col("_df"))))
    rows = rows.withColumn("lfc", lfc_log2_expm1(F.col("m1"), F.col("m2"))).withColumn("reference", F.lit(reference))
    return _finish(rows, ["subset", "group"]).select("subset", *DE_COLUMNS)


def _welch(rows: DataFrame) -> DataFrame:
    """Add score, pval and lfc from the means, variances and cells of both sides (m1, v1, n1, m2, v2, n2)."""
    denom = F.sqrt(F.col("v1") / F.col("n1") + F.col("v2") / F.col("n2"))
    rows = rows.withColumn("score", F.when(denom > 0, (F.col("m1") - F.col("m2")) / denom))
    df = welch_df(F.col("v1"), F.col("n1"), F.col("v2"), F.col("n2"))
    rows = rows.withColumn("pval", F.when(F.col("score").isNotNull(), t_pvalue(F.col("score"), df)))
    return rows.withColumn("lfc", lfc_log2_expm1(F.col("m1"), F.col("m2")))


def ttest_within_subsets(values: DataFrame, cells: DataFrame) -> DataFrame:
    """Welch t-test of every group against the other groups of its subset.

    ``cells``: (cell_id, subset, group).  Groups with one cell in a subset are
    left out there, also of the rest; a subset left with one group has no rows.
    """
    sizes = group_sizes(cells, ["subset", "group"]).where("n >= 2")
    totals = sizes.groupBy("subset").agg(F.sum("n").alias("n_all"))
    tests = sizes.join(totals, "subset").where("n_all > n")
    mom = group_moments(values, cells.join(sizes, ["subset", "group"], "left_semi"), ["subset", "group"])
    tot = mom.groupBy("subset", "gene_key").agg(F.sum("nnz").alias("T_nnz"), F.sum("s1").alias("T1"), F.sum("s2").alias("T2"))
    rows = tot.where("T_nnz > 0").join(tests, "subset").join(mom, ["subset", "group", "gene_key"], "left")
    n1 = F.col("n").cast("double")
    n2 = F.col("n_all").cast("double") - n1
    s1, s2 = F.coalesce("s1", F.lit(0.0)), F.coalesce("s2", F.lit(0.0))
    m1, v1 = _mean_var(n1, s1, s2)
    m2, v2 = _mean_var(n2, F.col("T1") - s1, F.col("T2") - s2)
    rows = rows.select("subset", "group", "gene_key", m1.alias("m1"), v1.alias("v1"), n1.alias("n1"), m2.alias("m2"), v2.alias("v2"), n2.alias("n2"))
    return _finish(_welch(rows).withColumn("reference", F.lit("rest")), ["subset", "group"]).select("subset", *DE_COLUMNS)


def compare_group_pairs(norm: DataFrame, cells: DataFrame) -> DataFrame:
    """Every ordered pair of groups with at least two cells, gene by gene.

    ``norm``: (cell_id, gene_key, value, count) with zeros absent; ``cells``:
    (cell_id, group).  Means include the zeros.
    """
    sizes = group_sizes(cells, ["group"]).where("n >= 2")
    mom = (
        norm.join(cells, "cell_id")
        .join(sizes, "group")
        .where(F.col("value") != 0)
        .groupBy("group", "n", "gene_key")
        .agg(
            F.count(F.lit(1)).alias("nnz"),
            F.sum("value").alias("s1"),
            F.sum(F.col("value") * F.col("value")).alias("s2"),
            F.sum("count").cast("double").alias("raw"),
            F.sum(F.expm1("value")).alias("norm"),
        )
    )
    others = sizes.select(F.col("group").alias("other"))
    near = mom.select("group", "gene_key").join(others, F.col("group") != F.col("other"))
    pairs = near.select(F.col("group").alias("group1"), F.col("other").alias("group2"), "gene_key").union(
        near.select("other", "group", "gene_key")
    )
    rows = pairs.distinct()
    for i in ("1", "2"):
        n = F.col(f"size{i}").cast("double")
        side = mom.drop("n").select(F.col("group").alias(f"group{i}"), "gene_key", *(F.col(c).alias(c + i) for c in ("nnz", "s1", "s2", "raw", "norm")))
        rows = rows.join(sizes.select(F.col("group").alias(f"group{i}"), F.col("n").alias(f"size{i}")), f"group{i}")
        rows = rows.join(side, [f"group{i}", "gene_key"], "left").fillna(0, [c + i for c in ("nnz", "s1", "s2", "raw", "norm")])
        mean, var = _mean_var(n, F.col("s1" + i), F.col("s2" + i))
        rows = rows.withColumns(
            {"m" + i: mean, "v" + i: var, "n" + i: n, f"raw_mean_{i}": F.col("raw" + i) / n, f"norm_mean_{i}": F.col("norm" + i) / n, f"nonzero_{i}": F.col("nnz" + i) / n}
        )
    rows = _welch(rows).withColumn("lfc_log2", F.log2((F.col("norm_mean_1") + 1e-8) / (F.col("norm_mean_2") + 1e-8)))
    return _finish(rows, ["group1", "group2"]).select(
        "group1", "group2", "gene_key", "raw_mean_1", "raw_mean_2", "norm_mean_1", "norm_mean_2", "nonzero_1", "nonzero_2", "lfc_log2", "score", "pval", "pval_adj", "rank"
    )


def top_markers(de: DataFrame, symbols: DataFrame, n: int = 3, max_padj: float = 0.05, min_lfc: float = 0.0) -> DataFrame:
    """First n significant up-regulated genes per group by rank."""
    sig = de.where((F.col("pval_adj") < max_padj) & (F.col("lfc") > min_lfc))
    w = Window.partitionBy("group").orderBy("rank")
    top = sig.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
    return top.join(symbols, "gene_key", "left").select(
        "group", F.col("position").cast("int").alias("position"), "gene_key", "gene_symbol"
    )


def dotplot_table(values: DataFrame, cells: DataFrame, markers: DataFrame) -> DataFrame:
    """Mean and fraction expressing per (group, marker gene), min-max scaled per gene."""
    sizes = group_sizes(cells, ["group"])
    genes = markers.select("gene_key").distinct()
    groups = [r["group"] for r in collect_bounded(sizes.orderBy("group"), GROUP_LIMIT, "groups")]
    mom = group_moments(values.join(genes, "gene_key", "left_semi"), cells, ["group"])
    rows = _explode_groups(genes, groups).join(sizes, "group").join(mom, ["group", "gene_key"], "left")
    mean = F.coalesce("s1", F.lit(0.0)) / F.col("n")
    frac = F.coalesce("nnz", F.lit(0)) / F.col("n")
    rows = rows.select("group", "gene_key", mean.alias("mean_expr"), frac.alias("frac_expr"))
    w = Window.partitionBy("gene_key")
    mn = F.min("mean_expr").over(w)
    mx = F.max("mean_expr").over(w)
    return rows.withColumn(
        "scaled_mean", F.when(mx == mn, F.lit(0.0)).otherwise((F.col("mean_expr") - mn) / (mx - mn))
    )


def heatmap_table(values: DataFrame, cells: DataFrame, markers: DataFrame, marker_limit: int = 10_000) -> DataFrame:
    """Per-cell marker expression (zeros included), min-max scaled per gene, cells ordered by group."""
    from cellforge.functions.ranking import ordered_index

    keys = [int(r["gene_key"]) for r in collect_bounded(markers.select("gene_key").distinct(), marker_limit, "markers")]
    arr = F.array(*[F.lit(k).cast("long") for k in keys]) if keys else F.array().cast("array<bigint>")
    ordered = ordered_index(cells.select("cell_id", "group"), ["group", "cell_id"], "_o")
    dense = ordered.select("cell_id", "group", (F.col("_o") + 1).alias("cell_order"), F.explode(arr).alias("gene_key"))
    v = values.join(F.broadcast(markers.select("gene_key").distinct()), "gene_key").select("cell_id", "gene_key", "value")
    rows = dense.join(v, ["cell_id", "gene_key"], "left").withColumn("value", F.coalesce("value", F.lit(0.0)))
    ext = rows.groupBy("gene_key").agg(F.min("value").alias("_mn"), F.max("value").alias("_mx"))
    rows = rows.join(ext, "gene_key")
    scaled = F.when(F.col("_mx") == F.col("_mn"), F.lit(0.0)).otherwise(
        (F.col("value") - F.col("_mn")) / (F.col("_mx") - F.col("_mn"))
    )
    return rows.select("cell_id", "gene_key", "group", "value", scaled.alias("scaled"), F.col("cell_order").cast("long"))


def bayes_vs_rest(counts: DataFrame, cells: DataFrame, genes: DataFrame | None = None, prior: float = 1.0) -> DataFrame:
    """Gamma-Poisson comparison of every group against the rest.

    Per (group, gene): posterior of the expression rate ``lambda ~ Gamma(prior +
    sum count, sum size)`` where a cell's size is its total over 1e4;
    ``P(lambda1 > lambda2)`` by a normal approximation of log lambda
    (mean digamma-like ln(a) - 1/(2a) - ln(b), variance 1/a);
    ``bayes_factor = ln(p / (1 - p))``.  Also raw and size-normalised means
    and nonzero shares of both sides.
    """
    if genes is not None:
        counts = counts.join(genes.select("gene_key"), "gene_key", "left_semi")
    size = counts.groupBy("cell_id").agg((F.sum("count") / F.lit(1e4)).alias("_size"))
    c = cells.join(size, "cell_id")
    sizes = c.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.sum("_size").alias("size"))
    tot_cells = c.agg(F.count(F.lit(1)).alias("N"), F.sum("_size").alias("S")).collect()[0]
    n_all, s_all = float(tot_cells["N"]), float(tot_cells["S"] or 0.0)
    v = counts.join(c, "cell_id")
    mom = v.groupBy("group", "gene_key").agg(
        F.sum("count").alias("c"), F.sum(F.col("count") / F.col("_size")).alias("cn"), F.count_if(F.col("count") > 0).alias("nz")
    )
    tot = mom.groupBy("gene_key").agg(
        F.sum("c").alias("c_all"), F.sum("cn").alias("cn_all"), F.sum("nz").alias("nz_all")
    )
    groups = [r["group"] for r in collect_bounded(sizes.orderBy("group"), GROUP_LIMIT, "groups")]
    rows = _explode_groups(tot, groups).join(mom, ["group", "gene_key"], "left").join(sizes, "group")
    c1 = F.coalesce("c", F.lit(0.0))
    cn1 = F.coalesce("cn", F.lit(0.0))
    nz1 = F.coalesce("nz", F.lit(0)).cast("double")
    n1 = F.col("n").cast("double")
    n2 = F.lit(n_all) - n1
    a1 = F.lit(prior) + c1
    a2 = F.lit(prior) + (F.col("c_all") - c1)
    b1 = F.col("size")
    b2 = F.lit(s_all) - F.col("size")

    def log_mean(a, b):
        return F.log(a) - F.lit(0.5) / a - F.log(b)

    z = F.try_divide(log_mean(a1, b1) - log_mean(a2, b2), F.sqrt(F.lit(1.0) / a1 + F.lit(1.0) / a2))
    rows = rows.select(
        F.concat(F.col("group"), F.lit("_vs_rest")).alias("comparison"),
        "group",
        "gene_key",
        (c1 / n1).alias("raw_mean1"),
        F.try_divide(F.col("c_all") - c1, n2).alias("raw_mean2"),
        (cn1 / n1).alias("raw_normalized_mean1"),
        F.try_divide(F.col("cn_all") - cn1, n2).alias("raw_normalized_mean2"),
        (nz1 / n1).alias("non_zeros_proportion1"),
        F.try_divide(F.col("nz_all") - nz1, n2).alias("non_zeros_proportion2"),
        z.alias("_z"),
    )
    p = F.lit(1.0) - normal_upper_pvalue(F.col("_z"))
    eps = 1e-12
    pc = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
    rows = rows.withColumn("proba_de", p).withColumn("bayes_factor", F.log(pc / (F.lit(1.0) - pc)))
    rows = rows.withColumn(
        "lfc", F.log2((F.col("raw_normalized_mean1") + F.lit(1e-8)) / (F.col("raw_normalized_mean2") + F.lit(1e-8)))
    )
    return rows.drop("_z")


def filter_de(de: DataFrame, lfc: float = 0.0, bayes: float = 0.0, nzprop: float = 0.0) -> DataFrame:
    """Conjunction of strict cut-offs on fold change, Bayes factor and nonzero share."""
    return de.where(
        (F.col("lfc") > lfc) & (F.col("bayes_factor") > bayes) & (F.col("non_zeros_proportion1") > nzprop)
    )


def one_sided_ranksum(values: DataFrame, cells: DataFrame) -> DataFrame:
    """Tie-corrected rank-sum z per (group, gene) with the upper-tail p-value and lfc."""
    rows = ranksum_vs_rest(values, cells, tie_correct=True)
    rows = rows.withColumn("pval", normal_upper_pvalue(F.col("score")))
    return rows.withColumn("lfc", lfc_log2_expm1(F.col("m1"), F.col("m2")))

