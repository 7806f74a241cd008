"""Per-cell and per-gene quality control, filtering and sample summaries.

The matrix ``x`` is long and sparse: ``(cell_id, sample, gene_key, value)``
with zeros absent.  Means and dropout rates divide by all cells of a sample,
so zeros enter through cell counts rather than stored rows.  Medians and
quartiles use the distributed exact quantile helper, never a per-sample
window or an in-memory percentile over a whole sample.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellforge.functions.ranking import exact_quantiles
from cellforge.operators.normalize import EQUAL
from cellforge.session import cut_lineage

MT_PREFIX = "MT-"
RIBO_PREFIXES = ("RPS", "RPL")
# haemoglobin genes: "HB" followed by any character except '(', 'P' and ')'
HB_PATTERN = "^HB[^(P)]"

TOP_GENE_COUNTS = (50, 100, 200, 500)


def flag_genes(features: DataFrame, mt: str = MT_PREFIX, ribo=RIBO_PREFIXES, hb: str = HB_PATTERN) -> DataFrame:
    """Mitochondrial, ribosomal and haemoglobin flags from the gene symbol."""
    sym = F.col("gene_symbol")
    ribo_expr = None
    for p in ribo:
        e = sym.startswith(p)
        ribo_expr = e if ribo_expr is None else ribo_expr | e
    return features.select(
        "gene_key",
        "gene_symbol",
        F.coalesce(sym.startswith(mt), F.lit(False)).alias("mt"),
        F.coalesce(ribo_expr, F.lit(False)).alias("ribo"),
        F.coalesce(sym.rlike(hb), F.lit(False)).alias("hb"),
    )


def cell_qc_metrics(x: DataFrame, flags: DataFrame) -> DataFrame:
    """Per-cell QC metrics over the stored (nonzero) entries."""
    fl = flags.select("gene_key", "mt", "ribo", "hb")
    v = F.col("value")
    agg = x.join(fl, "gene_key", "left").groupBy("cell_id", "sample").agg(
        F.count_if(v > 0).alias("n_genes_by_counts"),
        F.sum(v).cast("double").alias("total_counts"),
        F.sum(F.when(F.col("mt"), v).otherwise(0.0)).cast("double").alias("total_counts_mt"),
        F.sum(F.when(F.col("ribo"), v).otherwise(0.0)).cast("double").alias("total_counts_ribo"),
        F.sum(F.when(F.col("hb"), v).otherwise(0.0)).cast("double").alias("total_counts_hb"),
    )

    def pct(c: str):
        return F.try_divide(F.lit(100.0) * F.col(c), F.col("total_counts"))

    return agg.select(
        "cell_id",
        "sample",
        F.col("n_genes_by_counts").cast("long").alias("n_genes_by_counts"),
        "total_counts",
        F.log1p("n_genes_by_counts").alias("log1p_n_genes_by_counts"),
        F.log1p("total_counts").alias("log1p_total_counts"),
        "total_counts_mt",
        "total_counts_ribo",
        "total_counts_hb",
        pct("total_counts_mt").alias("pct_counts_mt"),
        pct("total_counts_ribo").alias("pct_counts_ribo"),
        pct("total_counts_hb").alias("pct_counts_hb"),
    )


def top_gene_share(x: DataFrame, ks=TOP_GENE_COUNTS) -> DataFrame:
    """Percentage of a cell's counts held by its k most expressed genes.

    A cell has at most one row per gene, so the per-cell window is bounded
    by the gene catalogue.
    """
    w = Window.partitionBy("cell_id").orderBy(F.col("value").desc())
    ranked = x.where(F.col("value") > 0).withColumn("_r", F.row_number().over(w))
    aggs = [F.sum("value").alias("_total")]
    for k in ks:
        aggs.append(F.sum(F.when(F.col("_r") <= k, F.col("value")).otherwise(0.0)).alias(f"_top{k}"))
    agg = ranked.groupBy("cell_id").agg(*aggs)
    return agg.select(
        "cell_id",
        *[
            F.try_divide(F.lit(100.0) * F.col(f"_top{k}"), F.col("_total")).alias(f"pct_counts_in_top_{k}_genes")
            for k in ks
        ],
    )


def cells_per_sample(x: DataFrame) -> DataFrame:
    return x.groupBy("sample").agg(F.countDistinct("cell_id").alias("n_cells_sample"))


def gene_qc_metrics(x: DataFrame) -> DataFrame:
    """Per (sample, gene): expressing cells, mean over all cells, total, dropout."""
    n_s = cells_per_sample(x)
    g = x.groupBy("sample", "gene_key").agg(
        F.count_if(F.col("value") > 0).alias("n_cells_by_counts"),
        F.sum("value").cast("double").alias("total_counts"),
    )
    g = g.join(n_s, "sample")
    mean = F.col("total_counts") / F.col("n_cells_sample")
    return g.select(
        "sample",
        "gene_key",
        F.col("n_cells_by_counts").cast("long").alias("n_cells_by_counts"),
        mean.alias("mean_counts"),
        "total_counts",
        (F.lit(100.0) * (F.lit(1.0) - F.col("n_cells_by_counts") / F.col("n_cells_sample"))).alias(
            "pct_dropout_by_counts"
        ),
        F.log1p(mean).alias("log1p_mean_counts"),
        F.log1p("total_counts").alias("log1p_total_counts"),
    )


def _medians(metrics: DataFrame) -> DataFrame:
    long = metrics.select(
        "sample",
        F.explode(
            F.array(
                F.struct(F.lit("genes").alias("m"), F.col("n_genes_by_counts").cast("double").alias("v")),
                F.struct(F.lit("pct_mt").alias("m"), F.col("pct_counts_mt").alias("v")),
            )
        ).alias("_e"),
    ).select("sample", F.col("_e.m").alias("metric"), F.col("_e.v").alias("value"))
    q = exact_quantiles(long, ["sample", "metric"], "value", [0.5], names=["median"])
    return q.groupBy("sample").agg(
        F.max(F.when(F.col("metric") == "genes", F.col("median"))).alias("median_genes_per_cell"),
        F.max(F.when(F.col("metric") == "pct_mt", F.col("median"))).alias("median_pct_mt"),
    )


def sample_qc_summary(x: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per sample: cells with genes, genes detected, median genes and pct-mt."""
    cells = metrics.groupBy("sample").agg(F.count_if(F.col("n_genes_by_counts") > 0).cast("long").alias("n_cells"))
    genes = (
        x.where(F.col("value") > 0)
        .select("sample", "gene_key")
        .distinct()
        .groupBy("sample")
        .agg(F.count(F.lit(1)).cast("long").alias("n_genes"))
    )
    med = _medians(metrics.where(F.col("n_genes_by_counts") > 0))
    return (
        cells.join(genes, "sample", "left")
        .join(med, "sample", "left")
        .select(
            "sample",
            "n_cells",
            F.coalesce("n_genes", F.lit(0)).cast("long").alias("n_genes"),
            "median_genes_per_cell",
            "median_pct_mt",
        )
    )


@dataclass(frozen=True)
class FilterParams:
    """Quality-control thresholds; 0 switches a maximum off."""

    min_genes: int = 10
    min_counts: int = 20
    min_cells: int = 3
    max_counts: int = 0
    iqr_coef: float = 2.0
    max_genes: int = 0
    pct_mt: float = 20.0

    def as_dict(self) -> dict:
        return asdict(self)


def _cell_stats(x: DataFrame, flags: DataFrame | None = None) -> DataFrame:
    aggs = [
        F.count_if(F.col("value") > 0).alias("n_genes"),
        F.sum("value").cast("double").alias("total"),
    ]
    if flags is not None:
        x = x.join(flags.select("gene_key", "mt"), "gene_key", "left")
        aggs.append(F.sum(F.when(F.col("mt"), F.col("value")).otherwise(0.0)).alias("total_mt"))
    return x.groupBy("cell_id", "sample").agg(*aggs)


def filter_cells_and_genes(x: DataFrame, flags: DataFrame, params: FilterParams = FilterParams()) -> DataFrame:
    """Sequential per-sample QC filtering; returns the kept nonzero rows.

    Order: min genes, min counts, gene filter (min cells, per sample), then
    max counts or the IQR fence (quartiles of the totals that survived the
    cell filters, compared with totals after the gene filter), max genes,
    and finally the mitochondrial share on the current matrix (undefined
    fails).
    """
    x = x.where(F.col("value") != 0)
    stats = _cell_stats(x)
    keep = stats
    if params.min_genes > 0:
        keep = keep.where(F.col("n_genes") >= params.min_genes)
    if params.min_counts > 0:
        keep = keep.where(F.col("total") >= params.min_counts)
    survivors = keep.select("cell_id", "sample", "total")
    cur = x.join(survivors.select("cell_id"), "cell_id", "left_semi")
    if params.min_cells > 0:
        genes = (
            cur.where(F.col("value") > 0)
            .groupBy("sample", "gene_key")
            .agg(F.count(F.lit(1)).alias("_nc"))
            .where(F.col("_nc") >= params.min_cells)
            .select("sample", "gene_key")
        )
        cur = cur.join(genes, ["sample", "gene_key"], "left_semi")
    if params.max_counts > 0 or params.iqr_coef > 0 or params.max_genes > 0:
        now = _cell_stats(cur)
        if params.max_counts > 0:
            now = now.where(F.col("total") <= params.max_counts)
        elif params.iqr_coef > 0:
            q = exact_quantiles(survivors, ["sample"], "total", [0.25, 0.75], names=["q1", "q3"])
            fence = q.select("sample", (F.col("q3") + F.lit(params.iqr_coef) * (F.col("q3") - F.col("q1"))).alias("_fence"))
            now = now.join(fence, "sample").where(F.col("total") <= F.col("_fence"))
        if params.max_genes > 0:
            now = now.where(F.col("n_genes") <= params.max_genes)
        cur = cur.join(now.select("cell_id"), "cell_id", "left_semi")
    if params.pct_mt is not None:
        now = _cell_stats(cur, flags)
        pct = F.try_divide(F.lit(100.0) * F.col("total_mt"), F.col("total"))
        ok = now.where(pct < F.lit(float(params.pct_mt))).select("cell_id")
        cur = cur.join(ok, "cell_id", "left_semi")
    return cur.select("cell_id", "sample", "gene_key", "value")


FILTER_STEPS = ("input", "min_genes", "min_counts", "min_cells", "iqr", "quantile_upper", "quantile_lower", "pct_mt")


def filter_step_report(
    x: DataFrame, flags: DataFrame, params: FilterParams = FilterParams(), upper: float = 0.98, lower: float = 0.02
) -> DataFrame:
    """What each filter step leaves of every sample: sample, step_no, step, n_cells, n_genes, total_counts.

    The steps are those of ``filter_cells_and_genes`` with the IQR fence, and two more before the
    mitochondrial one: cells whose number of genes is below the ``upper`` and above the ``lower``
    quantile of the cells left.  Every cell gets the number of the last step that it passes, so the
    matrix is read only to add up what is left.
    """
    x = x.where(F.col("value") != 0)
    cells = cut_lineage(_cell_stats(x), "filter-cells")
    early = (F.col("n_genes") >= params.min_genes).cast("int")
    cells = cells.withColumn("passed", early + early * (F.col("total") >= params.min_counts).cast("int"))
    through = cells.where("passed = 2").select("cell_id")
    genes = x.where("value > 0").join(through, "cell_id", "left_semi").groupBy("sample", "gene_key").agg(F.count("*").alias("n"))
    genes = genes.where(F.col("n") >= params.min_cells).select("sample", "gene_key", F.lit(True).alias("kept"))
    left = _cell_stats(x.join(genes, ["sample", "gene_key"], "left_semi"), flags).select("cell_id", F.col("total").alias("now"), "total_mt")
    cells = cells.join(left, "cell_id", "left").withColumn("now", F.coalesce("now", F.lit(0.0)))

    def limit(step: int, value: str, probs: list[float], names: list[str]) -> DataFrame:
        return exact_quantiles(cells.where(F.col("passed") >= step), ["sample"], value, probs, names=names).select("sample", *names)

    def onward(step: int, passes: Column) -> DataFrame:
        return cut_lineage(cells.withColumn("passed", F.when((F.col("passed") == step) & passes, step + 1).otherwise(F.col("passed"))), "filter-cells")

    cells = onward(2, F.lit(True))
    cells = cells.join(limit(3, "total", [0.25, 0.75], ["q1", "q3"]), "sample", "left")
    cells = onward(3, F.col("now") <= F.col("q3") + params.iqr_coef * (F.col("q3") - F.col("q1")))
    cells = cells.join(limit(4, "n_genes", [upper], ["most"]), "sample", "left")
    cells = onward(4, F.col("n_genes") < F.col("most") - EQUAL)
    cells = cells.join(limit(5, "n_genes", [lower], ["fewest"]), "sample", "left")
    cells = onward(5, F.col("n_genes") > F.col("fewest") + EQUAL)
    cells = onward(6, F.try_divide(100.0 * F.col("total_mt"), F.col("now")) < params.pct_mt)

    steps = F.posexplode(F.array(*map(F.lit, FILTER_STEPS))).alias("step_no", "step")
    n_cells = cells.groupBy("sample", "passed").count().select("*", steps).groupBy("sample", "step_no", "step").agg(
        F.sum(F.when(F.col("passed") >= F.col("step_no"), F.col("count")).otherwise(0)).alias("n_cells")
    )
    # one row for each gene and last step, whatever the number of cells
    sums = x.join(genes, ["sample", "gene_key"], "left").join(cells.select("cell_id", "passed"), "cell_id")
    sums = sums.groupBy("sample", "gene_key", "kept", "passed").agg(F.sum("value").alias("value")).select("*", steps)
    inside = (F.col("passed") >= F.col("step_no")) & ((F.col("step_no") < 3) | F.coalesce("kept", F.lit(False)))
    matrix = sums.where(inside).groupBy("sample", "step_no").agg(F.countDistinct("gene_key").alias("n_genes"), F.sum("value").alias("total_counts"))
    return n_cells.join(matrix, ["sample", "step_no"], "left").select(
        "sample", "step_no", "step", "n_cells", F.coalesce("n_genes", F.lit(0)).alias("n_genes"), F.coalesce(F.col("total_counts").cast("double"), F.lit(0.0)).alias("total_counts")
    )


def filtered_sample_summary(raw_summary: DataFrame, kept: DataFrame, flags: DataFrame) -> DataFrame:
    """Kept cells and genes per sample with shares of the raw numbers and medians.

    A sample that lost all its cells stays, with zeros and null medians.
    """
    metrics = cell_qc_metrics(kept, flags)
    cells = metrics.groupBy("sample").agg(F.count(F.lit(1)).cast("long").alias("n_cells"))
    genes = kept.select("sample", "gene_key").distinct().groupBy("sample").agg(
        F.count(F.lit(1)).cast("long").alias("n_genes")
    )
    med = _medians(metrics)
    raw = raw_summary.select("sample", F.col("n_cells").alias("_raw_cells"), F.col("n_genes").alias("_raw_genes"))
    out = raw.join(cells, "sample", "left").join(genes, "sample", "left").join(med, "sample", "left")
    out = out.withColumn("n_cells", F.coalesce("n_cells", F.lit(0)).cast("long")).withColumn(
        "n_genes", F.coalesce("n_genes", F.lit(0)).cast("long")
    )
    frac_cells = F.try_divide(F.col("n_cells").cast("double"), F.col("_raw_cells").cast("double"))
    return out.select(
        "sample",
        "n_cells",
        "n_genes",
        frac_cells.alias("frac_cells"),
        F.try_divide(F.col("n_genes").cast("double"), F.col("_raw_genes").cast("double")).alias("frac_genes"),
        "median_genes_per_cell",
        "median_pct_mt",
        F.concat(
            F.col("n_cells").cast("string"),
            F.lit(" ("),
            F.bround(frac_cells * 100.0, 0).cast("long").cast("string"),
            F.lit("%)"),
        ).alias("cells_text"),
    )
