"""Summary tables behind the usual QC reports.

Distribution summaries use the distributed exact quantile helper (or the
mergeable approximate-percentile sketch where a bounded rank error is
enough); the knee table keeps ranks on a fixed logarithmic grid; the
multi-sample table is an outer join of per-sample metric tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellforge.functions.ranking import exact_quantiles

QC_METRICS = ("n_genes_by_counts", "total_counts", "pct_counts_mt")
DIST_PROBS = (0.05, 0.25, 0.5, 0.75, 0.95)
DIST_NAMES = ("q05", "q25", "median", "q75", "q95")


def _long_metrics(metrics: DataFrame, keys: list[str]) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in QC_METRICS])
    return metrics.select(*keys, F.explode(arr).alias("_m")).select(*keys, "_m.metric", "_m.value")


def qc_distribution(metrics_by_stage: dict[str, DataFrame]) -> DataFrame:
    """n, min, quantiles, max and mean of each QC metric per (stage, sample)."""
    parts = None
    for stage, m in metrics_by_stage.items():
        long = _long_metrics(m, ["sample"]).withColumn("stage", F.lit(stage))
        parts = long if parts is None else parts.unionByName(long)
    keys = ["stage", "sample", "metric"]
    vals = parts.where(F.col("value").isNotNull())
    q = exact_quantiles(vals, keys, "value", DIST_PROBS, names=DIST_NAMES)
    basic = vals.groupBy(*keys).agg(F.min("value").alias("min"), F.max("value").alias("max"), F.avg("value").alias("mean"))
    return q.join(basic, keys).select(
        *keys, F.col("n").cast("long").alias("n"), "min", *DIST_NAMES, "max", "mean"
    )


def approx_qc_distribution(metrics: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per (sample, metric) quantiles from a mergeable sketch (relative rank error 1/accuracy)."""
    long = _long_metrics(metrics, ["sample"]).where(F.col("value").isNotNull())
    agg = long.groupBy("sample", "metric").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.min("value").alias("min"),
        F.percentile_approx("value", list(DIST_PROBS), accuracy).alias("_q"),
        F.max("value").alias("max"),
    )
    return agg.select(
        "sample", "metric", "n", "min", *[F.element_at("_q", i + 1).alias(n) for i, n in enumerate(DIST_NAMES)], "max"
    )


def qc_scatter_bins(metrics: DataFrame, width: float = 0.1) -> DataFrame:
    m = metrics.where((F.col("total_counts") > 0) & (F.col("n_genes_by_counts") > 0))
    return m.groupBy(
        "sample",
        F.floor(F.log10("total_counts") / width).cast("int").alias("x_bin"),
        F.floor(F.log10("n_genes_by_counts") / width).cast("int").alias("y_bin"),
    ).agg(F.count(F.lit(1)).cast("long").alias("n_cells"), F.avg("pct_counts_mt").alias("mean_pct_mt"))


def log_grid(max_rank: int = 10**13, per_decade: int = 20) -> list[int]:
    """Distinct ranks round(10^(k/per_decade)) for k >= 0 up to ``max_rank``."""
    out = []
    k = 0
    while True:
        r = round(10 ** (k / per_decade))
        if r > max_rank:
            break
        if not out or out[-1] != r:
            out.append(r)
        k += 1
    return out


def knee_table(calls: DataFrame) -> DataFrame:
    """Barcode ranks on a log grid (plus first and last) per sample."""
    grid = F.array(*[F.lit(int(r)).cast("long") for r in log_grid()])
    keep = (F.col("rank") == 1) | (F.col("rank") == F.col("n_barcodes")) | F.array_contains(grid, F.col("rank"))
    return calls.where(keep).select("sample", F.col("rank").cast("long"), "barcode", F.col("total").cast("long"), "is_cell")


def quant_qc_summary(records: DataFrame, corrections: DataFrame, counts: DataFrame, calls: DataFrame) -> DataFrame:
    rec = records.groupBy("sample").agg(F.count(F.lit(1)).cast("long").alias("n_records"))
    reads = records.dropDuplicates().groupBy("sample").agg(F.sum("n_reads").cast("long").alias("n_reads"))
    bcs = corrections.where(F.col("corrected").isNotNull()).groupBy("sample").agg(
        F.countDistinct("corrected").cast("long").alias("n_barcodes")
    )
    umis = counts.groupBy("sample").agg(
        F.sum("umi_count").cast("long").alias("n_umis"), F.countDistinct(F.when(F.col("umi_count") > 0, F.col("gene_key"))).cast("long").alias("n_genes")
    )
    cells = calls.where("is_cell")
    cell_stats = cells.groupBy("sample").agg(F.count(F.lit(1)).cast("long").alias("n_cells"), F.sum("total").alias("_in_cells"))
    med = exact_quantiles(cells.select("sample", "total"), ["sample"], "total", [0.5], names=["median_umis_per_cell"])
    out = rec.join(reads, "sample", "left").join(bcs, "sample", "left").join(umis, "sample", "left").join(
        cell_stats, "sample", "left"
    ).join(med.drop("n"), "sample", "left")
    return out.select(
        "sample",
        "n_records",
        F.coalesce("n_reads", F.lit(0)).cast("long").alias("n_reads"),
        F.coalesce("n_barcodes", F.lit(0)).cast("long").alias("n_barcodes"),
        F.coalesce("n_umis", F.lit(0)).cast("long").alias("n_umis"),
        F.coalesce("n_genes", F.lit(0)).cast("long").alias("n_genes"),
        F.coalesce("n_cells", F.lit(0)).cast("long").alias("n_cells"),
        F.try_divide(F.coalesce("_in_cells", F.lit(0)).cast("double"), F.col("n_umis").cast("double")).alias("frac_umis_in_cells"),
        F.col("median_umis_per_cell").cast("double"),
        F.coalesce("n_cells", F.lit(0)).cast("long").alias("knee_rank"),
    )


def multi_sample_metrics(sheet: DataFrame, reads: DataFrame, records: DataFrame, quant: DataFrame, summary: DataFrame) -> DataFrame:
    from cellforge.functions.sequence import mean_of, phred_scores

    samples = (
        sheet.select("sample").unionByName(reads.select("sample")).unionByName(records.select("sample")).where(F.col("sample").isNotNull()).distinct()
    )
    r1 = reads.where(F.col("mate") == 1).groupBy("sample").agg(
        F.count(F.lit(1)).cast("long").alias("n_reads_fastq"), F.avg(mean_of(phred_scores(F.col("qual")))).alias("mean_read_q")
    )
    q = quant.select("sample", "n_cells", "n_umis", "median_umis_per_cell")
    s = summary.select("sample", "median_genes_per_cell", "median_pct_mt")
    return samples.join(r1, "sample", "left").join(q, "sample", "left").join(s, "sample", "left").select(
        "sample", "n_reads_fastq", "mean_read_q", "n_cells", "n_umis", "median_umis_per_cell", "median_genes_per_cell", "median_pct_mt"
    )
