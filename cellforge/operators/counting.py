"""From aligner read-group records to a called-cell count matrix.

Input records: ``(sample, barcode, umi, gene_key, n_reads, ...)``, one row
per read group reported by the aligner.

* ``correct_barcodes`` -- exact whitelist match, else the unique whitelist
  barcode one substitution away (only the distinct non-matching barcodes are
  expanded, and their neighbours are equi-joined to the whitelist).
* ``count_umis``       -- each UMI goes to the gene with the most reads;
  tied UMIs are dropped; the matrix counts distinct UMIs per cell and gene.
* ``call_cells``       -- robust-maximum rule: threshold = (q-quantile of the
  top ``expected`` barcode totals) / ratio, per sample.
* ``combine_samples``  -- called cells of all samples as one long matrix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellforge.functions.columns import cell_id
from cellforge.functions.ranking import rank_within
from cellforge.functions.sequence import BASES
from cellforge.session import cut_lineage

RECORD_KEYS = ["sample", "barcode", "umi", "gene_key", "n_reads", "lane", "ingested_at"]


def correct_barcodes(records: DataFrame, whitelist: DataFrame) -> DataFrame:
    """Map every observed (sample, barcode) to a whitelist barcode.

    Columns: sample, barcode, corrected, status, n_records.  ``status`` is
    ``exact``, ``corrected`` (exactly one whitelist barcode at Hamming
    distance 1), ``ambiguous`` (several) or ``invalid`` (none).
    """
    # one pass over the records; the rest works on the much smaller barcode table
    observed = cut_lineage(records.groupBy("sample", "barcode").agg(F.count(F.lit(1)).alias("n_records")), "observed_barcodes")
    wl = whitelist.select(F.col("barcode").alias("_wl")).distinct()
    distinct_bc = observed.select("barcode").distinct()
    exact = distinct_bc.join(wl, distinct_bc.barcode == wl._wl, "left_semi")
    missing = distinct_bc.join(wl, distinct_bc.barcode == wl._wl, "left_anti")
    neighbours = missing.select("barcode", F.explode(F.sequence(F.lit(0), F.length("barcode") - 1)).alias("_i"))
    neighbours = neighbours.select("barcode", "_i", F.explode(F.array(*[F.lit(b) for b in BASES])).alias("_b"))
    neighbours = neighbours.where(F.col("_b") != F.substring("barcode", F.col("_i") + 1, 1)).select(
        "barcode",
        F.concat(
            F.substring("barcode", F.lit(1), F.col("_i")), F.col("_b"), F.substring("barcode", F.col("_i") + 2, F.length("barcode"))
        ).alias("_cand"),
    )
    hits = neighbours.join(wl, neighbours._cand == wl._wl).groupBy("barcode").agg(
        F.count(F.lit(1)).alias("_n_hits"), F.min("_cand").alias("_hit")
    )
    mapping = (
        distinct_bc.join(exact.withColumn("_exact", F.lit(True)), "barcode", "left")
        .join(hits, "barcode", "left")
        .select(
            "barcode",
            F.when(F.col("_exact"), F.col("barcode"))
            .when(F.col("_n_hits") == 1, F.col("_hit"))
            .alias("corrected"),
            F.when(F.col("_exact"), F.lit("exact"))
            .when(F.col("_n_hits") == 1, F.lit("corrected"))
            .when(F.col("_n_hits") >= 2, F.lit("ambiguous"))
            .otherwise(F.lit("invalid"))
            .alias("status"),
        )
    )
    return observed.join(mapping, "barcode").select("sample", "barcode", "corrected", "status", "n_records")


def resolve_umis(records: DataFrame, corrections: DataFrame) -> DataFrame:
    """UMI resolution: one row per kept (sample, barcode, umi) with its gene.

    Exact repeated records count once.  Per (sample, corrected barcode, umi)
    the reads of each gene are summed; the gene with the largest sum wins and
    the UMI is dropped when several genes share that sum.  Ties are found in
    one aggregation: the largest (reads, gene) and the largest (reads,
    -gene) name the same gene exactly when the maximum is unique.
    """
    # all records of a corrected barcode meet once; every later grouping keeps that partitioning
    fixed = (
        records.select(*RECORD_KEYS)
        .join(
            corrections.select("sample", "barcode", F.col("corrected").alias("cb")).where(F.col("cb").isNotNull()),
            ["sample", "barcode"],
        )
        .repartition("sample", "cb")
        .dropDuplicates()
    )
    per_gene = fixed.groupBy("sample", "cb", "umi", "gene_key").agg(F.sum("n_reads").alias("reads"))
    per_umi = per_gene.groupBy("sample", "cb", "umi").agg(
        F.max(F.struct("reads", "gene_key")).alias("_hi"),
        F.max(F.struct(F.col("reads"), (-F.col("gene_key")).alias("neg"))).alias("_lo"),
    )
    return per_umi.where(F.col("_hi.gene_key") == -F.col("_lo.neg")).select(
        "sample", F.col("cb").alias("barcode"), "umi", F.col("_hi.gene_key").alias("gene_key")
    )


def count_umis(records: DataFrame, whitelist: DataFrame, corrections: DataFrame | None = None) -> DataFrame:
    """Cell-by-gene UMI counts: (sample, barcode, gene_key, umi_count)."""
    corrections = corrections if corrections is not None else correct_barcodes(records, whitelist)
    resolved = resolve_umis(records, corrections)
    return resolved.groupBy("sample", "barcode", "gene_key").agg(F.count(F.lit(1)).alias("umi_count"))


def dropped_counts(records: DataFrame, corrections: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per sample: barcodes without a corrected barcode and UMIs lost to ties."""
    bad_bc = corrections.groupBy("sample").agg(
        F.count_if(F.col("corrected").isNull()).alias("dropped_barcodes"),
        F.sum(F.when(F.col("corrected").isNull(), F.col("n_records")).otherwise(0)).alias("dropped_records"),
    )
    fixed = records.select("sample", "barcode", "umi").dropDuplicates().join(
        corrections.where(F.col("corrected").isNotNull()).select("sample", "barcode", "corrected"),
        ["sample", "barcode"],
    )
    all_umis = fixed.select("sample", F.col("corrected").alias("barcode"), "umi").distinct()
    kept = resolved.groupBy("sample").agg(F.count(F.lit(1)).alias("_kept"))
    seen = all_umis.groupBy("sample").agg(F.count(F.lit(1)).alias("_seen"))
    return (
        bad_bc.join(seen, "sample", "full")
        .join(kept, "sample", "full")
        .select(
            "sample",
            F.coalesce("dropped_barcodes", F.lit(0)).alias("dropped_barcodes"),
            F.coalesce("dropped_records", F.lit(0)).alias("dropped_records"),
            (F.coalesce("_seen", F.lit(0)) - F.coalesce("_kept", F.lit(0))).alias("dropped_umis"),
        )
    )


def barcode_totals(counts: DataFrame) -> DataFrame:
    """Total UMI count per (sample, barcode)."""
    return counts.groupBy("sample", "barcode").agg(F.sum("umi_count").cast("long").alias("total"))


def call_cells(
    counts: DataFrame, expected: int = 3000, q: float = 0.99, ratio: float = 10.0, ranked: DataFrame | None = None
) -> DataFrame:
    """Robust-maximum cell calling per sample.

    Barcodes are ranked by total (descending, barcode ascending) with a
    distributed global sort.  With ``E = min(expected, n)`` the q-quantile
    of the top E totals sits at ascending position ``h = q (E - 1)``, i.e.
    at descending ranks ``E - floor(h)`` and ``E - ceil(h)``: only those two
    rows per sample are needed.  Columns: sample, barcode, total,
    threshold, is_cell (and rank, n_barcodes).
    """
    ranked = ranked if ranked is not None else rank_barcodes(counts)
    e = F.least(F.lit(expected), F.col("n_barcodes"))
    h = F.lit(q) * (e - 1)
    lo_rank = e - F.floor(h)
    hi_rank = e - F.ceil(h)
    picks = (
        ranked.withColumn("_lo_rank", lo_rank)
        .withColumn("_hi_rank", hi_rank)
        .where((F.col("rank") == F.col("_lo_rank")) | (F.col("rank") == F.col("_hi_rank")))
        .groupBy("sample")
        .agg(
            F.max(F.when(F.col("rank") == F.col("_lo_rank"), F.col("total"))).alias("_vlo"),
            F.max(F.when(F.col("rank") == F.col("_hi_rank"), F.col("total"))).alias("_vhi"),
            F.first(h - F.floor(h)).alias("_frac"),
        )
    )
    thr = picks.select(
        "sample", ((F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))) / F.lit(ratio)).alias("threshold")
    )
    return ranked.join(thr, "sample").select(
        "sample",
        "barcode",
        "total",
        "threshold",
        (F.col("total") >= F.col("threshold")).alias("is_cell"),
        "rank",
        "n_barcodes",
    )


def rank_barcodes(counts: DataFrame) -> DataFrame:
    """Rank 1..n of barcodes per sample by total descending, barcode ascending."""
    totals = barcode_totals(counts)
    return rank_within(totals, ["sample"], [F.col("total").desc(), F.col("barcode")], "rank", "n_barcodes")


def combine_samples(counts: DataFrame, calls: DataFrame) -> DataFrame:
    """Long matrix of called cells over all samples: (cell_id, sample, gene_key, value).

    The union of genes is implicit: a gene absent from a sample simply has
    no rows there.
    """
    cells = calls.where("is_cell").select("sample", "barcode")
    return counts.join(cells, ["sample", "barcode"], "left_semi").select(
        cell_id("barcode", "sample").alias("cell_id"),
        "sample",
        "gene_key",
        F.col("umi_count").cast("double").alias("value"),
    )
