"""Writing a study's results: the stage tables a pipeline run leaves behind.

``write_droplet_outputs`` runs the droplet pipeline of one data folder and
writes, under ``out_dir``:

* ``sheet_errors``      -- sample sheet violations; the run stops if any exist;
* ``matrix``            -- UMI counts partitioned by sample and ``matrix_type``
                           (``raw`` = all barcodes, ``filtered`` = called cells);
* ``dropped``           -- per-sample barcodes, records and UMIs removed;
* ``combined``          -- called-cell matrix of all samples by sample, with
                           ``cells`` and ``genes`` tables;
* ``qc_filtered``       -- the filtered matrix with its ``cells`` and ``genes``
                           tables and the filter parameters as JSON;
* ``exchange``          -- per sample folder, matrix.mtx / barcodes.tsv /
                           features.tsv text of the called cells.

The other writers cover the annotation (filtered lines, log, transcript
map), delivered matrix files (dimension check, long matrix, inner
concatenation), coordinate-sorted alignments and marker tables.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.operators import counting, ingest, reads
from cellforge.plans.droplet import pipeline_for
from cellforge.session import cut_lineage, load_table
from cellforge.sources.sinks import write_params, write_table, write_text_files


class SampleSheetError(ValueError):
    """The sample sheet breaks at least one input rule."""


def check_sample_sheet(sheet: DataFrame, out_dir: str) -> None:
    """Write the error rows of ``sheet`` beside the run and stop when there is any."""
    errors = ingest.validate_sample_sheet(sheet)
    write_table(errors, f"{out_dir}/sheet_errors")
    n = errors.sparkSession.read.parquet(f"{out_dir}/sheet_errors").count()
    if n:
        raise SampleSheetError(f"{n} sample sheet errors, listed in {out_dir}/sheet_errors")


def write_droplet_outputs(spark: SparkSession, data_dir: str, out_dir: str, check_sheet: bool = True) -> None:
    p = pipeline_for(spark, data_dir)
    if check_sheet:
        check_sample_sheet(p.table("sample_sheet"), out_dir)
    cells = p.cells
    raw = p.counts.withColumn("matrix_type", F.lit("raw"))
    called = p.counts.join(cells.select("sample", "barcode"), ["sample", "barcode"], "left_semi").withColumn(
        "matrix_type", F.lit("filtered")
    )
    write_table(raw.unionByName(called), f"{out_dir}/matrix", ["sample", "matrix_type"])
    resolved = counting.resolve_umis(p.records, p.corrections)
    write_table(counting.dropped_counts(p.records, p.corrections, resolved), f"{out_dir}/dropped")

    write_table(p.x, f"{out_dir}/combined/matrix", ["sample"])
    write_table(p.cell_metrics, f"{out_dir}/combined/cells", ["sample"])
    write_table(p.x.select("gene_key").distinct().join(p.flags, "gene_key", "left"), f"{out_dir}/combined/genes")

    write_table(p.filtered, f"{out_dir}/qc_filtered/matrix", ["sample"])
    write_table(p.filtered_metrics, f"{out_dir}/qc_filtered/cells", ["sample"])
    write_table(p.filtered.select("sample", "gene_key").distinct(), f"{out_dir}/qc_filtered/genes", ["sample"])
    write_params(spark, asdict(p.filter_params), f"{out_dir}/qc_filtered/params")

    lines = ingest.export_count_matrix(p.counts, cells, p.features)
    write_text_files(lines, f"{out_dir}/exchange", ["sample", "file_name"])


class MatrixDimensionError(ValueError):
    """A delivered matrix disagrees with its own dimension line."""


def write_annotation_outputs(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Annotation lines on genome contigs with a log of kept and total lines, and the transcript map."""
    gene_models = load_table(spark, data_dir, "gene_models")
    kept, log, empty = ingest.filter_gene_models_by_genome(gene_models, load_table(spark, data_dir, "genome_contigs"))
    write_table(kept, f"{out_dir}/annotation/gene_models")
    write_table(log, f"{out_dir}/annotation/log")
    write_table(empty, f"{out_dir}/annotation/contigs_without_lines")
    write_table(ingest.transcript_to_gene(gene_models), f"{out_dir}/annotation/transcript_to_gene")


def write_delivered_matrices(spark: SparkSession, data_dir: str, out_dir: str, strict: bool = True) -> None:
    """Parse delivered matrix files after checking them against their dimension lines.

    Writes the check, the long matrix by sample and the inner concatenation
    of the filtered matrices with its cell and gene tables.  With ``strict``
    an inconsistent matrix stops the run after the check is written.
    """
    long, check = ingest.parse_count_matrices(load_table(spark, data_dir, "mtx_lines"))
    write_table(check, f"{out_dir}/delivered/check")
    bad = spark.read.parquet(f"{out_dir}/delivered/check").where(~F.coalesce("consistent", F.lit(False))).count()
    if strict and bad:
        raise MatrixDimensionError(f"{bad} matrices disagree with their dimension line, see {out_dir}/delivered/check")
    write_table(long, f"{out_dir}/delivered/matrix", ["sample"])
    inner = ingest.concat_samples_inner(long)
    write_table(inner, f"{out_dir}/inner/matrix", ["sample"])
    write_table(inner.select("cell_id", "sample").distinct(), f"{out_dir}/inner/cells", ["sample"])
    write_table(inner.select("gene_ref").distinct(), f"{out_dir}/inner/genes")


def write_velocity_matrices(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """The spliced and the unspliced count matrix as two tables, each by sample."""
    from cellforge.plans import jobs

    counts = cut_lineage(jobs.spliced_unspliced_counts(spark, data_dir), "velocity")
    for name in ("spliced", "unspliced"):
        matrix = counts.where(F.col(name) > 0).select("sample", "barcode", "gene_id", F.col(name).alias("value"))
        write_table(matrix, f"{out_dir}/velocity/{name}", ["sample"])


def write_sorted_alignments(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """One coordinate-sorted alignment table per sample folder, written as ordered range partitions."""
    ranked = reads.sort_by_coordinate(load_table(spark, data_dir, "alignments"))
    (
        ranked.repartitionByRange("sample", "ord")
        .sortWithinPartitions("sample", "ord")
        .write.mode("error")
        .partitionBy("sample")
        .parquet(f"{out_dir}/sorted_alignments")
    )


def write_marker_outputs(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Marker tables partitioned by group, each with its run parameters beside it."""
    from cellforge.plans import jobs

    for name, fn, params in [
        ("ttest", jobs.de_ttest, {"method": "t-test", "reference": "rest", "correction": "benjamini-hochberg"}),
        ("wilcoxon", jobs.de_wilcoxon, {"method": "wilcoxon", "reference": "rest", "correction": "benjamini-hochberg"}),
    ]:
        write_table(fn(spark, data_dir), f"{out_dir}/markers/{name}", ["group"])
        write_params(spark, params, f"{out_dir}/markers/{name}_params")
