"""The droplet pipeline as one lazily composed plan.

``DropletPipeline(spark, data_dir)`` exposes every stage of the droplet
analysis as a DataFrame property, built on first use and shared by the
later stages: records -> barcode corrections -> UMI counts -> called cells
-> combined matrix -> QC metrics -> filtered matrix -> normalised matrix ->
highly variable genes -> residuals and z-scores -> principal components.

Stages that feed several consumers are persisted (memory and disk) so a
job computes them once; iterative stages cut lineage with checkpoints.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.functions.columns import cell_id
from cellforge.operators import counting, embed, normalize, qc
from cellforge.session import cut_lineage, load_table


class DropletPipeline:
    """Lazily built stages of the droplet analysis over one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, filter_params: qc.FilterParams | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.filter_params = filter_params or qc.FilterParams()

    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, self.data_dir, name)

    @staticmethod
    def _keep(df: DataFrame) -> DataFrame:
        """Materialise a shared stage and start later plans from it (short lineage)."""
        return cut_lineage(df)

    @staticmethod
    def _cache(df: DataFrame) -> DataFrame:
        """Keep a small, cheap stage in memory without materialising it."""
        return df.persist(StorageLevel.MEMORY_AND_DISK)

    # ---- inputs -------------------------------------------------------------------------
    @cached_property
    def records(self) -> DataFrame:
        return self.table("umi_records")

    @cached_property
    def whitelist(self) -> DataFrame:
        return self.table("barcode_whitelist")

    @cached_property
    def features(self) -> DataFrame:
        return self.table("features")

    @cached_property
    def flags(self) -> DataFrame:
        return self._cache(qc.flag_genes(self.features))

    # ---- counting -----------------------------------------------------------------------
    @cached_property
    def corrections(self) -> DataFrame:
        return self._keep(counting.correct_barcodes(self.records, self.whitelist))

    @cached_property
    def counts(self) -> DataFrame:
        return self._keep(counting.count_umis(self.records, self.whitelist, self.corrections))

    @cached_property
    def ranked_barcodes(self) -> DataFrame:
        return counting.rank_barcodes(self.counts)

    @cached_property
    def calls(self) -> DataFrame:
        return self._keep(counting.call_cells(self.counts, ranked=self.ranked_barcodes))

    @cached_property
    def cells(self) -> DataFrame:
        """Called cells: (sample, barcode, cell_id)."""
        return self.calls.where("is_cell").select("sample", "barcode", cell_id("barcode", "sample").alias("cell_id"))

    @cached_property
    def x(self) -> DataFrame:
        """Combined matrix of called cells (cell_id, sample, gene_key, value)."""
        return self._keep(counting.combine_samples(self.counts, self.calls))

    # ---- QC -----------------------------------------------------------------------------
    @cached_property
    def cell_metrics(self) -> DataFrame:
        return self._keep(qc.cell_qc_metrics(self.x, self.flags))

    @cached_property
    def raw_summary(self) -> DataFrame:
        return qc.sample_qc_summary(self.x, self.cell_metrics)

    @cached_property
    def filtered(self) -> DataFrame:
        return self._keep(qc.filter_cells_and_genes(self.x, self.flags, self.filter_params))

    @cached_property
    def filtered_metrics(self) -> DataFrame:
        return self._keep(qc.cell_qc_metrics(self.filtered, self.flags))

    # ---- labels -------------------------------------------------------------------------
    @cached_property
    def labels(self) -> DataFrame:
        """Curated labels of called cells: (cell_id, sample, cell_type); one row per cell.

        Repeated label rows are copies; if a (sample, barcode) still has
        several rows the smallest non-null cell type is taken.
        """
        lab = self.table("cell_labels").groupBy("sample", "barcode").agg(F.min("cell_type").alias("cell_type"))
        return self._keep(
            lab.join(self.cells, ["sample", "barcode"]).select("cell_id", "sample", "barcode", "cell_type")
        )

    # ---- normalisation and embedding --------------------------------------------------
    @cached_property
    def norm(self) -> DataFrame:
        """Normalised filtered matrix: (cell_id, sample, gene_key, count, value)."""
        return self._keep(normalize.normalize_log(self.filtered))

    @cached_property
    def hvg(self) -> DataFrame:
        return self._keep(normalize.highly_variable_genes(self.norm))

    @cached_property
    def space(self) -> normalize.HvgSpace:
        return normalize.hvg_space(self.hvg)

    @cached_property
    def covariates(self) -> DataFrame:
        """Cells of the normalised matrix with their QC covariates on the filtered matrix."""
        cells = self.norm.select("cell_id").distinct()
        return self.filtered_metrics.join(cells, "cell_id", "left_semi").select(
            "cell_id", "sample", "total_counts", F.coalesce("pct_counts_mt", F.lit(0.0)).alias("pct_counts_mt")
        )

    @cached_property
    def selected(self) -> DataFrame:
        """Covariates and nonzero log values over the selected genes, one row per cell."""
        return self._keep(normalize.selected_entries(self.norm, self.space, self.covariates))

    @cached_property
    def residuals(self) -> normalize.GeneRows:
        return normalize.regress_out(self.selected, ["total_counts", "pct_counts_mt"], self.space)

    @cached_property
    def z_scores(self) -> normalize.GeneRows:
        """Residuals standardised per gene and clipped at 10."""
        return normalize.scale(self.selected, self.residuals, 10.0)

    @cached_property
    def pca_result(self) -> embed.PcaResult:
        return embed.pca(self.selected, self.z_scores, 50)

    @cached_property
    def embedding(self) -> DataFrame:
        """PCA scores per cell: (cell_id, vec)."""
        return cut_lineage(self.pca_result.scores)

    @cached_property
    def cell_samples(self) -> DataFrame:
        return self.covariates.select("cell_id", "sample")

    # ---- cell groups for differential expression and annotation -------------------------
    @cached_property
    def de_cells(self) -> DataFrame:
        """Labelled cells of the normalised matrix: (cell_id, group)."""
        cells = self.covariates.select("cell_id")
        return self._keep(
            self.labels.where(F.col("cell_type").isNotNull())
            .join(cells, "cell_id", "left_semi")
            .select("cell_id", F.col("cell_type").alias("group"))
        )

    @cached_property
    def de_values(self) -> DataFrame:
        return self.norm.select("cell_id", "gene_key", "value")

    @cached_property
    def norm_all(self) -> DataFrame:
        """Normalised matrix of every called cell (before QC filtering)."""
        return self._keep(normalize.normalize_log(self.x))


_PIPELINES: dict[tuple[str, str], DropletPipeline] = {}


def pipeline_for(spark: SparkSession, data_dir: str) -> DropletPipeline:
    """The pipeline of one data folder, shared by the jobs of one Spark application.

    Stage outputs are written once to the shared checkpoint folder and reused
    by later jobs on the same folder, as stage files are reused between the
    steps of a pipeline run.
    """
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"))
    if key not in _PIPELINES:
        _PIPELINES[key] = DropletPipeline(spark, data_dir)
    return _PIPELINES[key]
