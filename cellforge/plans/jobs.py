"""Named jobs: each takes ``(spark, data_dir)`` and returns the result DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``.  Jobs on the
droplet data share one ``DropletPipeline`` per Spark application and data
folder, so a stage (UMI counts, filtered matrix, principal components...)
is computed once per run and reused by the jobs built on it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.operators import annotate, communication, counting, de, doublets, graph, ingest, integrate, neighbors, normalize, qc, reads, report, splicing
from cellforge.plans.clustering import ClusteringStage
from cellforge.plans.communication_stage import CommunicationStage, cell_conditions
from cellforge.plans.droplet import DropletPipeline, pipeline_for
from cellforge.session import cut_lineage, load_table

# Resolution of the fine communities within which predicted labels are put to the vote.
FINE_RESOLUTION = 5.0


# ---- ingest and counting ------------------------------------------------------------------------
def flag_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mitochondrial, ribosomal and haemoglobin flags of every gene."""
    return qc.flag_genes(load_table(spark, data_dir, "features"))


def correct_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitelist correction of every observed (sample, barcode)."""
    return pipeline_for(spark, data_dir).corrections


def count_umis(spark: SparkSession, data_dir: str) -> DataFrame:
    """UMI count matrix per sample after barcode correction and UMI resolution."""
    return pipeline_for(spark, data_dir).counts


def dropped_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample: barcodes and records lost to barcode correction, UMIs lost to gene ties."""
    p = pipeline_for(spark, data_dir)
    resolved = counting.resolve_umis(p.records, p.corrections)
    return counting.dropped_counts(p.records, p.corrections, resolved)


def call_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust-maximum cell calls per (sample, barcode)."""
    return pipeline_for(spark, data_dir).calls.select("sample", "barcode", "total", "threshold", "is_cell")


def barcode_rank_knee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Knee-plot ranks on a logarithmic grid."""
    return report.knee_table(pipeline_for(spark, data_dir).calls)


def concat_samples_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Called cells of all droplet samples over the union of genes."""
    return pipeline_for(spark, data_dir).x


def quant_qc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline_for(spark, data_dir)
    return report.quant_qc_summary(p.records, p.corrections, p.counts, p.calls)


def read_count_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered matrix text files as a long nonzero table."""
    long, _ = ingest.parse_count_matrices(load_table(spark, data_dir, "mtx_lines"))
    return long


def merge_gene_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered gene tables as one, with the annotation on which all samples agree."""
    return ingest.merge_gene_tables(load_table(spark, data_dir, "mtx_lines"))


def concat_samples_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    long, _ = ingest.parse_count_matrices(load_table(spark, data_dir, "mtx_lines"))
    return ingest.concat_samples_inner(long)


def join_cell_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline_for(spark, data_dir)
    return ingest.join_cell_metadata(p.cells, load_table(spark, data_dir, "sample_sheet"))


def export_count_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline_for(spark, data_dir)
    return ingest.export_count_matrix(p.counts, p.cells, p.features)


def validate_sample_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.validate_sample_sheet(load_table(spark, data_dir, "sample_sheet"))


def group_sample_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.group_sample_runs(load_table(spark, data_dir, "sample_sheet"))


def build_plate_samplesheet(spark: SparkSession, data_dir: str) -> DataFrame:
    files = load_table(spark, data_dir, "fastq_records").select("file_name")
    return ingest.build_plate_samplesheet(load_table(spark, data_dir, "plate_sheet"), files)


def filter_gene_models_by_genome(spark: SparkSession, data_dir: str) -> DataFrame:
    kept, _, _ = ingest.filter_gene_models_by_genome(
        load_table(spark, data_dir, "gene_models"), load_table(spark, data_dir, "genome_contigs")
    )
    return kept


def transcript_to_gene(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.transcript_to_gene(load_table(spark, data_dir, "gene_models"))


def extract_transcript_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.extract_transcript_sequences(
        load_table(spark, data_dir, "gene_models"), load_table(spark, data_dir, "genome_contigs")
    )


# ---- quality control ----------------------------------------------------------------------------
def cell_qc_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline_for(spark, data_dir).cell_metrics


def top_gene_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return qc.top_gene_share(pipeline_for(spark, data_dir).x)


def gene_qc_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return qc.gene_qc_metrics(pipeline_for(spark, data_dir).x)


def sample_qc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline_for(spark, data_dir).raw_summary


def filter_cells_and_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline_for(spark, data_dir).filtered


def filter_step_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each step of cell and gene filtering leaves of every sample."""
    p = pipeline_for(spark, data_dir)
    return qc.filter_step_report(p.x, p.flags, p.filter_params)


def filtered_sample_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline_for(spark, data_dir)
    return qc.filtered_sample_summary(p.raw_summary, p.filtered, p.flags)


def qc_distribution_table(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline_for(spark, data_dir)
    return report.qc_distribution({"raw": p.cell_metrics, "filtered": p.filtered_metrics})


def approx_cell_qc_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.approx_qc_distribution(pipeline_for(spark, data_dir).cell_metrics)


def qc_scatter_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.qc_scatter_bins(pipeline_for(spark, data_dir).cell_metrics)


def multi_sample_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline_for(spark, data_dir)
    quant = quant_qc_summary(spark, data_dir)
    return report.multi_sample_metrics(
        load_table(spark, data_dir, "sample_sheet"), load_table(spark, data_dir, "fastq_records"), p.records, quant, p.raw_summary
    )


# ---- normalisation and embedding ----------------------------------------------------------------
def normalize_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline_for(spark, data_dir).norm.select("cell_id", "gene_key", "count", "value")


def highly_variable_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline_for(spark, data_dir).hvg


def top_variable_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 genes that are most variable in most samples."""
    return normalize.top_variable_genes(pipeline_for(spark, data_dir).norm)


def poisson_gene_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.poisson_gene_selection(pipeline_for(spark, data_dir).filtered)


def regress_out_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline_for(spark, data_dir)
    return p.space.explode(p.residuals.dense(p.selected, "r"), "r", "residual")


def scale_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline_for(spark, data_dir)
    return p.space.explode(p.z_scores.dense(p.selected, "z"), "z", "z")


def pca_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline_for(spark, data_dir).embedding


def knn_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graphs(spark, data_dir).knn


def approx_knn_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline_for(spark, data_dir)
    g = neighbors.knn_graph(p.embedding, 15, exact=False, cap=_search_cap(p))
    return g.select("cell_id", "neighbor_id", "distance")


def umap_graph_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graphs(spark, data_dir).weights


def bbknn_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline_for(spark, data_dir)
    return neighbors.batch_balanced_knn(p.embedding, p.cell_samples, k=3)


def mutual_nn_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline_for(spark, data_dir)
    return neighbors.mutual_nn_pairs(p.embedding, p.cell_samples, k=20)


def harmony_integration(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline_for(spark, data_dir)
    return integrate.harmony(p.embedding, p.cell_samples)


def mnn_batch_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline_for(spark, data_dir)
    pairs = cut_lineage(neighbors.mutual_nn_pairs(p.embedding, p.cell_samples, k=20), "mnn_pairs")
    return integrate.mnn_correct(p.embedding, p.cell_samples, pairs)


def leiden_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graphs(spark, data_dir).clusters


def embed_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _graphs(spark, data_dir)
    return graph.layout_2d(pipeline_for(spark, data_dir).embedding, g.weights)


def doublet_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline_for(spark, data_dir)
    return doublets.doublet_scores(p.norm)


def cluster_singlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells that are no doublets, with their corrected components and clusters at four resolutions."""
    return _cached(ClusteringStage, spark, data_dir).clustered


def group_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline_for(spark, data_dir)
    groups = p.labels.where(F.col("cell_type").isNotNull()).select("cell_id", F.col("cell_type").alias("group"))
    return annotate.group_distance(p.embedding, groups)


def celltype_dendrogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree of cell types by similarity, join by join."""
    return annotate.group_dendrogram(group_distance(spark, data_dir))


def cluster_batch_proportions(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline_for(spark, data_dir)
    cells = p.labels.select("sample", F.coalesce("cell_type", F.lit("unlabelled")).alias("group"))
    return annotate.cluster_batch_proportions(cells)


# ---- annotation ---------------------------------------------------------------------------------
def train_celltype_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _annotation(spark, data_dir).model.coefficient_table(spark)


def annotate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return _annotation(spark, data_dir).predictions


def label_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline_for(spark, data_dir)
    labels = p.labels.select("cell_id", F.col("cell_type").alias("label"))
    return annotate.label_transfer(p.embedding, labels)


def majority_voting(spark: SparkSession, data_dir: str) -> DataFrame:
    fine = graph.community_labels(_graphs(spark, data_dir).weights, resolutions=[FINE_RESOLUTION])
    return annotate.majority_voting(fine, _annotation(spark, data_dir).predictions)


# ---- differential expression ---------------------------------------------------------------------
def de_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _de(spark, data_dir).ttest


def de_ttest_overestimated_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline_for(spark, data_dir)
    return de.ttest_vs_rest(p.de_values, p.de_cells, overestimate_var=True)


def de_wilcoxon(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline_for(spark, data_dir)
    return de.wilcoxon_vs_rest(p.de_values, p.de_cells)


def de_conditions_within_celltype(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline_for(spark, data_dir)
    cells = p.de_cells.join(cell_conditions(p), "cell_id")
    cells = cells.select("cell_id", F.col("group").alias("subset"), F.col("cond").alias("group"))
    return de.ttest_vs_reference(p.de_values, cells, "CONTROL")


def de_conditions_all_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genes that differ between each condition and the control condition over all cells."""
    p = pipeline_for(spark, data_dir)
    cells = p.covariates.select("cell_id").join(cell_conditions(p), "cell_id")
    cells = cells.select("cell_id", F.lit("all").alias("subset"), F.col("cond").alias("group"))
    return de.ttest_vs_reference(p.de_values, cells, "CONTROL").drop("subset")


def markers_within_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marker genes of each cell type against the others, separately within every condition."""
    p = pipeline_for(spark, data_dir)
    cells = p.de_cells.join(cell_conditions(p), "cell_id").withColumnRenamed("cond", "subset")
    return de.ttest_within_subsets(p.de_values, cells).withColumnRenamed("subset", "condition").drop("reference")


def de_group_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell type against every other one, gene by gene."""
    p = pipeline_for(spark, data_dir)
    return de.compare_group_pairs(p.norm, p.de_cells)


def fastq_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads per file by length, GC percentage, mean quality and adapter start."""
    return reads.read_histograms(load_table(spark, data_dir, "fastq_records"))


def de_logreg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genes ranked per cell type by their multinomial logistic-regression coefficient."""
    from pyspark.sql import Window

    coef = _annotation(spark, data_dir).model.coefficient_table(spark)
    w = Window.partitionBy("group").orderBy(F.col("score").desc(), F.col("gene_key"))
    return coef.select(F.col("label").alias("group"), "gene_key", F.col("coef").alias("score")).withColumn(
        "rank", F.row_number().over(w)
    )


def de_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline_for(spark, data_dir)
    genes = normalize.poisson_gene_selection(p.filtered)
    counts = p.norm.select("cell_id", "gene_key", "count")
    return de.bayes_vs_rest(counts, p.de_cells, genes)


def top_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _de(spark, data_dir).markers


def dotplot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline_for(spark, data_dir)
    cells = p.de_cells.join(_de(spark, data_dir).tested_groups, "group", "left_semi")
    return de.dotplot_table(p.de_values, cells, _de(spark, data_dir).markers)


def heatmap_table(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline_for(spark, data_dir)
    return de.heatmap_table(p.de_values, p.de_cells, _de(spark, data_dir).markers)


# ---- communication --------------------------------------------------------------------------------
def group_trimean_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    return _comm(spark, data_dir).trimeans


def overexpressed_signaling_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _comm(spark, data_dir).over_genes


def overexpressed_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _comm(spark, data_dir).over_pairs


def communication_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    return _comm(spark, data_dir).prob


def communication_pvalue(spark: SparkSession, data_dir: str) -> DataFrame:
    return _comm(spark, data_dir).net


def significant_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return communication.significant_links(_comm(spark, data_dir).net)


def aggregate_network(spark: SparkSession, data_dir: str) -> DataFrame:
    return communication.aggregate_network(communication.significant_links(_comm(spark, data_dir).net))


def pathway_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return communication.pathway_roles(communication.significant_links(_comm(spark, data_dir).net))


def communication_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communication links of every condition, each worked out on its own cells."""
    return _cached(CommunicationStage, spark, data_dir).network


def lr_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return communication.lr_contribution(_comm(spark, data_dir).prob)


# ---- reads ----------------------------------------------------------------------------------------
def fastq_quality_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return reads.quality_by_position(load_table(spark, data_dir, "fastq_records"))


def fastq_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reads.file_summary(load_table(spark, data_dir, "fastq_records"))


def fastq_overrepresented(spark: SparkSession, data_dir: str) -> DataFrame:
    return reads.overrepresented(load_table(spark, data_dir, "fastq_records"))


def fastq_duplication_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return reads.duplication_levels(load_table(spark, data_dir, "fastq_records"))


def trim_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    return reads.trim_reads(load_table(spark, data_dir, "fastq_records")).drop("trimmed_bases")


def trim_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per read file: records kept and dropped by trimming, and bases cut from the kept records."""
    raw = load_table(spark, data_dir, "fastq_records")
    return reads.trim_report(raw, reads.trim_reads(raw))


def assign_reads_to_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reads.assign_reads_to_genes(load_table(spark, data_dir, "alignments"), load_table(spark, data_dir, "gene_models"))


def unmapped_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    return reads.unmapped_reads(load_table(spark, data_dir, "fastq_records"), load_table(spark, data_dir, "alignments"))


def coverage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reads.coverage_runs(load_table(spark, data_dir, "alignments"))


def splice_junctions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reads.splice_junctions(load_table(spark, data_dir, "alignments"))


def sort_alignments_by_coordinate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reads.sort_by_coordinate(load_table(spark, data_dir, "alignments"))


def count_plate_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    assigned = reads.assign_reads_to_genes(
        load_table(spark, data_dir, "alignments"), load_table(spark, data_dir, "gene_models"), modes=("exon",)
    )
    return reads.count_plate_reads(assigned, load_table(spark, data_dir, "plate_sheet"))


def spliced_unspliced_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spliced and unspliced UMIs per cell and gene, from droplet reads and their alignments."""
    return splicing.spliced_unspliced_counts(*(load_table(spark, data_dir, t) for t in ("fastq_records", "alignments", "gene_models", "barcode_whitelist")))


# ---- shared derived stages --------------------------------------------------------------------------
def _search_cap(p: DropletPipeline) -> int:
    return 2000


class _Graphs:
    def __init__(self, p: DropletPipeline):
        self.p = p

    @cached_property
    def knn(self) -> DataFrame:
        from cellforge.session import cut_lineage

        return cut_lineage(neighbors.knn_graph(self.p.embedding, 15), "knn")

    @cached_property
    def weights(self) -> DataFrame:
        from cellforge.session import cut_lineage

        return cut_lineage(graph.umap_weights(self.knn), "weights")

    @cached_property
    def clusters(self) -> DataFrame:
        return cut_lineage(graph.community_labels(self.weights), "clusters")


class _Annotation:
    def __init__(self, p: DropletPipeline):
        self.p = p

    @cached_property
    def model(self) -> annotate.ClassifierModel:
        p = self.p
        labels = p.labels.select("cell_id", F.col("cell_type").alias("label"))
        train, _ = annotate.holdout_split(labels)
        return annotate.train_classifier(p.norm_all, train)

    @cached_property
    def predictions(self) -> DataFrame:
        from cellforge.session import cut_lineage

        return cut_lineage(annotate.predict(self.p.norm_all, self.model), "predictions")

    def holdout_accuracy(self) -> float:
        labels = self.p.labels.where(F.col("cell_type").isNotNull()).select("cell_id", "cell_type")
        _, held = annotate.holdout_split(labels)
        j = held.join(self.predictions, "cell_id")
        return j.agg(F.avg((F.col("predicted_label") == F.col("cell_type")).cast("double"))).collect()[0][0] or 0.0


class _DE:
    def __init__(self, p: DropletPipeline):
        self.p = p

    @cached_property
    def ttest(self) -> DataFrame:
        from cellforge.session import cut_lineage

        return cut_lineage(de.ttest_vs_rest(self.p.de_values, self.p.de_cells), "de_ttest")

    @cached_property
    def tested_groups(self) -> DataFrame:
        return self.p.de_cells.groupBy("group").count().where("count >= 2").select("group")

    @cached_property
    def markers(self) -> DataFrame:
        feats = self.p.features.select("gene_key", F.coalesce("gene_symbol", "gene_ref").alias("gene_symbol"))
        return de.top_markers(self.ttest, feats)


class _Comm:
    def __init__(self, p: DropletPipeline):
        self.p = p
        self.lr = p.table("lr_pairs")

    @cached_property
    def genes(self) -> DataFrame:
        return communication.signalling_genes(self.lr, self.p.features)

    @cached_property
    def trimeans(self) -> DataFrame:
        from cellforge.session import cut_lineage

        return cut_lineage(communication.group_trimean(self.p.de_values, self.p.de_cells, self.genes), "trimean")

    @cached_property
    def over_genes(self) -> DataFrame:
        return communication.overexpressed_genes(self.p.de_values, self.p.de_cells, self.genes)

    @cached_property
    def over_pairs(self) -> DataFrame:
        return communication.overexpressed_interactions(self.lr, self.over_genes, self.p.features)

    @cached_property
    def prob(self) -> DataFrame:
        from cellforge.session import cut_lineage

        return cut_lineage(communication.communication_probability(self.trimeans, self.over_pairs, self.lr, self.p.features), "prob")

    @cached_property
    def net(self) -> DataFrame:
        from cellforge.session import cut_lineage

        net = communication.permutation_pvalues(
            self.p.de_values, self.p.de_cells, self.genes, self.prob, self.over_pairs, self.lr, self.p.features, n_perm=100
        )
        return cut_lineage(net, "comm_net")


def _cached(kind, spark, data_dir):
    p = pipeline_for(spark, data_dir)
    attr = f"_derived_{kind.__name__}"
    if not hasattr(p, attr):
        setattr(p, attr, kind(p))
    return getattr(p, attr)


def _graphs(spark, data_dir) -> _Graphs:
    return _cached(_Graphs, spark, data_dir)


def _annotation(spark, data_dir) -> _Annotation:
    return _cached(_Annotation, spark, data_dir)


def _de(spark, data_dir) -> _DE:
    return _cached(_DE, spark, data_dir)


def _comm(spark, data_dir) -> _Comm:
    return _cached(_Comm, spark, data_dir)
