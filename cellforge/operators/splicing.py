"""Spliced and unspliced UMI counts, the two matrices that RNA velocity compares.

A molecule caught before splicing still shows intron sequence.  Introns are
the parts of a gene's span that none of its exon lines covers; they come from
the annotation alone and are kept as one short list per gene, so every read is
checked once against the list of its own gene, however many reads a gene has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellforge.functions.sequence import cigar_blocks
from cellforge.operators.counting import correct_barcodes
from cellforge.operators.reads import BARCODE_READ_LENGTH, assign_reads_to_genes, gene_intervals
from cellforge.session import cut_lineage

BARCODE_LENGTH = 16
_LAST = (1 << 63) - 1


def gene_introns(gene_models: DataFrame) -> DataFrame:
    """(seqname, gene_id, introns): the stretches of a gene's lines that none of its exon lines covers."""
    placed = F.col("start_pos").isNotNull() & F.col("end_pos").isNotNull()
    spans = gene_intervals(gene_models, "gene_body").where(placed)
    exons = gene_intervals(gene_models, "exon").where(placed)
    # a last exon beyond every gene closes the gap behind the real last one
    closing = spans.select("seqname", F.lit(_LAST).alias("start_pos"), F.lit(_LAST).alias("end_pos"), "gene_id").distinct()
    before = Window.partitionBy("seqname", "gene_id").orderBy("start_pos", "end_pos").rowsBetween(Window.unboundedPreceding, -1)
    gaps = exons.unionByName(closing).select(
        "seqname", "gene_id", (F.coalesce(F.max("end_pos").over(before), F.lit(-1)) + 1).alias("gap_start"), (F.col("start_pos") - 1).alias("gap_end")
    )
    inside = gaps.join(spans, ["seqname", "gene_id"]).select(
        "seqname", "gene_id", F.greatest("gap_start", "start_pos").alias("start"), F.least("gap_end", "end_pos").alias("end")
    )
    return inside.where("start <= end").groupBy("seqname", "gene_id").agg(F.collect_set(F.struct("start", "end")).alias("introns"))


def reads_with_genes(alignments: DataFrame, gene_models: DataFrame) -> DataFrame:
    """(read_key, gene_id, intronic) of the reads that one gene claims, by its exons or else by its span."""
    assigned = assign_reads_to_genes(alignments, gene_models)
    # 'exon' comes before 'gene_body'
    gene = assigned.groupBy("read_key").agg(F.min(F.struct("mode", "gene_id")).alias("found")).select("read_key", "found.gene_id")
    placed = alignments.where("n_hits = 1").select("read_key", "seqname", cigar_blocks(F.col("cigar"), F.col("start_pos")).alias("blocks"))
    checked = placed.join(gene, "read_key").join(gene_introns(gene_models), ["seqname", "gene_id"], "left")
    meets = F.exists("blocks", lambda b: F.exists("introns", lambda i: (b["block_start"] <= i["end"]) & (i["start"] <= b["block_end"])))
    return checked.groupBy("read_key", "gene_id").agg(F.max(F.coalesce(meets, F.lit(False))).alias("intronic"))


def spliced_unspliced_counts(
    reads: DataFrame, alignments: DataFrame, gene_models: DataFrame, whitelist: DataFrame, barcode_read_length: int = BARCODE_READ_LENGTH
) -> DataFrame:
    """UMIs per cell and gene, split by whether any of their reads shows an intron.

    Columns: sample, barcode (corrected), gene_id, spliced, unspliced.  A UMI
    belongs to the gene with most of its reads and is dropped on a tie.  Reads
    without a gene or a valid barcode are left out.
    """
    is_barcode_read = (F.col("mate") == 1) & (F.length("seq") == barcode_read_length)
    tags = reads.where(is_barcode_read).groupBy("read_key").agg(F.min(F.struct("sample", "seq")).alias("tag")).select(
        "read_key", "tag.sample", F.substring("tag.seq", 1, BARCODE_LENGTH).alias("barcode"), F.substring("tag.seq", BARCODE_LENGTH + 1, barcode_read_length).alias("umi")
    )
    tagged = cut_lineage(tags.join(reads_with_genes(alignments, gene_models), "read_key"), "tagged_reads")
    valid = correct_barcodes(tagged, whitelist).where("corrected is not null").select("sample", "barcode", "corrected")
    per_gene = tagged.join(valid, ["sample", "barcode"]).groupBy("sample", "corrected", "umi", "gene_id").agg(
        F.count("*").alias("n"), F.max("intronic").alias("intronic")
    )
    # the largest and the smallest name among the genes with most reads agree only without a tie
    per_umi = per_gene.groupBy("sample", "corrected", "umi").agg(
        F.max(F.struct("n", "gene_id", "intronic")).alias("won"), F.min(F.struct((-F.col("n")).alias("n"), "gene_id")).alias("other")
    )
    return per_umi.where("won.gene_id = other.gene_id").groupBy("sample", F.col("corrected").alias("barcode"), "won.gene_id").agg(
        F.count_if(~F.col("won.intronic")).alias("spliced"), F.count_if("won.intronic").alias("unspliced")
    )
