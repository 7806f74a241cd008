"""Read-level operators: FASTQ quality control, trimming and alignment summaries.

Per-base work explodes each read into (position, base, quality) rows and
aggregates them; quality quantiles come from per-(file, position) quality
histograms (qualities take few distinct values), so no group is ever sorted
whole.  Alignment blocks and splice junctions are parsed from CIGAR strings
with SQL higher-order functions.  Read-to-gene assignment is an interval
join over fixed-size genome bins.  Coverage runs use +1/-1 depth events and
a distributed prefix sum over the globally sorted events (per-contig sums
restart naturally because every contig's events sum to zero).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellforge.functions.ranking import lead_in_order, rank_within, running_sum
from cellforge.functions.sequence import (
    adapter_suffix_start,
    cigar_blocks,
    cigar_junctions,
    mean_of,
    phred_scores,
    quality_trim_length,
)

# adapter sequence read through at 3' ends of the reads of this chemistry
DEFAULT_ADAPTER = "AGGTCCGATTACGGATCA"
BARCODE_READ_LENGTH = 28
DUPLICATION_BINS = ((10, 49, "10-49"), (50, 99, "50-99"), (100, 499, "100-499"), (500, None, "500+"))


def read_histograms(reads: DataFrame, adapter: str = DEFAULT_ADAPTER[:12]) -> DataFrame:
    """Per file, how many reads have each length, GC percentage, mean quality and adapter start.

    A read counts once per metric, and not at all where it has no value: no
    A, C, G or T, no quality string of its length, or no adapter.
    """
    seq = F.upper("seq")
    size = F.length("seq")
    gc = F.regexp_count(seq, F.lit("[GC]"))
    scores = F.aggregate(phred_scores("qual"), F.lit(0).cast("long"), lambda total, q: total + q)
    at = F.instr(seq, adapter)
    metrics = {
        "length": size,
        "gc": F.floor(F.try_divide(100 * gc, F.regexp_count(seq, F.lit("[ACGT]")))),
        "quality": F.when((size == F.length("qual")) & (size > 0), F.floor(scores / size)),
        "adapter": F.when(at > 0, at),
    }
    each = F.array(*(F.struct(F.lit(name).alias("metric"), value.cast("int").alias("value")) for name, value in metrics.items()))
    return reads.select("file_name", F.inline(each)).where("value is not null").groupBy("file_name", "metric", "value").agg(F.count("*").alias("n_reads"))


def quality_by_position(reads: DataFrame) -> DataFrame:
    """Per (file, 1-based position): base count, quality mean/quartiles and base shares."""
    n = F.least(F.length("seq"), F.length("qual"))
    bases = reads.select(
        "file_name",
        F.posexplode(F.split(F.substring("seq", F.lit(1), n), "", -1)).alias("_p", "_b"),
        "qual",
    ).where(F.length("_b") > 0)
    bases = bases.select(
        "file_name",
        (F.col("_p") + 1).cast("int").alias("position"),
        F.upper("_b").alias("base"),
        (F.ascii(F.substring("qual", F.col("_p") + 1, 1)) - 33).alias("q"),
    )
    hist = bases.groupBy("file_name", "position", "q").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("file_name", "position").orderBy("q").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_cum", F.sum("c").over(w)).withColumn(
        "_n", F.sum("c").over(Window.partitionBy("file_name", "position"))
    )

    def at(p: float):
        h = F.lit(p) * (F.col("_n") - 1)
        lo = F.floor(h)
        hi = F.ceil(h)
        vlo = F.min(F.when(F.col("_cum") > lo, F.col("q")))
        vhi = F.min(F.when(F.col("_cum") > hi, F.col("q")))
        frac = F.first(h - lo)
        return vlo + frac * (vhi - vlo)

    qs = hist.groupBy("file_name", "position").agg(
        F.first("_n").alias("n_bases"),
        (F.sum(F.col("q") * F.col("c")) / F.first("_n")).alias("mean_q"),
        at(0.5).alias("median_q"),
        at(0.25).alias("q25"),
        at(0.75).alias("q75"),
    )
    comp = bases.groupBy("file_name", "position").agg(
        *[(F.count_if(F.col("base") == b) / F.count(F.lit(1))).alias(f"frac_{b.lower()}") for b in "ACGTN"]
    )
    return qs.join(comp, ["file_name", "position"]).select(
        "file_name",
        "position",
        F.col("n_bases").cast("long").alias("n_bases"),
        F.col("mean_q").cast("double").alias("mean_q"),
        F.col("median_q").cast("double").alias("median_q"),
        F.col("q25").cast("double").alias("q25"),
        F.col("q75").cast("double").alias("q75"),
        "frac_a",
        "frac_c",
        "frac_g",
        "frac_t",
        "frac_n",
    )


def file_summary(reads: DataFrame) -> DataFrame:
    """Per read file: reads, malformed records, length range, mean quality, GC and N shares."""
    good = (F.length("qual") == F.length("seq")) & F.col("header").startswith("@")
    up = F.upper("seq")
    acgt = F.length(F.regexp_replace(up, "[^ACGT]", ""))
    gc = F.length(F.regexp_replace(up, "[^GC]", ""))
    nn = F.length(F.regexp_replace(up, "[^N]", ""))
    rq = mean_of(phred_scores(F.col("qual")))
    r = reads.select("file_name", good.alias("_ok"), F.length("seq").alias("_len"), acgt.alias("_acgt"), gc.alias("_gc"), nn.alias("_n"), rq.alias("_rq"))
    return r.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("long").alias("n_reads"),
        F.count_if(~F.col("_ok")).cast("long").alias("malformed"),
        F.min("_len").cast("int").alias("min_len"),
        F.max("_len").cast("int").alias("max_len"),
        F.avg(F.when(F.col("_ok"), F.col("_rq"))).alias("mean_read_q"),
        F.try_divide(F.sum("_gc").cast("double"), F.sum("_acgt").cast("double")).alias("gc"),
        F.try_divide(F.sum("_n").cast("double"), F.sum("_len").cast("double")).alias("n_share"),
        F.count_if(F.col("_ok") & (F.col("_rq") < 20)).cast("long").alias("low_q_reads"),
    )


def overrepresented(reads: DataFrame, min_share: float = 0.001) -> DataFrame:
    per_seq = reads.groupBy("file_name", "seq").agg(F.count(F.lit(1)).alias("n"))
    tot = reads.groupBy("file_name").agg(F.count(F.lit(1)).alias("_t"))
    return (
        per_seq.join(tot, "file_name")
        .withColumn("share", F.col("n") / F.col("_t"))
        .where(F.col("share") >= min_share)
        .select("file_name", "seq", F.col("n").cast("long").alias("n"), "share")
    )


def duplication_levels(reads: DataFrame) -> DataFrame:
    per_seq = reads.groupBy("file_name", "seq").agg(F.count(F.lit(1)).alias("copies"))
    level = F.when(F.col("copies") < 10, F.col("copies").cast("string"))
    for lo, hi, name in DUPLICATION_BINS:
        cond = (F.col("copies") >= lo) & (F.col("copies") <= hi) if hi is not None else (F.col("copies") >= lo)
        level = level.when(cond, F.lit(name))
    tot = reads.groupBy("file_name").agg(F.count(F.lit(1)).alias("_t"))
    out = per_seq.withColumn("level", level).groupBy("file_name", "level").agg(
        F.count(F.lit(1)).cast("long").alias("n_sequences"), F.sum("copies").cast("long").alias("n_reads")
    )
    return out.join(tot, "file_name").select(
        "file_name", "level", "n_sequences", "n_reads", (F.col("n_reads") / F.col("_t")).alias("share_reads")
    )


def trim_reads(
    reads: DataFrame,
    q: int = 20,
    adapter: str = DEFAULT_ADAPTER,
    min_len: int = 20,
    barcode_read_length: int = BARCODE_READ_LENGTH,
) -> DataFrame:
    """3' quality trim (running-sum rule) then 3' adapter trim; keep pairs with both mates long enough.

    Barcode reads (mate 1 of exactly ``barcode_read_length`` bases) carry
    barcode and UMI and are not quality-trimmed.
    """
    ok = reads.where(F.length("qual") == F.length("seq"))
    is_barcode_read = (F.col("mate") == 1) & (F.length("seq") == barcode_read_length)
    keep_q = F.when(is_barcode_read, F.length("seq").cast("long")).otherwise(quality_trim_length(F.col("qual"), q))
    t = ok.withColumn("_k", keep_q).withColumn("_seq1", F.substring("seq", F.lit(1), F.col("_k").cast("int")))
    t = t.withColumn("_a", adapter_suffix_start(F.col("_seq1"), adapter))
    t = t.select(
        "read_key",
        "mate",
        "file_name",
        F.substring("_seq1", F.lit(1), F.col("_a")).alias("seq"),
        F.substring("qual", F.lit(1), F.col("_a")).alias("qual"),
        (F.length("seq") - F.col("_a")).alias("trimmed_bases"),
    )
    # a pair holds at most a few records, so a window keyed by read_key is small
    pair = Window.partitionBy("read_key")
    t = (
        t.withColumn("_m1", F.max((F.col("mate") == 1).cast("int")).over(pair))
        .withColumn("_m2", F.max((F.col("mate") == 2).cast("int")).over(pair))
        .withColumn("_minlen", F.min(F.length("seq")).over(pair))
    )
    return t.where((F.col("_m1") == 1) & (F.col("_m2") == 1) & (F.col("_minlen") >= min_len)).drop("_m1", "_m2", "_minlen")


def trim_report(reads: DataFrame, trimmed: DataFrame) -> DataFrame:
    """Per file: trimmed bases and records lost (malformed or in dropped pairs)."""
    seen = reads.groupBy("file_name").agg(F.count(F.lit(1)).alias("records"), F.sum(F.length("seq")).alias("bases"))
    kept = trimmed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("kept_records"), F.sum("trimmed_bases").alias("trimmed_bases")
    )
    return seen.join(kept, "file_name", "left").select(
        "file_name",
        "records",
        F.coalesce("kept_records", F.lit(0)).alias("kept_records"),
        (F.col("records") - F.coalesce("kept_records", F.lit(0))).alias("dropped_records"),
        F.coalesce("trimmed_bases", F.lit(0)).alias("trimmed_bases_in_kept"),
    )


def _attr(attrs, key: str):
    """First value of ``key "value"`` in a GTF attribute string."""
    return F.regexp_extract(attrs, rf'(?:^|;)\s*{key} "([^"]*)"', 1)


def gtf_lines(gene_models: DataFrame) -> DataFrame:
    """Annotation lines without comment lines."""
    return gene_models.where(~F.col("seqname").startswith("#"))


def gene_intervals(gene_models: DataFrame, mode: str) -> DataFrame:
    """(seqname, start_pos, end_pos, gene_id) of exons ('exon') or gene lines ('gene_body')."""
    feature = "exon" if mode == "exon" else "gene"
    g = gtf_lines(gene_models).where(F.col("feature") == feature)
    gid = _attr(F.col("attributes"), "gene_id")
    return g.select("seqname", "start_pos", "end_pos", F.when(gid != "", gid).alias("gene_id")).where(
        F.col("gene_id").isNotNull()
    ).distinct()


def _bins(start, end, size: int):
    return F.sequence(F.floor(start / size).cast("long"), F.floor(end / size).cast("long"))


def assign_reads_to_genes(alignments: DataFrame, gene_models: DataFrame, modes=("exon", "gene_body"), bin_size: int = 100_000) -> DataFrame:
    """Uniquely aligned reads overlapping exactly one gene, per mode."""
    aln = alignments.where(F.col("n_hits") == 1).select(
        "read_key", "sample", "seqname", "start_pos", "cigar"
    ).distinct()
    blocks = aln.select(
        "read_key", "sample", "seqname", F.explode(cigar_blocks(F.col("cigar"), F.col("start_pos"))).alias("_b")
    ).select("read_key", "sample", "seqname", F.col("_b.block_start").alias("bs"), F.col("_b.block_end").alias("be"))
    blocks = blocks.withColumn("_bin", F.explode(_bins(F.col("bs"), F.col("be"), bin_size)))
    out = None
    for mode in modes:
        iv = gene_intervals(gene_models, mode).withColumn("_bin", F.explode(_bins(F.col("start_pos"), F.col("end_pos"), bin_size)))
        hit = blocks.join(iv, ["seqname", "_bin"]).where((F.col("bs") <= F.col("end_pos")) & (F.col("be") >= F.col("start_pos")))
        # one row per read: a read key seen in several samples keeps the smallest sample name
        genes = hit.groupBy("read_key").agg(
            F.countDistinct("gene_id").alias("_ng"), F.min("gene_id").alias("gene_id"), F.min("sample").alias("sample")
        ).where(F.col("_ng") == 1)
        part = genes.select("read_key", F.lit(mode).alias("mode"), "sample", "gene_id")
        out = part if out is None else out.unionByName(part)
    return out


def unmapped_reads(reads: DataFrame, alignments: DataFrame) -> DataFrame:
    mapped = alignments.select("read_key").distinct()
    return reads.join(mapped, "read_key", "left_anti").select(
        "read_key", "mate", "sample", "file_name", "header", "seq", "qual"
    )


def coverage_runs(alignments: DataFrame) -> DataFrame:
    """Maximal runs of equal positive depth per (sample, contig)."""
    blocks = alignments.select(
        "sample", "seqname", F.explode(cigar_blocks(F.col("cigar"), F.col("start_pos"))).alias("_b")
    )
    events = blocks.select(
        "sample",
        "seqname",
        F.explode(
            F.array(
                F.struct(F.col("_b.block_start").alias("pos"), F.lit(1).cast("long").alias("d")),
                F.struct((F.col("_b.block_end") + 1).alias("pos"), F.lit(-1).cast("long").alias("d")),
            )
        ).alias("_e"),
    ).select("sample", "seqname", F.col("_e.pos").alias("pos"), F.col("_e.d").alias("d"))
    delta = events.groupBy("sample", "seqname", "pos").agg(F.sum("d").alias("d")).where(F.col("d") != 0)
    depth = running_sum(delta, ["sample", "seqname", "pos"], "d", "depth")
    nxt = lead_in_order(depth, ["sample", "seqname", "pos"], ["sample", "seqname", "pos"])
    runs = nxt.where(
        (F.col("depth") > 0) & (F.col("sample_next") == F.col("sample")) & (F.col("seqname_next") == F.col("seqname"))
    )
    return runs.select(
        "sample",
        "seqname",
        F.col("pos").alias("start_pos"),
        (F.col("pos_next") - 1).alias("end_pos"),
        F.col("depth").cast("long").alias("depth"),
    )


def splice_junctions(alignments: DataFrame) -> DataFrame:
    js = alignments.select(
        "read_key", "sample", "seqname", "n_hits", F.explode(cigar_junctions(F.col("cigar"), F.col("start_pos"))).alias("_j")
    )
    js = js.select(
        "read_key",
        "sample",
        "seqname",
        "n_hits",
        F.col("_j.intron_start").alias("intron_start"),
        F.col("_j.intron_end").alias("intron_end"),
        F.least(F.col("_j.left"), F.col("_j.right")).alias("_oh"),
    )
    return js.groupBy("sample", "seqname", "intron_start", "intron_end").agg(
        F.countDistinct(F.when(F.col("n_hits") == 1, F.col("read_key"))).cast("long").alias("unique_reads"),
        F.countDistinct(F.when(F.col("n_hits") > 1, F.col("read_key"))).cast("long").alias("multi_reads"),
        F.max("_oh").cast("int").alias("max_overhang"),
    )


def sort_by_coordinate(alignments: DataFrame) -> DataFrame:
    """Alignments with their 1-based position in each sample's coordinate order."""
    order = ["seqname", "start_pos", "end_pos", "read_key", "cigar"]
    ranked = rank_within(alignments, ["sample"], order, "ord")
    return ranked.select(
        "sample", "ord", "read_key", "seqname", "start_pos", "end_pos", "strand", "cigar", "mapq", "n_hits"
    )


def count_plate_reads(assigned: DataFrame, plate_sheet: DataFrame) -> DataFrame:
    plates = plate_sheet.groupBy(F.col("sample_id").alias("sample")).agg(F.min("sample_plate").alias("plate"))
    exon = assigned.where(F.col("mode") == "exon").join(plates, "sample")
    return exon.groupBy("sample", "plate", "gene_id").agg(F.countDistinct("read_key").cast("long").alias("n_reads"))
