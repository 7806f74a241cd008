"""Column expressions for nucleotide sequences, qualities and CIGAR strings.

Everything here is built from Spark SQL built-ins (higher-order array
functions, ``translate``, ``regexp_extract_all``) so it runs inside
whole-stage code generation without Python workers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

BASES = ("A", "C", "G", "T")


def reverse_complement(seq: Column) -> Column:
    """Reverse complement; A<->T, C<->G (case kept), other letters unchanged."""
    return F.reverse(F.translate(seq, "ACGTacgt", "TGCAtgca"))


def one_substitution_neighbours(barcode: Column) -> Column:
    """All strings at Hamming distance exactly 1 over the alphabet A, C, G, T.

    A position holding any other character (such as ``N``) yields all four
    bases, since it mismatches every base.
    """
    n = F.length(barcode)
    positions = F.sequence(F.lit(0), n - 1)
    bases = F.array(*[F.lit(b) for b in BASES])
    per_pos = F.transform(
        positions,
        lambda i: F.transform(
            F.filter(bases, lambda b: b != F.substring(barcode, i + 1, 1)),
            lambda b: F.concat(F.substring(barcode, 1, i), b, F.substring(barcode, i + 2, n)),
        ),
    )
    return F.when(n > 0, F.flatten(per_pos)).otherwise(F.array().cast("array<string>"))


def phred_scores(qual: Column, offset: int = 33) -> Column:
    """Array of base qualities (ASCII code minus ``offset``)."""
    chars = F.split(qual, "", -1)
    chars = F.filter(chars, lambda c: F.length(c) > 0)
    return F.transform(chars, lambda c: F.ascii(c) - F.lit(offset))


def mean_of(arr: Column) -> Column:
    total = F.aggregate(arr, F.lit(0).cast("long"), lambda acc, x: acc + x)
    return F.try_divide(total.cast("double"), F.size(arr).cast("double"))


def cigar_ops(cigar: Column) -> Column:
    """CIGAR as an array of ``struct(len, op)`` in string order."""
    lens = F.regexp_extract_all(cigar, F.lit(r"(\d+)([MIDNSHP=X])"), 1)
    ops = F.regexp_extract_all(cigar, F.lit(r"(\d+)([MIDNSHP=X])"), 2)
    return F.arrays_zip(F.transform(lens, lambda x: x.cast("long")).alias("len"), ops.alias("op"))


def _ref_consuming(op: Column) -> Column:
    return op.isin("M", "D", "N", "=", "X")


def cigar_blocks(cigar: Column, start: Column) -> Column:
    """Reference intervals covered by aligned bases.

    Returns ``array<struct(block_start, block_end)>`` (1-based inclusive) of
    the ``M``/``=``/``X`` operations; ``N`` (splice gap) and ``D`` advance
    the reference position without being part of a block.
    """
    ops = cigar_ops(cigar)
    init = F.struct(start.cast("long").alias("pos"), F.array().cast("array<struct<block_start:bigint,block_end:bigint>>").alias("blocks"))

    def step(acc, o):
        is_block = o["op"].isin("M", "=", "X")
        new_block = F.struct(acc["pos"].alias("block_start"), (acc["pos"] + o["len"] - 1).alias("block_end"))
        blocks = F.when(is_block, F.concat(acc["blocks"], F.array(new_block))).otherwise(acc["blocks"])
        pos = F.when(_ref_consuming(o["op"]), acc["pos"] + o["len"]).otherwise(acc["pos"])
        return F.struct(pos.alias("pos"), blocks.alias("blocks"))

    return F.aggregate(ops, init, step, lambda acc: acc["blocks"])


def cigar_junctions(cigar: Column, start: Column) -> Column:
    """Splice junctions of a CIGAR with their flanking aligned lengths.

    Returns ``array<struct(intron_start, intron_end, left, right)>``: the
    skipped reference bases of every ``N`` operation (1-based inclusive) and
    the aligned (M/=/X) base counts left and right of it in the read.
    """
    ops = cigar_ops(cigar)
    total_m = F.aggregate(
        ops, F.lit(0).cast("long"), lambda acc, o: acc + F.when(o["op"].isin("M", "=", "X"), o["len"]).otherwise(0)
    )
    jtype = "array<struct<intron_start:bigint,intron_end:bigint,left:bigint,right:bigint>>"
    init = F.struct(
        start.cast("long").alias("pos"),
        F.lit(0).cast("long").alias("m_before"),
        F.array().cast(jtype).alias("js"),
    )

    def step(acc, o):
        is_n = o["op"] == "N"
        junction = F.struct(
            acc["pos"].alias("intron_start"),
            (acc["pos"] + o["len"] - 1).alias("intron_end"),
            acc["m_before"].alias("left"),
            (total_m - acc["m_before"]).alias("right"),
        )
        js = F.when(is_n, F.concat(acc["js"], F.array(junction))).otherwise(acc["js"])
        pos = F.when(_ref_consuming(o["op"]), acc["pos"] + o["len"]).otherwise(acc["pos"])
        m_before = F.when(o["op"].isin("M", "=", "X"), acc["m_before"] + o["len"]).otherwise(acc["m_before"])
        return F.struct(pos.alias("pos"), m_before.alias("m_before"), js.alias("js"))

    return F.aggregate(ops, init, step, lambda acc: acc["js"])


def _quality_trim_udf(cutoff: int, offset: int):
    @F.pandas_udf(LongType())
    def keep_length(qual: pd.Series) -> pd.Series:
        n = len(qual)
        lengths = qual.str.len().fillna(0).to_numpy(dtype=np.int64)
        width = int(lengths.max()) if n else 0
        if width == 0:
            return pd.Series(lengths)
        flat = np.frombuffer("".join(qual.fillna("").tolist()).encode("latin-1"), dtype=np.uint8).astype(np.int64)
        rows = np.repeat(np.arange(n), lengths)
        starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
        from_3p = np.repeat(lengths, lengths) - 1 - (np.arange(flat.size) - starts)
        # step of the running sum, 3' end first; past the 5' end every read stops
        steps = np.full((n, width), -(10**9), dtype=np.int64)
        steps[rows, from_3p] = cutoff - (flat - offset)
        s = np.cumsum(steps, axis=1)
        running = np.logical_not(np.logical_or.accumulate(s < 0, axis=1))
        s = np.where(running, s, np.iinfo(np.int64).min)
        best_col = s.argmax(axis=1)
        best = s[np.arange(n), best_col]
        return pd.Series(np.where(best > 0, lengths - 1 - best_col, lengths))

    return keep_length


def quality_trim_length(qual: Column, cutoff: int, offset: int = 33) -> Column:
    """Length to keep after 3' quality trimming (running-sum rule).

    Walking from the 3' end, ``s += cutoff - q``; stop when ``s < 0``; cut at
    the position where ``s`` was largest (keep everything if it never
    exceeded 0).  Evaluated for a whole Arrow batch at once with cumulative
    sums over a (reads x positions) array.
    """
    return _quality_trim_udf(cutoff, offset)(qual)


def adapter_suffix_start(seq: Column, adapter: str) -> Column:
    """0-based start of the earliest suffix equal to ``adapter`` or a prefix of it.

    Returns the sequence length when no such suffix exists.
    """
    n = F.length(seq)
    la = len(adapter)
    lo = F.greatest(F.lit(0), n - la)
    cand = F.sequence(lo, n - 1)
    hits = F.filter(
        cand,
        lambda i: F.substring(seq, i + 1, n) == F.substring(F.lit(adapter), 1, n - i),
    )
    return F.when(n > 0, F.coalesce(F.array_min(hits), n)).otherwise(n)
