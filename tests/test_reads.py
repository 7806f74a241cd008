"""Read trimming against a plain-Python version of the same rules, record by record."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from cellforge.operators import reads

ADAPTER = "AGGTCCGATTACGGATCA"


def _quality_keep(qual: str, cutoff: int = 20) -> int:
    s, best, keep = 0, 0, len(qual)
    for i in range(len(qual) - 1, -1, -1):
        s += cutoff - (ord(qual[i]) - 33)
        if s < 0:
            break
        if s > best:
            best, keep = s, i
    return keep


def _adapter_start(seq: str) -> int:
    n = len(seq)
    for i in range(max(0, n - len(ADAPTER)), n):
        if seq[i:] == ADAPTER[: n - i]:
            return i
    return n


def brute_force_trim(df: pd.DataFrame, min_len: int = 20) -> set:
    out = {}
    for r in df.itertuples(index=False):
        if len(r.qual) != len(r.seq):
            continue
        keep = len(r.seq) if (r.mate == 1 and len(r.seq) == 28) else _quality_keep(r.qual)
        seq, qual = r.seq[:keep], r.qual[:keep]
        a = _adapter_start(seq)
        out.setdefault(r.read_key, []).append((r.read_key, int(r.mate), r.file_name, seq[:a], qual[:a]))
    kept = set()
    for recs in out.values():
        mates = {m for _, m, *_ in recs}
        if {1, 2} <= mates and min(len(s) for *_, s, _ in recs) >= min_len:
            kept.update(recs)
    return kept


def test_quality_rule_on_made_up_reads(spark):
    # made-up records: a clean read, a read with a low-quality tail, a read ending in adapter
    rows = [
        (1, 2, "f", "ACGT" * 10, "I" * 40),
        (2, 2, "f", "ACGT" * 10, "I" * 30 + "#" * 10),
        (3, 2, "f", "C" * 30 + ADAPTER[:7], "I" * 37),
    ]
    df = spark.createDataFrame(rows, "read_key long, mate int, file_name string, seq string, qual string")
    keep = {r["read_key"]: len(r["seq"]) for r in _trim_single(spark, df).collect()}
    assert keep == {1: 40, 2: 30, 3: 30}


def _trim_single(spark, df):
    from pyspark.sql import functions as F

    from cellforge.functions.sequence import adapter_suffix_start, quality_trim_length

    k = quality_trim_length(F.col("qual"), 20)
    t = df.withColumn("seq", F.substring("seq", F.lit(1), k.cast("int")))
    return t.withColumn("seq", F.substring("seq", F.lit(1), adapter_suffix_start(F.col("seq"), ADAPTER)))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_trim_reads_matches_brute_force(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    table = spark.read.parquet(f"{data_dir}/fastq_records.parquet")
    got = {tuple(r) for r in reads.trim_reads(table).select("read_key", "mate", "file_name", "seq", "qual").collect()}
    expected = brute_force_trim(pd.read_parquet(f"{data_dir}/fastq_records.parquet"))
    assert got == expected
