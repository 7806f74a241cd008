"""Operators on small hand-built tables, including odd rows (ties, N bases, repeats, empty groups)."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellforge.functions import stats
from cellforge.functions.ranking import exact_quantiles, rank_within
from cellforge.operators import counting, qc

WL = [("AAAA",), ("AAAC",), ("CCCC",), ("GGGG",), ("GGGT",)]
T0 = dt.datetime(2026, 3, 1)


def records(spark, rows):
    return spark.createDataFrame(
        [(s, b, u, g, n, 1, T0) for s, b, u, g, n in rows],
        "sample string, barcode string, umi string, gene_key long, n_reads int, lane int, ingested_at timestamp",
    )


def test_barcode_correction_statuses(spark):
    rec = records(
        spark,
        [
            ("s1", "AAAA", "U1", 1, 1),  # exact
            ("s1", "CCCA", "U1", 1, 1),  # one substitution from CCCC only
            ("s1", "AAAG", "U1", 1, 1),  # one from AAAA and from AAAC: ambiguous
            ("s1", "TTTT", "U1", 1, 1),  # nothing within one: invalid
            ("s1", "GGGN", "U1", 1, 1),  # N matches GGGG and GGGT: ambiguous
            ("s1", "CCNC", "U1", 1, 1),  # N at one place: corrected to CCCC
            ("s1", "CCNC", "U1", 1, 1),  # repeated row counts in n_records
        ],
    )
    wl = spark.createDataFrame(WL, "barcode string")
    got = {r["barcode"]: (r["corrected"], r["status"], r["n_records"]) for r in counting.correct_barcodes(rec, wl).collect()}
    assert got == {
        "AAAA": ("AAAA", "exact", 1),
        "CCCA": ("CCCC", "corrected", 1),
        "AAAG": (None, "ambiguous", 1),
        "TTTT": (None, "invalid", 1),
        "GGGN": (None, "ambiguous", 1),
        "CCNC": ("CCCC", "corrected", 2),
    }


def test_umi_resolution_drops_ties_and_counts_repeats_once(spark):
    rec = records(
        spark,
        [
            ("s1", "AAAA", "U1", 1, 3),
            ("s1", "AAAA", "U1", 2, 2),  # gene 1 wins U1
            ("s1", "AAAA", "U2", 1, 2),
            ("s1", "AAAA", "U2", 2, 2),  # tie: U2 dropped
            ("s1", "AAAA", "U3", 2, 1),
            ("s1", "AAAA", "U3", 2, 1),  # exact repeat counts once
            ("s1", "AAAC", "U3", 1, 1),
            ("s1", "CCCT", "U4", 2, 1),  # corrected into CCCC (unique neighbour)
        ],
    )
    wl = spark.createDataFrame(WL, "barcode string")
    got = {(r["barcode"], r["gene_key"]): r["umi_count"] for r in counting.count_umis(rec, wl).collect()}
    assert got == {("AAAA", 1): 1, ("AAAA", 2): 1, ("AAAC", 1): 1, ("CCCC", 2): 1}


def test_cell_calling_threshold_interpolates(spark):
    counts = spark.createDataFrame(
        [("s1", f"B{i:03d}", 1, (i + 1) * 10) for i in range(100)] + [("s2", "X", 1, 5)],
        "sample string, barcode string, gene_key long, umi_count long",
    )
    calls = {(r["sample"], r["barcode"]): r for r in counting.call_cells(counts, expected=50).collect()}
    top = sorted([(i + 1) * 10 for i in range(100)], reverse=True)[:50]
    expected_thr = float(np.quantile(top, 0.99)) / 10.0
    assert math.isclose(calls[("s1", "B000")]["threshold"], expected_thr)
    assert calls[("s1", "B099")]["is_cell"] and not calls[("s1", "B000")]["is_cell"]
    assert calls[("s2", "X")]["threshold"] == pytest.approx(0.5) and calls[("s2", "X")]["is_cell"]


def test_rank_and_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = rng.integers(0, 20, size=300).tolist()
    df = spark.createDataFrame([("a" if i % 3 else "b", float(v)) for i, v in enumerate(vals)], "g string, v double")
    q = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.9], names=["q1", "q2", "q9"]).collect()}
    for g in ["a", "b"]:
        xs = [float(v) for i, v in enumerate(vals) if ("a" if i % 3 else "b") == g]
        assert q[g]["q1"] == pytest.approx(np.quantile(xs, 0.25))
        assert q[g]["q2"] == pytest.approx(np.quantile(xs, 0.5))
        assert q[g]["q9"] == pytest.approx(np.quantile(xs, 0.9))
    ranked = rank_within(df, ["g"], [F.col("v").desc()], "r", "n").groupBy("g").agg(F.min("r"), F.max("r"), F.max("n"))
    for row in ranked.collect():
        assert row[1] == 1 and row[2] == row[3]


def test_tail_probabilities():
    # two-sided t with 10 df at t = 2.228 is 0.05; normal at 1.96 is 0.05
    assert stats.t_two_sided_p(np.array([2.228139]), np.array([10.0]))[0] == pytest.approx(0.05, abs=1e-5)
    assert stats.normal_two_sided_p(np.array([1.959964]))[0] == pytest.approx(0.05, abs=1e-6)
    assert stats.normal_upper_p(np.array([0.0]))[0] == pytest.approx(0.5)


def test_flag_genes_decoys(spark):
    feats = spark.createDataFrame(
        [(1, "MT-CO1"), (2, "RPL3"), (3, "HBB"), (4, "HBP1"), (5, None), (6, "mt-x")], "gene_key long, gene_symbol string"
    )
    got = {r["gene_key"]: (r["mt"], r["ribo"], r["hb"]) for r in qc.flag_genes(feats).collect()}
    assert got == {
        1: (True, False, False), 2: (False, True, False), 3: (False, False, True),
        4: (False, False, False), 5: (False, False, False), 6: (False, False, False),
    }
