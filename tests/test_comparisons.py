"""Group comparisons, read histograms and sheet rules on small rows made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from cellforge.operators import de, qc, reads
from cellforge.sources.readers import read_fasta


@pytest.fixture(scope="module")
def matrix(spark):
    """Counts of 5 genes in 60 cells of 3 groups under 2 conditions; one group has a single cell in the second."""
    rng = np.random.default_rng(1)
    counts = rng.poisson(1.2, (60, 5))
    cells = [(f"c{i}", "one" if i < 30 or i == 59 else "two", "abc"[i % 3] if i < 30 or i == 59 else "ab"[i % 2]) for i in range(60)]
    cells[-1] = ("c59", "two", "c")
    rows = [(f"c{i}", g, math.log1p(int(n)), int(n)) for i, line in enumerate(counts) for g, n in enumerate(line) if n]
    values = spark.createDataFrame(rows, "cell_id string, gene_key long, value double, count long").cache()
    return counts, cells, values, spark.createDataFrame(cells, "cell_id string, subset string, group string").cache()


def welch(a: np.ndarray, b: np.ndarray) -> float:
    return (a.mean() - b.mean()) / math.sqrt(a.var(ddof=1) / len(a) + b.var(ddof=1) / len(b))


def test_markers_within_subsets(matrix):
    counts, cells, values, frame = matrix
    logs = np.log1p(counts)
    found = de.ttest_within_subsets(values, frame).collect()
    assert {(r["subset"], r["group"]) for r in found} == {("one", "a"), ("one", "b"), ("one", "c"), ("two", "a"), ("two", "b")}
    for r in found:
        own = [i for i, c in enumerate(cells) if c[1:] == (r["subset"], r["group"])]
        rest = [i for i, c in enumerate(cells) if c[1] == r["subset"] and c[2] != r["group"] and i != 59]
        assert r["score"] == pytest.approx(welch(logs[own, r["gene_key"]], logs[rest, r["gene_key"]]))


def test_group_pairs_are_symmetric(matrix):
    counts, cells, values, frame = matrix
    found = {(r["group1"], r["group2"], r["gene_key"]): r for r in de.compare_group_pairs(values, frame.drop("subset")).collect()}
    assert len(found) == 6 * 5
    for (one, two, gene), r in found.items():
        own = counts[[i for i, c in enumerate(cells) if c[2] == one], gene]
        other = found[two, one, gene]
        assert r["raw_mean_1"] == pytest.approx(own.mean()) and r["nonzero_1"] == pytest.approx((own > 0).mean())
        assert r["score"] == pytest.approx(-other["score"]) and r["lfc_log2"] == pytest.approx(-other["lfc_log2"])
        assert r["pval"] == pytest.approx(other["pval"]) and r["norm_mean_1"] == pytest.approx(other["norm_mean_2"])


def test_read_histograms(spark):
    adapter = reads.DEFAULT_ADAPTER[:12]
    rows = [("f", "ACGT", "IIII"), ("f", "cgg", "II"), ("f", "NN", "!!"), ("f", "", ""), ("f", f"GG{adapter}", "I" * 14)]
    found = {(r["metric"], r["value"]): r["n_reads"] for r in reads.read_histograms(spark.createDataFrame(rows, "file_name string, seq string, qual string")).collect()}
    expected = Counter({("length", 4): 1, ("length", 3): 1, ("length", 2): 1, ("length", 0): 1, ("length", 14): 1})
    expected += Counter([("gc", 50), ("gc", 100), ("gc", 100 * sum(b in "GC" for b in rows[4][1]) // 14)])
    assert found == expected + Counter([("quality", 40), ("quality", 0), ("quality", 40), ("adapter", 3)])


def test_a_sample_without_kept_cells_stays_in_the_summary(spark):
    raw = spark.createDataFrame([("s", 4, 2), ("gone", 3, 2)], "sample string, n_cells long, n_genes long")
    kept = spark.createDataFrame([("a_s", "s", 1, 2.0), ("b_s", "s", 1, 1.0)], "cell_id string, sample string, gene_key long, value double")
    flags = spark.createDataFrame([(1, False, False, False)], "gene_key long, mt boolean, ribo boolean, hb boolean")
    found = {r["sample"]: r for r in qc.filtered_sample_summary(raw, kept, flags).collect()}
    assert (found["gone"]["n_cells"], found["gone"]["frac_cells"], found["gone"]["cells_text"]) == (0, 0.0, "0 (0%)")
    assert found["s"]["n_cells"] == 2


def test_fasta_headers_may_hold_a_bracket(spark, tmp_path):
    (tmp_path / "g.fa").write_text(">c1 a>b\nAC\nGT\n>c2\nNN\n")
    found = {(r["header"], r["sequence"]) for r in read_fasta(spark, str(tmp_path / "g.fa")).collect()}
    assert found == {(">c1 a>b", "ACGT"), (">c2", "NN")}
