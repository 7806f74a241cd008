"""Differential expression against a brute-force computation on a small dense matrix."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cellforge.functions.stats import normal_two_sided_p, t_two_sided_p
from cellforge.operators import de


def _bh(p):
    p = np.asarray(p, dtype=float)
    n = len(p)
    order = np.argsort(p)
    adj = np.empty(n)
    running = 1.0
    for i in range(n - 1, -1, -1):
        running = min(running, p[order[i]] * n / (i + 1))
        adj[order[i]] = min(running, 1.0)
    return adj


def _average_ranks(x):
    order = np.argsort(x, kind="mergesort")
    ranks = np.empty(len(x))
    xs = x[order]
    i = 0
    while i < len(x):
        j = i
        while j + 1 < len(x) and xs[j + 1] == xs[i]:
            j += 1
        ranks[order[i : j + 1]] = (i + j) / 2 + 1
        i = j + 1
    return ranks


@pytest.fixture(scope="module")
def matrix():
    rng = np.random.default_rng(7)
    n_cells, n_genes = 40, 12
    groups = np.array(["A"] * 12 + ["B"] * 15 + ["C"] * 13)
    dense = rng.poisson(0.8, size=(n_cells, n_genes)).astype(float)
    dense[groups == "A", 0] += 4  # gene 0 marks A
    dense[:, 11] = 0.0  # gene 11 is never expressed
    return np.log1p(dense), groups


def _frames(spark, dense, groups):
    vals = [(f"c{i}", int(g), float(dense[i, g])) for i in range(dense.shape[0]) for g in range(dense.shape[1]) if dense[i, g] != 0]
    values = spark.createDataFrame(vals, "cell_id string, gene_key long, value double")
    cells = spark.createDataFrame([(f"c{i}", str(groups[i])) for i in range(len(groups))], "cell_id string, group string")
    return values, cells


def _check_ranks(rows):
    for g in {r["group"] for r in rows}:
        mine = sorted((r for r in rows if r["group"] == g), key=lambda r: (r["score"] is None, -(r["score"] or 0), r["gene_key"]))
        assert [r["rank"] for r in mine] == list(range(1, len(mine) + 1))


def test_welch_ttest_vs_rest(spark, matrix):
    dense, groups = matrix
    values, cells = _frames(spark, dense, groups)
    rows = [r.asDict() for r in de.ttest_vs_rest(values, cells).collect()]
    got = {(r["group"], r["gene_key"]): r for r in rows}
    expressed = [g for g in range(dense.shape[1]) if dense[:, g].any()]
    assert {k[1] for k in got} == set(expressed)
    for grp in ["A", "B", "C"]:
        x1, x2 = dense[groups == grp], dense[groups != grp]
        n1, n2 = len(x1), len(x2)
        pvals = []
        for g in expressed:
            m1, m2 = x1[:, g].mean(), x2[:, g].mean()
            v1, v2 = x1[:, g].var(ddof=1), x2[:, g].var(ddof=1)
            se = math.sqrt(v1 / n1 + v2 / n2)
            t = (m1 - m2) / se
            df = (v1 / n1 + v2 / n2) ** 2 / ((v1 / n1) ** 2 / (n1 - 1) + (v2 / n2) ** 2 / (n2 - 1))
            p = t_two_sided_p(np.array([t]), np.array([df]))[0]
            pvals.append(p)
            r = got[(grp, g)]
            assert r["reference"] == "rest"
            assert r["score"] == pytest.approx(t, rel=1e-9)
            assert r["pval"] == pytest.approx(p, rel=1e-6)
            assert r["lfc"] == pytest.approx(math.log2((math.expm1(m1) + 1e-9) / (math.expm1(m2) + 1e-9)), rel=1e-9)
        for g, a in zip(expressed, _bh(pvals)):
            assert got[(grp, g)]["pval_adj"] == pytest.approx(a, rel=1e-6)
    _check_ranks(rows)
    assert got[("A", 0)]["rank"] == 1


def test_wilcoxon_vs_rest(spark, matrix):
    dense, groups = matrix
    values, cells = _frames(spark, dense, groups)
    rows = [r.asDict() for r in de.wilcoxon_vs_rest(values, cells).collect()]
    got = {(r["group"], r["gene_key"]): r for r in rows}
    n = len(groups)
    for grp in ["A", "B", "C"]:
        n1 = int((groups == grp).sum())
        n2 = n - n1
        for g in range(dense.shape[1]):
            if not dense[:, g].any():
                assert (grp, g) not in got
                continue
            ranks = _average_ranks(dense[:, g])
            z = (ranks[groups == grp].sum() - n1 * (n + 1) / 2) / math.sqrt(n1 * n2 * (n + 1) / 12)
            r = got[(grp, g)]
            assert r["score"] == pytest.approx(z, rel=1e-9, abs=1e-12)
            assert r["pval"] == pytest.approx(normal_two_sided_p(np.array([z]))[0], rel=1e-6)
    _check_ranks(rows)


def test_one_sided_ranksum_with_tie_correction(spark, matrix):
    from cellforge.functions.stats import normal_upper_p

    dense, groups = matrix
    values, cells = _frames(spark, dense, groups)
    got = {(r["group"], r["gene_key"]): r for r in de.one_sided_ranksum(values, cells).collect()}
    n = len(groups)
    for grp in ["A", "B", "C"]:
        n1 = int((groups == grp).sum())
        n2 = n - n1
        for g in range(dense.shape[1]):
            if not dense[:, g].any():
                continue
            x = dense[:, g]
            ranks = _average_ranks(x)
            _, ties = np.unique(x, return_counts=True)
            var = n1 * n2 / 12 * ((n + 1) - (ties**3 - ties).sum() / (n * (n - 1)))
            z = (ranks[groups == grp].sum() - n1 * (n + 1) / 2) / math.sqrt(var)
            r = got[(grp, g)]
            assert r["score"] == pytest.approx(z, rel=1e-9, abs=1e-12)
            assert r["pval"] == pytest.approx(normal_upper_p(np.array([z]))[0], rel=1e-6)
