"""Approximate and model-based jobs on sf0.01: stated error bounds and brute-force agreement."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest

from cellforge.plans import jobs
from cellforge.plans.droplet import pipeline_for


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def embedding(spark, data_dir):
    rows = jobs.pca_embedding(spark, data_dir).collect()
    return {r["cell_id"]: np.array(r["vec"], dtype=float) for r in rows}


def test_approx_knn_bounds(spark, data_dir, embedding):
    exact = {(r["cell_id"], r["neighbor_id"]) for r in jobs.knn_graph(spark, data_dir).select("cell_id", "neighbor_id").collect()}
    approx = jobs.approx_knn_graph(spark, data_dir).collect()
    pairs = {(r["cell_id"], r["neighbor_id"]) for r in approx}
    assert len(pairs & exact) >= 0.9 * len(exact)
    per_cell = Counter(r["cell_id"] for r in approx)
    need = min(15, len(embedding) - 1)
    assert all(per_cell[c] == need for c in embedding)
    for r in approx:
        assert r["cell_id"] != r["neighbor_id"]
        assert r["distance"] == pytest.approx(float(np.linalg.norm(embedding[r["cell_id"]] - embedding[r["neighbor_id"]])), rel=1e-9)


def test_approx_quantiles_rank_error(spark, data_dir):
    metrics = pipeline_for(spark, data_dir).cell_metrics.toPandas()
    approx = jobs.approx_cell_qc_quantiles(spark, data_dir).collect()
    assert approx
    for r in approx:
        vals = np.sort(metrics.loc[metrics["sample"] == r["sample"], r["metric"]].astype(float).dropna().to_numpy())
        n = len(vals)
        assert r["n"] == n and r["min"] == pytest.approx(vals[0]) and r["max"] == pytest.approx(vals[-1])
        for name, q in [("q05", 0.05), ("q25", 0.25), ("median", 0.5), ("q75", 0.75), ("q95", 0.95)]:
            v = r[name]
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right") - 1
            target = q * (n - 1)
            assert hi >= lo, f"{name} is not a value of the metric"
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_label_transfer_matches_brute_force(spark, data_dir, embedding):
    labels = {r["cell_id"]: r["cell_type"] for r in pipeline_for(spark, data_dir).labels.collect() if r["cell_type"] is not None}
    ref = sorted(c for c in embedding if c in labels)
    queries = [c for c in embedding if c not in labels]
    got = {r["cell_id"]: (r["transfer_label"], r["transfer_prob"]) for r in jobs.label_transfer(spark, data_dir).collect()}
    assert set(got) == set(queries)
    ref_mat = np.stack([embedding[c] for c in ref])
    for q in queries:
        d = np.linalg.norm(ref_mat - embedding[q], axis=1)
        order = sorted(range(len(ref)), key=lambda i: (d[i], ref[i]))[:15]
        votes = Counter(labels[ref[i]] for i in order)
        best = min(votes, key=lambda lab: (-votes[lab], lab))
        assert got[q][0] == best
        assert math.isclose(got[q][1], votes[best] / len(order))


def test_top_markers_follow_the_ttest_table(spark, data_dir):
    de = jobs.de_ttest(spark, data_dir).toPandas()
    feats = spark.read.parquet(f"{data_dir}/features.parquet").toPandas().set_index("gene_key")
    sig = de[(de.pval_adj < 0.05) & (de.lfc > 0)].sort_values(["group", "rank"])
    expected = set()
    for g, rows in sig.groupby("group"):
        for pos, gk in enumerate(rows.gene_key.head(3), start=1):
            sym = feats.loc[gk, "gene_symbol"]
            expected.add((g, pos, int(gk), sym if isinstance(sym, str) else feats.loc[gk, "gene_ref"]))
    got = {(r["group"], r["position"], r["gene_key"], r["gene_symbol"]) for r in jobs.top_markers(spark, data_dir).collect()}
    assert got == expected


def test_group_distance_from_centroids(spark, data_dir, embedding):
    labels = {r["cell_id"]: r["cell_type"] for r in pipeline_for(spark, data_dir).labels.collect() if r["cell_type"] is not None}
    groups = sorted({labels[c] for c in embedding if c in labels})
    cent = {g: np.mean([embedding[c] for c in embedding if labels.get(c) == g], axis=0) for g in groups}
    got = {(r["group_a"], r["group_b"]): (r["correlation"], r["distance"]) for r in jobs.group_distance(spark, data_dir).collect()}
    assert set(got) == {(a, b) for a in groups for b in groups}
    for (a, b), (corr, dist) in got.items():
        expected = float(np.corrcoef(cent[a], cent[b])[0, 1])
        assert corr == pytest.approx(expected, abs=1e-9) and dist == pytest.approx(1 - expected, abs=1e-9)


def test_dotplot_from_values(spark, data_dir):
    markers = {r["gene_key"] for r in jobs.top_markers(spark, data_dir).collect()}
    groups = {r["group"] for r in jobs.de_ttest(spark, data_dir).select("group").distinct().collect()}
    p = pipeline_for(spark, data_dir)
    cells = {r["cell_id"]: r["group"] for r in p.de_cells.collect() if r["group"] in groups}
    vals = {}
    for r in p.de_values.collect():
        if r["cell_id"] in cells and r["gene_key"] in markers:
            vals[(r["cell_id"], r["gene_key"])] = r["value"]
    got = {(r["group"], r["gene_key"]): r for r in jobs.dotplot_table(spark, data_dir).collect()}
    assert set(got) == {(g, m) for g in groups for m in markers}
    for m in markers:
        means = {}
        for g in groups:
            members = [c for c, cg in cells.items() if cg == g]
            xs = np.array([vals.get((c, m), 0.0) for c in members])
            means[g] = xs.mean()
            assert got[(g, m)]["mean_expr"] == pytest.approx(xs.mean(), abs=1e-12)
            assert got[(g, m)]["frac_expr"] == pytest.approx((xs > 0).mean(), abs=1e-12)
        lo, hi = min(means.values()), max(means.values())
        for g in groups:
            exp = 0.0 if hi == lo else (means[g] - lo) / (hi - lo)
            assert got[(g, m)]["scaled_mean"] == pytest.approx(exp, abs=1e-9)


def test_regressed_residuals_are_least_squares(spark, data_dir):
    p = pipeline_for(spark, data_dir)
    genes = p.space.gene_keys
    col = {g: i for i, g in enumerate(genes)}
    cov = p.covariates.toPandas().sort_values("cell_id").reset_index(drop=True)
    row = {c: i for i, c in enumerate(cov["cell_id"])}
    y = np.zeros((len(cov), len(genes)))
    for r in p.norm.select("cell_id", "gene_key", "value").collect():
        if r["gene_key"] in col and r["cell_id"] in row:
            y[row[r["cell_id"]], col[r["gene_key"]]] = r["value"]
    x = np.column_stack([np.ones(len(cov)), cov["total_counts"].to_numpy(float), cov["pct_counts_mt"].to_numpy(float)])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    expected = y - x @ beta
    got = np.full_like(expected, np.nan)
    for r in jobs.regress_out_covariates(spark, data_dir).collect():
        got[row[r["cell_id"]], col[r["gene_key"]]] = r["residual"]
    assert not np.isnan(got).any()
    assert np.allclose(got, expected, atol=1e-6 * max(1.0, np.abs(expected).max()))
