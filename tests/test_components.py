"""Residuals, z-scores and principal components from sparse entries, against plain numpy on the dense matrix."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from cellforge.operators import embed, normalize

COVARIATES = ["total_counts", "pct_counts_mt"]


def made_up_cells(n: int, g: int, filled: int, seed: int = 3) -> tuple[pd.DataFrame, np.ndarray]:
    """Cells with a few nonzero values each, the first ones with none, and the same values as a dense matrix."""
    rng = np.random.default_rng(seed)
    y = np.zeros((n, g))
    for i in range(3, n):
        at = rng.choice(g, filled, replace=False)
        y[i, at] = rng.gamma(2.0, 1.0, filled) * (1 + (at % 7 == i % 7))
    idx = [np.flatnonzero(r) if r.any() else None for r in y]
    pdf = pd.DataFrame(
        {
            "cell_id": [f"c{i:05d}" for i in range(n)],
            "total_counts": rng.integers(100, 5000, n).astype(float),
            "pct_counts_mt": rng.uniform(0, 20, n),
            "idx": idx,
            "val": [None if i is None else r[i] for i, r in zip(idx, y)],
        }
    )
    return pdf, y


def plain_z(pdf: pd.DataFrame, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    x = np.column_stack([np.ones(len(pdf)), *(pdf[c] for c in COVARIATES)])
    r = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
    sd = r.std(axis=0)
    return r, np.minimum((r - r.mean(axis=0)) / np.where(sd > 0, sd, 1), 10)


def test_dense_rows_come_in_bounded_blocks():
    pdf, y = made_up_cells(700, 5000, 20)
    rows = normalize.GeneRows(COVARIATES, np.random.default_rng(1).standard_normal((3, 5000)))
    found = [(len(part), out) for part, _, out in rows.blocks([pdf])]
    assert max(out.size for _, out in found) <= normalize.BLOCK_VALUES
    assert sum(n for n, _ in found) == 700
    x = np.column_stack([np.ones(700), *(pdf[c] for c in COVARIATES)])
    assert np.allclose(np.vstack([out for _, out in found]), y - x @ rows.beta)


@pytest.mark.parametrize("genes", [60, 1300])
def test_components_equal_those_of_the_dense_matrix(spark, genes):
    pdf, y = made_up_cells(400, genes, 12)
    schema = "cell_id string, total_counts double, pct_counts_mt double, idx array<int>, val array<double>"
    rows = [(*r[:3], *(None if v is None else v.tolist() for v in r[3:])) for r in pdf.itertuples(index=False)]
    cells = spark.createDataFrame(rows, schema).repartition(3)
    residuals = normalize.regress_out(cells, COVARIATES, normalize.HvgSpace(list(range(genes))))
    z_scores = normalize.scale(cells, residuals)
    r, z = plain_z(pdf, y)
    assert (z == 10).any() or genes == 60
    for made, expected in ((residuals, r), (z_scores, z)):
        got = {c["cell_id"]: c["v"] for c in made.dense(cells, "v").collect()}
        assert np.allclose([got[c] for c in pdf["cell_id"]], expected, atol=1e-8)

    result = embed.pca(cells, z_scores, 10)
    _, singular, v = np.linalg.svd(z, full_matrices=False)
    assert np.allclose(result.eigenvalues, singular[:10] ** 2)
    assert np.allclose(result.variance_ratio(), singular[:10] ** 2 / (singular**2).sum())
    got = {c["cell_id"]: c["vec"] for c in result.scores.collect()}
    assert np.allclose(np.abs([got[c] for c in pdf["cell_id"]]), np.abs(z @ v[:10].T), atol=1e-5)


def test_eigenpairs_of_a_matrix_of_low_rank():
    half = np.random.default_rng(5).standard_normal((1500, 60))
    whole = half @ half.T
    lam, v = embed.largest_eigenpairs(lambda q: whole @ q, 1500, 50)
    assert np.allclose(lam, np.linalg.eigvalsh(half.T @ half)[::-1][:50])
    assert np.allclose(v.T @ v, np.eye(50), atol=1e-8)
    assert np.allclose(whole @ v, v * lam, atol=1e-5)
