"""Principal components of the z-scores of many cells and genes.

Z-scores are dense, but they differ from a plain linear function of the
cell's covariates only where a value is nonzero or clipped.  Only these
differences are stored, and the matrix ``Z`` enters solely through products
``Z'(Z Q)`` with narrow blocks ``Q``, which Spark partitions add up.  The
largest eigenpairs of ``Z'Z`` follow from such products by block Lanczos
steps; what the driver holds depends on genes, never on cells.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellforge.operators.normalize import BLOCK_VALUES, GeneRows
from cellforge.session import collect_bounded, cut_lineage

# Up to this many genes Z'Z is formed whole.
GRAM_LIMIT = 1_000
# Columns of the search space beyond which only its best part is carried on.
MOST_COLUMNS = 1_024
SPARE_COLUMNS = 30
SUM_VALUES = 1 << 15


@dataclass
class PcaResult:
    scores: DataFrame            # (cell_id, vec array<double>)
    loadings: np.ndarray          # g x k
    eigenvalues: np.ndarray       # the k largest eigenvalues of Z'Z, descending
    total: float                  # sum of all eigenvalues
    n_cells: int

    @property
    def k(self) -> int:
        return self.loadings.shape[1]

    def variance_ratio(self) -> np.ndarray:
        return self.eigenvalues / self.total if self.total > 0 else np.zeros_like(self.eigenvalues)

    def variance_table(self, spark) -> DataFrame:
        lam = self.eigenvalues
        ratio = self.variance_ratio()
        denom = max(self.n_cells - 1, 1)
        rows = [(i + 1, float(lam[i] / denom), float(ratio[i])) for i in range(self.k)]
        return spark.createDataFrame(rows, "component int, variance double, variance_ratio double")

    def loadings_table(self, spark, gene_keys: list[int]) -> DataFrame:
        rows = [
            (int(gene_keys[i]), j + 1, float(self.loadings[i, j]))
            for i in range(self.loadings.shape[0])
            for j in range(self.k)
        ]
        return spark.createDataFrame(rows, "gene_key long, component int, loading double")


def largest_eigenpairs(multiply: Callable[[np.ndarray], np.ndarray], size: int, k: int, tol: float = 1e-9) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, descending, and eigenvectors of a symmetric matrix known by its products.

    Ends when no eigenpair misses its equation by more than ``tol`` times the
    largest eigenvalue.
    """
    if size <= GRAM_LIMIT:
        lam, v = np.linalg.eigh(multiply(np.eye(size)))
        return lam[::-1][:k], v[:, ::-1][:, :k]
    width = k + SPARE_COLUMNS
    q = np.linalg.qr(np.random.default_rng(0).standard_normal((size, width)))[0]
    basis, t = np.zeros((size, 0)), np.zeros((0, 0))
    while True:
        w = multiply(q)
        basis = np.hstack([basis, q])
        c = basis.T @ w
        t = np.block([[t, c[:-width]], [c[:-width].T, c[-width:]]])
        w -= basis @ c
        w -= basis @ (basis.T @ w)
        q, r = np.linalg.qr(w)
        # directions that are used up come out arbitrary: keep them apart from the basis
        q = np.linalg.qr(q - basis @ (basis.T @ q))[0]
        lam, s = np.linalg.eigh((t + t.T) / 2)
        lam, s = lam[::-1], s[:, ::-1]
        missed = np.linalg.norm(r @ s[-width:, :k], axis=0).max()
        if missed <= tol * lam[0] or basis.shape[1] + width > size:
            return lam[:k], basis @ s[:, :k]
        if basis.shape[1] + width > MOST_COLUMNS:
            kept = MOST_COLUMNS // 2
            basis, t = basis @ s[:, :kept], np.diag(lam[:kept])


class _Differences:
    """Z as ``X base`` plus sparse differences: X holds a one and the covariates of each cell."""

    def __init__(self, rows: GeneRows):
        self.rows = rows
        self.base = -rows.beta / rows.sd
        self.base[0] -= rows.mean / rows.sd

    def design(self, pdf: pd.DataFrame) -> np.ndarray:
        return np.column_stack([np.ones(len(pdf)), *(pdf[c].to_numpy(dtype=float) for c in self.rows.covariates)])

    def find(self, batches):
        """The differences of each cell, and the sum of its squared z-scores."""
        for part, y, z in self.rows.blocks(batches):
            differs = (y != 0) | (z == self.rows.max_value)
            by_cell = [np.flatnonzero(d) for d in differs]
            rest = z - self.design(part) @ self.base
            yield part.assign(idx=by_cell, val=[r[i] for r, i in zip(rest, by_cell)], squares=np.einsum("ij,ij->i", z, z))

    def products(self, batches, q: np.ndarray):
        """Z'(Z q) over the given cells, in runs of genes."""
        g, width = q.shape
        base_q = self.base @ q
        by_gene, by_term = np.zeros((g, width)), np.zeros((len(self.base), width))
        for pdf in batches:
            ends = np.cumsum([len(i) for i in pdf["idx"]])
            cuts = np.searchsorted(ends, np.arange(0, ends[-1] + 1, max(1, BLOCK_VALUES // width))) if len(ends) else []
            for a, b in zip(cuts, [*cuts[1:], len(pdf)]):
                if a == b:
                    continue
                part = pdf.iloc[a:b]
                x, sizes = self.design(part), np.array([len(i) for i in part["idx"]])
                gene, val = np.concatenate(list(part["idx"])).astype(np.int64), np.concatenate(list(part["val"]))[:, None]
                zq = x @ base_q
                filled = np.flatnonzero(sizes)
                if len(filled):
                    starts = (np.cumsum(sizes) - sizes)[filled]
                    zq[filled] += np.add.reduceat(val * q[gene], starts)
                    order = np.argsort(gene, kind="stable")
                    found, starts = np.unique(gene[order], return_index=True)
                    cell = np.repeat(np.arange(len(part)), sizes)
                    by_gene[found] += np.add.reduceat((val * zq[cell])[order], starts)
                by_term += x.T @ zq
        by_gene += self.base.T @ by_term
        run = max(1, SUM_VALUES // width)
        for i in range(0, g, run):
            yield pd.DataFrame({"i": [i], "part": [by_gene[i : i + run].ravel()]})


def _add_parts(pdf: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"i": pdf["i"].iloc[:1], "part": [np.sum(np.stack(list(pdf["part"])), axis=0)]})


def pca(cells: DataFrame, rows: GeneRows, n_comps: int = 50) -> PcaResult:
    """Uncentred PCA of the z-scores ``rows`` of ``cells`` (see ``normalize.selected_entries``).

    k = min(n_comps, min(cells, genes) - 1); components ordered by singular
    value, each signed so that its largest-magnitude loading is positive.
    """
    g, n = rows.size, cells.count()
    k = max(min(n_comps, min(n, g) - 1), 0)
    z = _Differences(rows)
    terms = ", ".join(f"{c} double" for c in rows.covariates)
    given = cells.select("cell_id", *(F.col(c).cast("double").alias(c) for c in rows.covariates), "idx", "val")
    stored = cut_lineage(
        given.mapInPandas(z.find, f"cell_id string, {terms}, idx array<int>, val array<double>, squares double"), "differences"
    )
    # every task sends one sum for each gene, so there are no more tasks than run at once
    dealt = stored.drop("cell_id", "squares").coalesce(stored.sparkSession.sparkContext.defaultParallelism)

    def multiply(q: np.ndarray) -> np.ndarray:
        parts = dealt.mapInPandas(lambda batches: z.products(batches, q), "i int, part array<double>")
        out = np.zeros(q.size)
        for r in collect_bounded(parts.groupBy("i").applyInPandas(_add_parts, "i int, part array<double>"), max(g, 1), "gene sums"):
            at = r["i"] * q.shape[1]
            out[at : at + len(r["part"])] = r["part"]
        return out.reshape(q.shape)

    lam, loadings = largest_eigenpairs(multiply, g, k) if k else (np.zeros(0), np.zeros((g, 0)))
    largest = np.abs(loadings).argmax(axis=0) if k else []
    loadings = loadings * np.where(loadings[largest, np.arange(k)] < 0, -1.0, 1.0)

    def project(batches):
        for part, _, values in rows.blocks(batches):
            yield pd.DataFrame({"cell_id": part["cell_id"].to_numpy(), "vec": list(values @ loadings)})

    scores = given.mapInPandas(project, "cell_id string, vec array<double>")
    total = stored.agg(F.sum("squares")).first()[0] or 0.0
    return PcaResult(scores=scores, loadings=loadings, eigenvalues=lam, total=total, n_cells=n)
