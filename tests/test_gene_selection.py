"""Gene dispersions and the selections made from them, against pandas over a whole table."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from cellforge.operators import normalize
from cellforge.plans.droplet import pipeline_for


@pytest.fixture(scope="module")
def norm(spark, data_root):
    return pipeline_for(spark, f"{data_root}/sf0.01").norm


@pytest.fixture(scope="module")
def expected(norm):
    """z of every sample and gene, from the dense matrix of each sample."""
    out = []
    for sample, rows in norm.toPandas().groupby("sample"):
        v = np.expm1(rows.pivot_table(index="cell_id", columns="gene_key", values="value", fill_value=0.0))
        mean = v.mean().replace(0, 1e-12)
        g = pd.DataFrame({"log_mean": np.log1p(mean), "d": np.log((v.var() / mean).replace(0, np.nan))})
        bins = g.groupby(pd.cut(g["log_mean"], 20), observed=True)["d"]
        g["z"] = np.where(bins.transform("count") == 1, 1.0, (g["d"] - bins.transform("mean")) / bins.transform("std"))
        out.append(g.assign(sample=sample).reset_index())
    return pd.concat(out)


def test_dispersions_equal_those_of_the_dense_matrix(norm, expected):
    both = normalize.gene_dispersions(norm).toPandas().merge(expected, on=["sample", "gene_key"], how="outer", suffixes=("", "_x"))
    assert len(both) == len(expected)
    assert np.allclose(both["log_mean"], both["log_mean_x"]) and np.allclose(both["z"], both["z_x"], equal_nan=True)


def test_selected_genes_follow_from_the_dispersions(norm, expected):
    g = expected.dropna(subset="z")
    within = g[(g["log_mean"] > 0.0125) & (g["z"] > 0.5) & (g["z"] < 50)]
    hvg = normalize.highly_variable_genes(norm).toPandas()
    assert set(hvg[hvg["highly_variable"]]["gene_key"]) == set(within["gene_key"])
    for n_top in (30, 2000):
        last = g.groupby("sample")["z"].transform(lambda z: z.nlargest(n_top).min())
        per = g.assign(flagged=g["z"] > last - 1e-9).groupby("gene_key").agg(n_batches=("flagged", "sum"), z=("z", "mean")).reset_index()
        per = per.assign(order=per["z"].round(9)).sort_values(["n_batches", "order", "gene_key"], ascending=[False, False, True]).head(n_top)
        found = normalize.top_variable_genes(norm, n_top).orderBy("rank").toPandas()
        assert found["gene_key"].tolist() == per["gene_key"].tolist() and found["rank"].tolist() == list(range(1, len(per) + 1))
        assert np.allclose(found["dispersion_norm"], per["z"]) and found["n_batches"].tolist() == per["n_batches"].tolist()
