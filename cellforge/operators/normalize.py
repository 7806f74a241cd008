"""Normalisation, gene selection, covariate regression and scaling.

* ``normalize_log``        -- ln(1 + count * target / cell total), zeros stay absent.
* ``highly_variable_genes``-- binned normalised dispersion per batch, combined.
* ``poisson_gene_selection``-- excess zeros over a Poisson expectation.
* ``regress_out``          -- per-gene OLS on cell covariates; XtX is 3x3 and
                              Xty comes from the sparse entries only.
* ``scale_genes``          -- z-scores clipped at a maximum.

Residuals and z-scores are dense by nature (every cell times every selected
gene), but a cell's covariates, its nonzero values and a few numbers per gene
(``GeneRows``) determine them.  Only the nonzero values are stored; dense rows
over a fixed gene order (``HvgSpace``) are formed for a few cells at a time
where they are needed, so memory depends neither on cells nor on genes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cellforge.session import collect_bounded

HVG_LIMIT = 100_000
# Values of a dense block that a task holds at once.
BLOCK_VALUES = 1_000_000
# Dispersions closer than this are the same.
EQUAL = 1e-9


def normalize_log(x: DataFrame, target: float = 1e4) -> DataFrame:
    """Library-size normalisation and log1p; keeps the raw value as ``count``.

    A cell's rows are bounded by the gene catalogue, so the per-cell window
    is small.
    """
    w = Window.partitionBy("cell_id")
    total = F.sum("value").over(w)
    extra = [c for c in x.columns if c not in ("cell_id", "gene_key", "value")]
    return (
        x.where(F.col("value") != 0)
        .withColumn("_total", total)
        .where(F.col("_total") != 0)
        .select(
            "cell_id",
            *extra,
            "gene_key",
            F.col("value").alias("count"),
            F.log1p(F.col("value") * F.lit(target) / F.col("_total")).alias("value"),
        )
    )


def _bin_index(mean, mn, mx, n_bins: int):
    """Equal-width right-closed bin of ``mean`` in [mn, mx] (pandas ``cut`` edges)."""
    step = (mx - mn) / F.lit(float(n_bins))
    inner = F.sequence(F.lit(1), F.lit(n_bins - 1))
    below = F.size(F.filter(inner, lambda k: mn + k.cast("double") * step < mean))
    return F.when(mx == mn, F.lit(0)).otherwise(below)


def gene_dispersions(norm: DataFrame, batch: str = "sample", n_bins: int = 20) -> DataFrame:
    """(batch, gene_key, log_mean, z): how variable each gene is among genes of similar mean.

    Per batch and gene over all cells of the batch (zeros through the cell
    count): mean and sample variance of expm1(value), log dispersion, log1p
    mean; z-score of the dispersion within ``n_bins`` equal-width mean bins of
    the batch (a bin with one gene gives 1).
    """
    n_b = norm.groupBy(batch).agg(F.countDistinct("cell_id").alias("_n"))
    v = F.expm1("value")
    g = norm.groupBy(batch, "gene_key").agg(F.sum(v).alias("_s1"), F.sum(v * v).alias("_s2")).join(n_b, batch)
    m = F.col("_s1") / F.col("_n")
    var = F.try_divide(F.col("_s2") - F.col("_n") * m * m, F.col("_n") - 1)
    g = g.withColumn("_m", F.when(m == 0, F.lit(1e-12)).otherwise(m)).withColumn("_var", var)
    disp = F.col("_var") / F.col("_m")
    g = g.withColumn("_d", F.when(disp == 0, F.lit(None)).otherwise(F.log(disp))).withColumn("log_mean", F.log1p("_m"))
    rng = g.groupBy(batch).agg(F.min("log_mean").alias("_mn"), F.max("log_mean").alias("_mx"))
    g = g.join(rng, batch).withColumn("_bin", _bin_index(F.col("log_mean"), F.col("_mn"), F.col("_mx"), n_bins))
    bins = g.groupBy(batch, "_bin").agg(
        F.avg("_d").alias("_bmean"), F.stddev_samp("_d").alias("_bsd"), F.count("_d").alias("_bn")
    )
    z = F.when(F.col("_d").isNull(), F.lit(None)).when(F.col("_bn") == 1, F.lit(1.0)).otherwise(
        F.try_divide(F.col("_d") - F.col("_bmean"), F.col("_bsd"))
    )
    return g.join(bins, [batch, "_bin"]).select(batch, "gene_key", "log_mean", z.alias("z"))


def highly_variable_genes(
    norm: DataFrame,
    batch: str = "sample",
    min_mean: float = 0.0125,
    max_mean: float = 1e9,
    min_disp: float = 0.5,
    max_disp: float = 50.0,
    n_bins: int = 20,
) -> DataFrame:
    """Dispersion-based highly variable genes per batch, combined across batches.

    A gene's ``mean`` and ``dispersion_norm`` average over the batches where it
    is expressed; ``n_batches`` counts batches in which both lie within the limits.
    """
    within = (F.col("log_mean") > min_mean) & (F.col("log_mean") < max_mean) & (F.col("z") > min_disp) & (F.col("z") < max_disp)
    return gene_dispersions(norm, batch, n_bins).groupBy("gene_key").agg(
        F.avg("log_mean").alias("mean"),
        F.avg("z").alias("dispersion_norm"),
        F.count_if(F.coalesce(within, F.lit(False))).cast("long").alias("n_batches"),
    ).withColumn("highly_variable", F.col("n_batches") >= 1)


def top_variable_genes(norm: DataFrame, n_top: int = 2000, batch: str = "sample") -> DataFrame:
    """The ``n_top`` genes that are among the ``n_top`` most variable in most batches: gene_key, n_batches, dispersion_norm, rank.

    Genes that equal the last of a batch count too.  Among genes flagged in
    equally many batches the higher average dispersion comes first.
    """
    # both windows hold one row for each gene at most
    g = gene_dispersions(norm, batch).where("z is not null")
    nth = F.row_number().over(Window.partitionBy(batch).orderBy(F.desc("z")))
    last = F.min(F.when(F.col("nth") <= n_top, F.col("z"))).over(Window.partitionBy(batch))
    g = g.withColumn("nth", nth).withColumn("flagged", F.col("z") > last - EQUAL)
    genes = g.groupBy("gene_key").agg(F.count_if("flagged").alias("n_batches"), F.avg("z").alias("dispersion_norm"))
    order = Window.orderBy(F.desc("n_batches"), F.desc(F.round("dispersion_norm", 9)), "gene_key")
    return genes.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n_top)


def poisson_gene_selection(counts: DataFrame, n_top: int = 2000, hist_limit: int = 5_000_000) -> DataFrame:
    """Genes ranked by excess zeros over a Poisson expectation.

    The expectation ``e_g = mean_c exp(-mu_g t_c)`` needs every cell's total
    only through the histogram of distinct totals, so each gene combines
    with that (size-checked, broadcast) histogram instead of with cells.
    """
    cell_tot = counts.groupBy("cell_id").agg(F.sum("value").alias("t"))
    hist_rows = collect_bounded(
        cell_tot.groupBy("t").agg(F.count(F.lit(1)).alias("c")), hist_limit, "distinct cell totals"
    )
    t_arr = np.array([r["t"] for r in hist_rows], dtype=float)
    c_arr = np.array([r["c"] for r in hist_rows], dtype=float)
    n = float(c_arr.sum())
    sum_t = float((t_arr * c_arr).sum())

    @F.pandas_udf(DoubleType())
    def expected_zero(mu: pd.Series) -> pd.Series:
        out = np.empty(len(mu))
        mv = mu.to_numpy(dtype=float)
        for s in range(0, len(mv), 256):
            blk = mv[s : s + 256]
            out[s : s + 256] = np.exp(-np.outer(blk, t_arr)) @ c_arr / n
        return pd.Series(out)

    g = counts.groupBy("gene_key").agg(
        F.count_if(F.col("value") > 0).alias("_nnz"), F.sum("value").alias("_s")
    )
    g = g.select(
        "gene_key",
        (F.lit(1.0) - F.col("_nnz") / F.lit(n)).alias("observed_zero_frac"),
        (F.col("_s") / F.lit(sum_t)).alias("_mu"),
    ).withColumn("expected_zero_frac", expected_zero("_mu"))
    e = F.col("expected_zero_frac")
    score = F.when((e > 0) & (e < 1), (F.col("observed_zero_frac") - e) / F.sqrt(e * (1 - e) / F.lit(n)))
    g = g.withColumn("score", score).where(F.col("score").isNotNull())
    # genes are a bounded catalogue: one ordered window over them is fine
    w = Window.orderBy(F.col("score").desc(), F.col("gene_key"))
    return (
        g.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n_top)
        .select("gene_key", "observed_zero_frac", "expected_zero_frac", "score", "rank")
    )


@dataclass
class HvgSpace:
    """A fixed gene order for dense per-cell vectors over selected genes."""

    gene_keys: list[int]

    @property
    def size(self) -> int:
        return len(self.gene_keys)

    def keys_column(self):
        return F.array(*[F.lit(int(k)).cast("long") for k in self.gene_keys]) if self.gene_keys else F.array().cast(
            "array<bigint>"
        )

    def explode(self, dense: DataFrame, vec: str, out: str, keep=("cell_id",)) -> DataFrame:
        """Long form (cell, gene_key, value) of a dense vector column.

        Positions are mapped to gene keys by a broadcast join with the index
        table (one row per selected gene, at most ``HVG_LIMIT`` rows).
        """
        index = dense.sparkSession.createDataFrame(
            [(i, int(k)) for i, k in enumerate(self.gene_keys)], "_i int, gene_key long"
        )
        return dense.select(*keep, F.posexplode(vec).alias("_i", out)).join(F.broadcast(index), "_i").select(
            *keep, "gene_key", out
        )


def hvg_space(hvg: DataFrame) -> HvgSpace:
    rows = collect_bounded(
        hvg.where("highly_variable").select("gene_key").orderBy("gene_key"), HVG_LIMIT, "highly variable genes"
    )
    return HvgSpace([int(r["gene_key"]) for r in rows])


def selected_entries(norm: DataFrame, space: HvgSpace, cells: DataFrame) -> DataFrame:
    """One row per cell of ``cells`` with its nonzero values over ``space``: positions ``idx`` and values ``val``."""
    sel = norm.sparkSession.createDataFrame([(int(k), i) for i, k in enumerate(space.gene_keys)], "gene_key long, _gi int")
    entries = norm.join(F.broadcast(sel), "gene_key").groupBy("cell_id").agg(
        F.collect_list("_gi").alias("idx"), F.collect_list("value").alias("val")
    )
    return cells.join(entries, "cell_id", "left")


@dataclass(frozen=True)
class GeneRows:
    """Residuals of log values on an intercept and covariates, as z-scores if ``sd`` is given.

    ``beta`` has one row per term and one column per gene; ``mean`` and ``sd``
    have one value per gene.
    """

    covariates: list[str]
    beta: np.ndarray
    mean: np.ndarray | None = None
    sd: np.ndarray | None = None
    max_value: float | None = None

    @property
    def size(self) -> int:
        return self.beta.shape[1]

    def blocks(self, batches: Iterable[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
        """Some cells at a time with their log values and results, both cells x genes."""
        step = max(1, BLOCK_VALUES // max(self.size, 1))
        for pdf in batches:
            for s in range(0, len(pdf), step):
                part = pdf.iloc[s : s + step]
                y = np.zeros((len(part), self.size))
                for row, idx, val in zip(y, part["idx"], part["val"]):
                    if idx is not None:
                        row[idx] = val
                fitted = self.beta[0]
                for b, c in zip(self.beta[1:], self.covariates):
                    fitted = fitted + part[c].to_numpy(dtype=float)[:, None] * b
                out = y - fitted
                if self.sd is not None:
                    out = (out - self.mean) / self.sd
                if self.max_value is not None:
                    out = np.minimum(out, self.max_value)
                yield part, y, out

    def dense(self, cells: DataFrame, out: str) -> DataFrame:
        """One dense row ``out`` per cell of ``cells`` (see ``selected_entries``)."""

        def rows(batches):
            for part, _, values in self.blocks(batches):
                yield pd.DataFrame({"cell_id": part["cell_id"].to_numpy(), out: list(values)})

        return cells.select("cell_id", *self.covariates, "idx", "val").mapInPandas(rows, f"cell_id string, {out} array<double>")


def regress_out(cells: DataFrame, covariates: list[str], space: HvgSpace) -> GeneRows:
    """Per-gene OLS of the log values on an intercept and ``covariates``.

    ``X'X`` (small, (p+1)^2) and ``X'y`` per gene are sums over cells and over
    their nonzero values; the coefficients are solved on the driver (bounded
    by the gene count).
    """
    p = len(covariates)
    xs = [F.lit(1.0)] + [F.col(c).cast("double") for c in covariates]
    xtx_aggs = [F.sum(xs[a] * xs[b]).alias(f"_x{a}{b}") for a in range(p + 1) for b in range(p + 1)]
    row = cells.agg(*xtx_aggs).collect()[0]
    xtx = np.array([[row[f"_x{a}{b}"] or 0.0 for b in range(p + 1)] for a in range(p + 1)], dtype=float)
    g = space.size
    ex = cells.select(*[xs[a].alias(f"_c{a}") for a in range(p + 1)], F.explode(F.arrays_zip("idx", "val")).alias("_e"))
    xty_rows = ex.groupBy(F.col("_e.idx").alias("_i")).agg(
        *[F.sum(F.col("_e.val") * F.col(f"_c{a}")).alias(f"_s{a}") for a in range(p + 1)]
    )
    xty = np.zeros((p + 1, g))
    for r in collect_bounded(xty_rows, max(g, 1), "gene sums"):
        for a in range(p + 1):
            xty[a, r["_i"]] = r[f"_s{a}"]
    return GeneRows(covariates, np.linalg.pinv(xtx) @ xty)


def scale(cells: DataFrame, rows: GeneRows, max_value: float | None = 10.0) -> GeneRows:
    """Z-scores of ``rows`` per gene over all cells (population sd; sd 0 -> 1), clipped above."""
    g = rows.size

    def moments(batches):
        n, s1, s2 = 0, np.zeros(g), np.zeros(g)
        for part, _, r in rows.blocks(batches):
            n += len(part)
            s1 += r.sum(axis=0)
            s2 += np.einsum("ij,ij->j", r, r)
        if n:
            yield pd.DataFrame({"i": np.arange(g), "n": n, "s1": s1, "s2": s2})

    parts = cells.select(*rows.covariates, "idx", "val").mapInPandas(moments, "i long, n long, s1 double, s2 double")
    sums = parts.groupBy("i").agg(F.sum("n").alias("n"), F.sum("s1").alias("s1"), F.sum("s2").alias("s2"))
    mean, sd = np.zeros(g), np.ones(g)
    for r in collect_bounded(sums, max(g, 1), "gene moments"):
        mu = r["s1"] / r["n"]
        mean[r["i"]] = mu
        sd[r["i"]] = max(r["s2"] / r["n"] - mu * mu, 0.0) ** 0.5 or 1.0
    return replace(rows, mean=mean, sd=sd, max_value=max_value)
