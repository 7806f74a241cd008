"""Statistical helpers: tail probabilities (Arrow UDFs) and multiple-testing correction.

Spark has no Student-t or normal distribution functions, and scipy is not
assumed, so the tails are computed in vectorised numpy inside pandas UDFs:
the regularised incomplete beta function by its continued fraction
(modified Lentz method) and the complementary error function.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_lgamma = np.vectorize(math.lgamma, otypes=[float])
_erfc = np.vectorize(math.erfc, otypes=[float])


def _betacf(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    tiny = 1e-300
    qab = a + b
    qap = a + 1.0
    qam = a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < tiny, tiny, d)
    d = 1.0 / d
    h = d.copy()
    for m in range(1, 301):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        delta = d * c
        h *= delta
        if np.all(np.abs(delta - 1.0) < 1e-15):
            break
    return h


def regularized_incomplete_beta(a, b, x) -> np.ndarray:
    """I_x(a, b) for arrays of a, b > 0 and 0 <= x <= 1."""
    a = np.asarray(a, dtype=float)
    b = np.asarray(b, dtype=float)
    x = np.asarray(x, dtype=float)
    a, b, x = np.broadcast_arrays(a, b, x)
    out = np.full(x.shape, np.nan)
    ok = np.isfinite(a) & np.isfinite(b) & np.isfinite(x) & (a > 0) & (b > 0) & (x >= 0) & (x <= 1)
    out[ok & (x == 0)] = 0.0
    out[ok & (x == 1)] = 1.0
    mid = ok & (x > 0) & (x < 1)
    if mid.any():
        am, bm, xm = a[mid], b[mid], x[mid]
        lbt = _lgamma(am + bm) - _lgamma(am) - _lgamma(bm) + am * np.log(xm) + bm * np.log1p(-xm)
        bt = np.exp(lbt)
        direct = xm < (am + 1.0) / (am + bm + 2.0)
        res = np.empty_like(xm)
        if direct.any():
            res[direct] = bt[direct] * _betacf(am[direct], bm[direct], xm[direct]) / am[direct]
        flip = ~direct
        if flip.any():
            res[flip] = 1.0 - bt[flip] * _betacf(bm[flip], am[flip], 1.0 - xm[flip]) / bm[flip]
        out[mid] = res
    return out


def t_two_sided_p(t, df) -> np.ndarray:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    t = np.asarray(t, dtype=float)
    df = np.asarray(df, dtype=float)
    with np.errstate(invalid="ignore", divide="ignore"):
        x = df / (df + t * t)
    p = regularized_incomplete_beta(df / 2.0, np.full_like(x, 0.5), x)
    p = np.where(np.isinf(t) & (df > 0), 0.0, p)
    return np.clip(p, 0.0, 1.0)


def normal_two_sided_p(z) -> np.ndarray:
    z = np.asarray(z, dtype=float)
    out = np.full(z.shape, np.nan)
    ok = ~np.isnan(z)
    out[ok] = _erfc(np.abs(z[ok]) / math.sqrt(2.0))
    return out


def normal_upper_p(z) -> np.ndarray:
    """P(Z >= z) for a standard normal."""
    z = np.asarray(z, dtype=float)
    out = np.full(z.shape, np.nan)
    ok = ~np.isnan(z)
    out[ok] = 0.5 * _erfc(z[ok] / math.sqrt(2.0))
    return out


@F.pandas_udf(DoubleType())
def t_pvalue(t: pd.Series, df: pd.Series) -> pd.Series:
    """Arrow UDF: two-sided Student-t p-value (null where undefined)."""
    p = t_two_sided_p(t.to_numpy(dtype=float, na_value=np.nan), df.to_numpy(dtype=float, na_value=np.nan))
    return pd.Series(p).where(~np.isnan(p), None)


@F.pandas_udf(DoubleType())
def normal_pvalue(z: pd.Series) -> pd.Series:
    """Arrow UDF: two-sided standard normal p-value."""
    p = normal_two_sided_p(z.to_numpy(dtype=float, na_value=np.nan))
    return pd.Series(p).where(~np.isnan(p), None)


@F.pandas_udf(DoubleType())
def normal_upper_pvalue(z: pd.Series) -> pd.Series:
    """Arrow UDF: one-sided upper-tail standard normal p-value."""
    p = normal_upper_p(z.to_numpy(dtype=float, na_value=np.nan))
    return pd.Series(p).where(~np.isnan(p), None)


def welch_df(v1: Column, n1: Column, v2: Column, n2: Column) -> Column:
    """Welch-Satterthwaite degrees of freedom."""
    a = v1 / n1
    b = v2 / n2
    return F.try_divide((a + b) * (a + b), a * a / (n1 - 1) + b * b / (n2 - 1))


def bh_adjust(df, p_col: str, by: list[str], out_col: str = "pval_adj"):
    """Benjamini-Hochberg adjusted p-values within each ``by`` group.

    Groups are gene sets of one comparison (bounded by the gene catalogue),
    so a window per comparison is appropriate.  Null p-values stay null and
    do not count as tests.
    """
    w_rank = Window.partitionBy(*by).orderBy(F.col(p_col).asc_nulls_last())
    w_all = Window.partitionBy(*by)
    w_tail = Window.partitionBy(*by).orderBy(F.col(p_col).asc_nulls_last()).rowsBetween(0, Window.unboundedFollowing)
    m = F.count(p_col).over(w_all)
    step = df.withColumn("_bh_r", F.row_number().over(w_rank)).withColumn("_bh_m", m)
    step = step.withColumn("_bh_raw", F.col(p_col) * F.col("_bh_m") / F.col("_bh_r"))
    step = step.withColumn("_bh_min", F.min("_bh_raw").over(w_tail))
    return step.withColumn(out_col, F.when(F.col(p_col).isNotNull(), F.least(F.col("_bh_min"), F.lit(1.0)))).drop(
        "_bh_r", "_bh_m", "_bh_raw", "_bh_min"
    )
