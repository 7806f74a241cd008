"""Small column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cell_id(barcode: Column | str, sample: Column | str) -> Column:
    """Cell identifier ``<barcode>_<sample>`` used across samples."""
    b = F.col(barcode) if isinstance(barcode, str) else barcode
    s = F.col(sample) if isinstance(sample, str) else sample
    return F.concat(b, F.lit("_"), s)


def joined_distinct(c: str, sep: str = ",") -> Column:
    """Sorted distinct non-null values joined by ``sep`` (null when none)."""
    vals = F.array_sort(F.collect_set(F.col(c)))
    return F.when(F.size(vals) > 0, F.array_join(vals, sep))


def lfc_log2_expm1(m1: Column, m2: Column, eps: float = 1e-9) -> Column:
    """log2 fold change of means taken on the log1p scale."""
    return F.log2((F.expm1(m1) + F.lit(eps)) / (F.expm1(m2) + F.lit(eps)))


def safe_div(a: Column, b: Column) -> Column:
    return F.try_divide(a, b)
