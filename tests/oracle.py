"""Compare a Spark result with the same result stated in DuckDB SQL over the input tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "sample_sheet", "plate_sheet", "features", "gene_models", "genome_contigs", "barcode_whitelist", "lr_pairs",
    "umi_records", "mtx_lines", "fastq_records", "alignments", "cell_labels",
]


def run_sql(sql: str, data_dir: str) -> pd.DataFrame:
    """Run ``sql`` with every input table of ``data_dir`` registered as a view under its name."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df[cols].astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, repr(x) if isinstance(x, float) else str(x)) for x in r))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def mismatch(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6) -> str | None:
    """``None`` when both frames hold the same rows (any order, floats within ``rel``), else a reason."""
    if list(actual.columns) != list(expected.columns):
        return f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"
    if len(actual) != len(expected):
        return f"row counts differ: {len(actual)} vs {len(expected)}"
    cols = list(expected.columns)
    float_cols = {c for c in cols if pd.api.types.is_float_dtype(expected[c]) or pd.api.types.is_float_dtype(actual[c])}
    key_cols = [c for c in cols if c not in float_cols]
    a_rows = _rows(actual, key_cols + sorted(float_cols))
    e_rows = _rows(expected, key_cols + sorted(float_cols))
    for i, (x, y) in enumerate(zip(a_rows, e_rows)):
        if not all(_close(p, q, rel) for p, q in zip(x, y)):
            return f"row {i} differs: {x} vs {y}"
    return None
