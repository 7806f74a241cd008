"""How UMI counting moves its records."""

from __future__ import annotations

from cellforge.operators import counting


def test_records_are_shuffled_by_cell_only(spark):
    # made-up records: one repeated row, one UMI seen with two genes, one barcode off by a base
    rows = [
        ("s", "AAAA", "u1", 1, 3, 1, 0),
        ("s", "AAAA", "u1", 1, 3, 1, 0),
        ("s", "AAAC", "u1", 1, 2, 1, 0),
        ("s", "AAAA", "u1", 2, 4, 1, 0),
        ("s", "AAAA", "u2", 2, 1, 1, 0),
        ("s", "AAAA", "u3", 1, 1, 1, 0),
        ("s", "AAAA", "u3", 2, 1, 1, 0),
        ("s", "GGGG", "u4", 1, 9, 1, 0),
    ]
    records = spark.createDataFrame(rows, "sample string, barcode string, umi string, gene_key long, n_reads int, lane int, ingested_at long")
    corrections = spark.createDataFrame(
        [("s", "AAAA", "AAAA"), ("s", "AAAC", "AAAA"), ("s", "GGGG", None)], "sample string, barcode string, corrected string"
    )
    counts = counting.count_umis(records, None, corrections)
    assert {tuple(r) for r in counts.collect()} == {("s", "AAAA", 1, 1), ("s", "AAAA", 2, 1)}
    plan = counts._jdf.queryExecution().executedPlan().toString()
    keys = {line.split("hashpartitioning(")[1] for line in plan.splitlines() if "Exchange hashpartitioning(" in line}
    assert keys and not any("umi#" in k or "gene_key#" in k for k in keys)
