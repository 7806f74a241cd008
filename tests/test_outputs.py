"""A pipeline run writes its stage tables, and a sheet with errors stops it."""

from __future__ import annotations

import os

import pytest

from cellforge.plans import jobs
from cellforge.plans.outputs import SampleSheetError, write_droplet_outputs


def test_droplet_outputs(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    if jobs.validate_sample_sheet(spark, data_dir).count():
        with pytest.raises(SampleSheetError):
            write_droplet_outputs(spark, data_dir, str(tmp_path / "checked"))
        assert spark.read.parquet(str(tmp_path / "checked" / "sheet_errors")).count() > 0
    out = str(tmp_path / "run")
    write_droplet_outputs(spark, data_dir, out, check_sheet=False)
    matrix = spark.read.parquet(f"{out}/matrix")
    assert {r["matrix_type"] for r in matrix.select("matrix_type").distinct().collect()} == {"raw", "filtered"}
    assert matrix.where("matrix_type = 'raw'").count() == jobs.count_umis(spark, data_dir).count()
    assert spark.read.parquet(f"{out}/qc_filtered/matrix").count() == jobs.filter_cells_and_genes(spark, data_dir).count()
    assert os.path.isdir(f"{out}/exchange")
    assert '"min_genes": 10' in spark.read.text(f"{out}/qc_filtered/params").first()["value"]


def test_other_outputs(spark, data_root, tmp_path):
    from cellforge.plans.outputs import (
        write_annotation_outputs,
        write_delivered_matrices,
        write_marker_outputs,
        write_sorted_alignments,
    )

    data_dir = os.path.join(data_root, "sf0.001")
    out = str(tmp_path)
    write_annotation_outputs(spark, data_dir, out)
    log = spark.read.parquet(f"{out}/annotation/log").first()
    assert log["kept_lines"] == spark.read.parquet(f"{out}/annotation/gene_models").count() <= log["total_lines"]
    write_delivered_matrices(spark, data_dir, out, strict=False)
    assert spark.read.parquet(f"{out}/delivered/matrix").count() == jobs.read_count_matrices(spark, data_dir).count()
    write_sorted_alignments(spark, data_dir, out)
    sorted_rows = spark.read.parquet(f"{out}/sorted_alignments")
    assert sorted_rows.count() == spark.read.parquet(f"{data_dir}/alignments.parquet").count()
    write_marker_outputs(spark, data_dir, out)
    assert spark.read.parquet(f"{out}/markers/ttest").count() == jobs.de_ttest(spark, data_dir).count()
    assert "t-test" in spark.read.text(f"{out}/markers/ttest_params").first()["value"]
