"""Every job that SQL can state is compared with its reference SQL over the same tables."""

from __future__ import annotations

import os

import pytest

from cellforge.plans import jobs
from cellforge.plans.reference_sql import QUERIES
from tests.oracle import mismatch, run_sql

# Jobs of the library that take (spark, data_dir); the streaming jobs need a
# landing folder of arriving files and are checked with their entry points.
BATCH_JOBS = sorted(name for name in QUERIES if hasattr(jobs, name))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    actual = getattr(jobs, name)(spark, data_dir).toPandas()
    expected = run_sql(QUERIES[name], data_dir)
    assert mismatch(actual, expected) is None, mismatch(actual, expected)
