"""The command line lists the jobs and runs one."""

from __future__ import annotations

import os

from fleetscope.__main__ import job_names, main
from fleetscope.plans import jobs


def test_job_list_covers_the_jobs():
    names = job_names()
    assert "health_ranking" in names and "summary_change" in names
    assert "history" not in names and all(callable(getattr(jobs, n)) for n in names)


def test_run_writes_the_result(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "totals")
    assert main(["run", "cluster_totals", "--data", small_dir, "--show", "0", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1
