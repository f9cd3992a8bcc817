"""The command line runs named jobs and the layer commands."""

from __future__ import annotations

import os

from carelens.__main__ import main
from tests.conftest import data_dir


def test_job_command_writes_result(spark, scratch_dir):
    out = os.path.join(scratch_dir, "summary")
    assert main(["job", "capacity_summary", "--tables", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_unknown_job_is_refused(spark):
    assert main(["job", "no_such_job", "--tables", data_dir("sf0.001")]) == 2
