"""The command-line runner."""

from __future__ import annotations

import os

from larder.__main__ import main


def test_runs_a_job_with_parameters_and_writes_parquet(spark, sf_small, scratch):
    out = os.path.join(scratch, "top")
    assert main(["top_categories", sf_small, "--param", "k=4", "--output", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 4 and rows[0]["products_cnt"] >= rows[-1]["products_cnt"]
