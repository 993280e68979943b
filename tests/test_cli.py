"""The command-line runner lists every job and writes a job's result."""

from __future__ import annotations

from cloudtally.__main__ import job_names, main
from tests.conftest import data_dir


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert len(job_names()) == 87
    assert "daily_cost_by_coverage" in out and "refresh_daily_coverage" in out


def test_writes_result(spark):
    from cloudtally import session

    out = session.scratch_path(spark, "test-cli", "late_billed")
    assert main(["late_billed_line_items", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
