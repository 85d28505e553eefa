"""Command-line entry point."""

from __future__ import annotations

import os
import tempfile

from paddock.__main__ import available_jobs, main
from paddock.schemas import CONFORMED_DDL, struct
from paddock.sources.interchange import read_interchange
from tests.conftest import sf_dir


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "lap_by_lap_data" in listed and "driver_rolling_form" in listed
    assert set(listed) == set(available_jobs())


def test_writes_job_output(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "fastest_laps.csv")
    assert main(["fastest_laps", sf_dir("sf0.001"), "--as-of", "2026-07-01T00:00:00Z", "--out", out]) == 0
    back = read_interchange(spark, out, struct(CONFORMED_DDL["fastest_laps"]))
    assert back.count() > 0
