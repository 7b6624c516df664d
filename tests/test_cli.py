"""The command-line runner."""

from __future__ import annotations

import os

from feedsmith.__main__ import main


def test_usage_lists_jobs(capsys):
    assert main([]) == 2
    listed = capsys.readouterr().out.split("jobs:")[1].split(", ")
    listed = [name.strip() for name in listed]
    assert "reporting_load" in listed and "csv_scan_escaped" in listed
    assert not [name for name in listed if name.startswith("_")]


def test_runs_a_job(spark, data_root, capsys):
    assert main(["range_check", os.path.join(data_root, "sf0.001"), "5"]) == 0
    assert "passed" in capsys.readouterr().out
