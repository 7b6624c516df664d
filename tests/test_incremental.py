"""Incremental loads: per-date partition replacement, resuming unloaded
files from the load log, and keeping old content when a check fails."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from feedsmith.plans import loads
from feedsmith.sources.feed import read_feed
from feedsmith.sources.tables import table_scan


@pytest.fixture()
def feed(spark, sf):
    return read_feed(spark, os.path.join(sf, "view_feed.parquet"))


def test_load_writes_its_figures(spark, feed):
    target = tempfile.mkdtemp(prefix="feedsmith-report-")
    result = loads.enriched_load(spark, feed, target)
    assert table_scan(spark, f"{target}/load_report").first().asDict() == result.metrics


def test_failed_check_keeps_old_table(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="feedsmith-overwrite-"), "fact")
    # A made-up fact row.
    row = (1, 5, "d1", "T", dt.datetime(2025, 1, 1), "Movie", "Web", "Bali", "Kuta", "Bali, Kuta", 10)
    schema = ("id long, user_id int, session_id string, event_type string, event_time timestamp_ntz, "
              "content_type string, device_type string, province string, city string, location string, "
              "play_time_ms int")
    loads.overwrite_fact(spark, spark.createDataFrame([row], schema), target)
    bad = spark.createDataFrame([row[:3] + ("x" * 300,) + row[4:]], schema)
    with pytest.raises(loads.ConformanceError):
        loads.overwrite_fact(spark, bad, target)
    assert [tuple(r) for r in table_scan(spark, target).collect()] == [row]
