"""Plan shape and algebraic laws: no Python in the hot path, top-1 trimmed
before the shuffle, columns pruned at the scan, results independent of
partitioning, dedup idempotent, ids dense."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from feedsmith import jobs
from feedsmith.operators.dedup import keep_latest
from feedsmith.operators.keys import dense_ids
from feedsmith.plans import loads
from feedsmith.sources.feed import read_feed
from tests.conftest import rows_of_spark


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_keep_latest_and_earliest_trim_before_shuffle(spark, sf):
    for job in (jobs.keep_latest, jobs.keep_earliest):
        plan = _plan(job(spark, sf))
        assert "WindowGroupLimit" in plan
        assert plan.index("WindowGroupLimit") != plan.rindex("WindowGroupLimit"), "partial and final limits"


def test_no_python_in_batch_jobs(spark, sf):
    for job in (jobs.reporting_clean, jobs.keep_latest, jobs.csv_scan_escaped, jobs.repair_packed_rows,
                jobs.file_quality_report, jobs.approx_users_by_province, jobs.late_rows_report):
        plan = _plan(job(spark, sf))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_scan_reads_only_needed_columns(spark, sf):
    df = jobs.late_rows_report(spark, sf)
    text = df._jdf.queryExecution().executedPlan().toString()
    schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert "source_file" in schema and "start_watching" in schema
    assert "content_name" not in schema and "device_id" not in schema


def test_viewing_sessions_clean_the_feed_once(spark, sf):
    sessions = jobs.viewing_sessions(spark, sf)
    sessions.collect()
    final = _plan(sessions).split("== Initial Plan ==")[0]
    assert final.count("FileScan") == 1, "the views are shared by all steps that need them"


def test_keep_latest_is_idempotent(spark, sf):
    once = jobs.keep_latest(spark, sf)
    assert rows_of_spark(keep_latest(once)) == rows_of_spark(once)


def test_reporting_fact_independent_of_partitioning(spark, sf):
    feed = read_feed(spark, os.path.join(sf, "view_feed.parquet"))
    root = tempfile.mkdtemp(prefix="feedsmith-parts-")
    a = loads.reporting_load(spark, feed.repartition(1), f"{root}/a", summaries=False).fact
    b = loads.reporting_load(spark, feed.repartition(13, "province"), f"{root}/b", summaries=False).fact
    assert rows_of_spark(a) == rows_of_spark(b)


def test_dense_ids_are_one_to_n_even_for_repeated_rows(spark):
    # Made-up rows: one value repeated many times, plus a few others and a null.
    rows = [("hot",)] * 500 + [("a",), ("z",), (None,)]
    df = spark.createDataFrame(rows, "v string").withColumn("tb", F.monotonically_increasing_id())
    out = dense_ids(df, ["v"], tiebreak=["tb"], partitions=7).collect()
    ids = sorted(r["id"] for r in out)
    assert ids == list(range(1, len(rows) + 1))
    by_id = {r["id"]: r["v"] for r in out}
    assert by_id[1] == "a" and by_id[len(rows)] is None and by_id[len(rows) - 1] == "z"


def test_dense_ids_can_start_after_existing_ids(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "v int")
    assert sorted((r["v"], r["id"]) for r in dense_ids(df, ["v"], start=101).collect()) == [
        (1, 101), (2, 102), (3, 103)]


def test_keep_latest_with_one_key_holding_a_third_of_rows(spark):
    # Made-up rows: one (user, device, title) key with 3,000 views, 6,000 other keys.
    import datetime as dt
    base = dt.datetime(2025, 1, 1)
    rows = [(7, "hot", "T", base + dt.timedelta(minutes=i), "Movie", "Web", "P", "C", "P, C", i)
            for i in range(3000)]
    rows += [(i, f"d{i}", "T", base, "Clip", "iOS", "P", "C", "P, C", i) for i in range(6000)]
    rows.append((7, "hot", "T", None, "Series", "Web", "P", "C", "P, C", 1))
    schema = ("user_id int, session_id string, event_type string, event_time timestamp_ntz, content_type string, "
              "device_type string, province string, city string, location string, play_time_ms int")
    df = spark.createDataFrame(rows, schema).repartition(9)
    out = {(r[0], r[1]): r for r in keep_latest(df).collect()}
    assert len(out) == 6001
    hot = out[(7, "hot")]
    assert hot["event_time"] is None and hot["content_type"] == "Series"


def test_rank_keep_all_splits_a_hot_key(spark):
    # Made-up rows: one key with 2,000 rows, 700 of them identical, plus small keys.
    import datetime as dt
    from feedsmith.operators.dedup import rank_keep_all
    base = dt.datetime(2025, 1, 1)
    hot = [(7, "hot", "T", base + dt.timedelta(minutes=i % 1300), "Movie", "Web", "P", "C", "P, C", 1)
           for i in range(1300)]
    hot += [(7, "hot", "T", None, "Clip", "Web", "P", "C", "P, C", 2)] * 700
    small = [(i, "d", "T", base, "Clip", "iOS", "P", "C", "P, C", i) for i in range(300)]
    schema = ("user_id int, session_id string, event_type string, event_time timestamp_ntz, content_type string, "
              "device_type string, province string, city string, location string, play_time_ms int")
    out = rank_keep_all(spark.createDataFrame(hot + small, schema).repartition(5)).collect()
    hot_rows = sorted((r["row_num"], r["event_time"]) for r in out if r["session_id"] == "hot")
    assert [n for n, _ in hot_rows] == list(range(1, 2001))
    assert all(t is None for _, t in hot_rows[:700])
    later = [t for _, t in hot_rows[700:]]
    assert later == sorted(later, reverse=True)
    assert all(r["row_num"] == 1 for r in out if r["session_id"] == "d")
