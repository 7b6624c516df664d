"""Delivery reports on small hand-made feeds; every row is made up for the
tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from feedsmith.plans.reports import late_rows_report, resent_files, split_quarantine

COLS = ["iduser", "start_watching", "device_id", "province", "city", "content_name",
        "playing_time_ms", "content_type", "device_type", "source_file", "loaded_at"]
SCHEMA = ", ".join(f"{c} string" for c in COLS[:-1]) + ", loaded_at timestamp_ntz"


def _feed(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _row(uid, start, file, loaded, title="T", play="10", device="d1"):
    return (uid, start, device, "bali", "kuta", title, play, "Movie", "Web", file, loaded)


def test_resent_files_need_equal_multisets(spark):
    # Made-up deliveries: b repeats a in another order, c repeats a row of a
    # once too often, d differs from a only by a null against a null token.
    t = dt.datetime
    a = [_row("1", "5/1/2025 8:00", "views/2025-05-01/a.csv", t(2025, 5, 2, 1)),
         _row("2", "5/1/2025 9:00", "views/2025-05-01/a.csv", t(2025, 5, 2, 1)),
         _row("2", "5/1/2025 9:00", "views/2025-05-01/a.csv", t(2025, 5, 2, 1)),
         _row(None, "5/1/2025 9:00", "views/2025-05-01/a.csv", t(2025, 5, 2, 1))]
    b = [r[:9] + ("views/2025-05-01/a-resent.csv", t(2025, 5, 2, 6)) for r in reversed(a)]
    c = [r[:9] + ("views/2025-05-01/c.csv", t(2025, 5, 2, 7)) for r in a + a[:1]]
    d = [r[:9] + ("views/2025-05-01/d.csv", t(2025, 5, 2, 8)) for r in a[:3]]
    d.append(_row("NA", "5/1/2025 9:00", "views/2025-05-01/d.csv", t(2025, 5, 2, 8)))
    out = {(r[0], r[1], r[2]) for r in resent_files(_feed(spark, a + b + c + d)).collect()}
    assert out == {("views/2025-05-01/a-resent.csv", "views/2025-05-01/a.csv", 4)}


def test_late_rows_cutoff_is_the_day_before(spark):
    t = dt.datetime
    file = "views/2025-05-10/x.csv"
    rows = [_row("1", "5/9/2025 0:00", file, t(2025, 5, 11)),    # on the cutoff: not late
            _row("1", "5/8/2025 23:59", file, t(2025, 5, 11)),   # just before: late
            _row("1", "4/20/2025 3:00", file, t(2025, 5, 11)),   # late
            _row("1", "yesterday", file, t(2025, 5, 11))]        # unparsable: never late
    out = late_rows_report(_feed(spark, rows)).collect()
    assert [(r["source_file"], r["file_date"], r["late_rows"], r["earliest"]) for r in out] == [
        (file, dt.date(2025, 5, 10), 2, t(2025, 4, 20, 3))]


def test_quarantine_takes_the_first_reason(spark):
    t = dt.datetime(2025, 5, 2)
    f = "views/2025-05-01/a.csv"
    rows = [_row(None, "bad", f, t, play="-1"), _row("-3", "bad", f, t), _row("5", "bad", f, t, play="-1"),
            _row("5", "5/1/2025 8:00", f, t, play="-1"), _row("5", "5/1/2025 8:00", f, t),
            _row("1300000000", "5/1/2025 8:00", f, t), _row("NULL", "5/1/2025 8:00", f, t)]
    passed, bad = split_quarantine(_feed(spark, rows))
    assert [r["reason"] for r in bad.orderBy(F.monotonically_increasing_id()).collect()] == [
        "missing_id", "id_out_of_range", "bad_time", "negative_play_time", "id_out_of_range", "missing_id"]
    assert passed.count() == 1
