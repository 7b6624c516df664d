"""The four load profiles on small hand-made CSV files covering the edge
cases: repeats, ties, bad and missing times, out-of-range and junk ids,
commas and quotes in titles, packed records and backslash escapes."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from feedsmith.operators.packed import repair_packed_rows
from feedsmith.plans import loads
from feedsmith.sources.lines import line_parser, parse_lines

HEADER = ("Iduser,start watching,Device Id,Province,City,Content Name,"
          "Playing Time Millisecond,Content Type,Device Type")

# Made-up viewing rows for the test.
EDGE_CSV = [
    HEADER,
    "101,5/1/2023 8:00,d1,jawa barat,bandung,Show A,1000,Series,Android",
    "101,5/1/2023 8:00,d1,jawa barat,bandung,Show A,1000,Series,Android",
    "101,5/2/2023 9:30,d1,DKI JAKARTA,jakarta,Show A,2000,Series,Android",
    '102,5/1/2023 10:00,d2,sulawesi selatan,pare-pare,"Cops, Robbers",-50,Movie,iOS',
    "-7,5/3/2023 11:00,d3,bali,denpasar,Show B,300,Movie,Web",
    ",5/3/2023 12:00,d3,bali,denpasar,Show B,,Movie,Web",
    "103,not a date,d4,bali,ubud,Show C,400,Live,TV",
    "103,5/4/2023 13:00,d4,bali,ubud,Show C,500,Live,TV",
    "1300000000,5/5/2023 14:00,,,NA,Show D,600,,Web",
    "104,5/6/2023 15:00,d5,bali,kuta,Show E,700,Movie,Web",
    "104,5/6/2023 15:00,d5,bali,kuta,Show E,800,Series,Web",
]

# Made-up malformed file: packed records, a junk id, a fraction, an ISO time,
# backslash escapes and a repeated line.
MALFORMED_CSV = [
    HEADER,
    '"105,5/7/2023 16:00,d6,aceh,sabang,""Cops, Robbers"",900,Movie,Web"',
    '"106,5/7/2023 17:00,,aceh,sabang,Show F,950,Movie,Web"',
    "abc,5/8/2023 18:00,d7,aceh,sabang,Show G,12.9,Movie,Web",
    r'-9,2023-05-08 19:00:00,d8,aceh,,"Say \"Hi\"",-5,Live,TV',
    r"107,5/9/2023 20:00,d9,aceh,sabang,One\, Two,100,Live,TV",
    r"107,5/9/2023 20:00,d9,aceh,sabang,One\, Two,100,Live,TV",
]

T = dt.datetime
EPOCH = T(1970, 1, 1)


def _lines(spark, rows, name="inbound/2023-05-01/f.csv"):
    return spark.createDataFrame([(name, i + 1, line) for i, line in enumerate(rows)],
                                 "file_name string, line_no bigint, line string")


def _feed(spark, rows):
    parsed = parse_lines(_lines(spark, rows), "plain")[0]
    return parsed.drop("line_no").withColumnRenamed("file_name", "source_file").withColumn(
        "loaded_at", F.lit("2023-05-10 00:00:00").cast("timestamp_ntz")).select(
        "iduser", "start_watching", "device_id", "province", "city", "content_name",
        "playing_time_ms", "content_type", "device_type", "source_file", "loaded_at")


@pytest.fixture()
def target():
    return os.path.join(tempfile.mkdtemp(prefix="feedsmith-profile-"), "out")


def _rows(df):
    return [tuple(r) for r in df.orderBy("id").collect()]


def test_reporting_profile(spark, target):
    result = loads.reporting_load(spark, _feed(spark, EDGE_CSV), target)
    assert _rows(result.fact) == [
        (1, 0, "d3", "Show B", T(2023, 5, 3, 12), "Movie", "Web", "Bali", "Denpasar", "Bali, Denpasar", 0),
        (2, 101, "d1", "Show A", T(2023, 5, 2, 9, 30), "Series", "Android", "Dki Jakarta", "Jakarta",
         "Dki Jakarta, Jakarta", 2000),
        (3, 102, "d2", "Cops, Robbers", T(2023, 5, 1, 10), "Movie", "iOS", "Sulawesi Selatan", "Pare-Pare",
         "Sulawesi Selatan, Pare-Pare", 0),
        (4, 103, "d4", "Show C", None, "Live", "TV", "Bali", "Ubud", "Bali, Ubud", 400),
        (5, 104, "d5", "Show E", T(2023, 5, 6, 15), "Movie", "Web", "Bali", "Kuta", "Bali, Kuta", 700),
        (6, 1300000000, "unknown", "Show D", T(2023, 5, 5, 14), "unknown", "Web", "Unknown", "Unknown",
         "Unknown, Unknown", 600),
    ]
    assert result.metrics == {"rows": 11, "invalid_times": 1, "loaded_rows": 6}
    provinces = {r[0]: r[1] for r in result.summaries["users_by_province"].collect()}
    assert provinces == {"Bali": 3, "Dki Jakarta": 1, "Sulawesi Selatan": 1, "Unknown": 1}
    types = {r[0]: r[1] for r in result.summaries["users_by_content_type"].collect()}
    assert types == {"Live": 1, "Movie": 3, "Series": 1, "unknown": 1}


def test_enriched_profile(spark, target):
    result = loads.enriched_load(spark, _feed(spark, EDGE_CSV), target)
    assert result.fact.columns == ["id", "user_id", "session_id", "event_type", "event_time",
                                   "content_type", "device_type", "location", "play_time_ms"]
    assert [r[7] for r in _rows(result.fact)] == [
        "Bali, Denpasar", "Dki Jakarta, Jakarta", "Sulawesi Selatan, Pare-Pare", "Bali, Ubud",
        "Bali, Kuta", "Unknown, Unknown"]


def test_basic_profile(spark, target):
    result = loads.basic_load(spark, _feed(spark, EDGE_CSV), target)
    assert _rows(result.fact) == [
        (1, 0, "d3", "Show B", T(2023, 5, 3, 11)),
        (2, 101, "d1", "Show A", T(2023, 5, 1, 8)),
        (3, 102, "d2", "Cops, Robbers", T(2023, 5, 1, 10)),
        (4, 103, "d4", "Show C", T(2023, 5, 4, 13)),
        (5, 104, "d5", "Show E", T(2023, 5, 6, 15)),
        (6, 1200000000, "0", "Show D", T(2023, 5, 5, 14)),
    ]
    assert result.metrics["repeated_rows"] == 1
    assert result.metrics["out_of_range_ids"] == 2


def test_basic_profile_fails_on_empty_feed(spark, target):
    with pytest.raises(ValueError):
        loads.basic_load(spark, _feed(spark, [HEADER]), target)


def test_reporting_fails_before_writing_on_long_text(spark, target):
    rows = [HEADER, "1,5/1/2023 8:00,d1,bali,kuta," + "x" * 256 + ",10,Movie,Web"]
    with pytest.raises(loads.ConformanceError):
        loads.reporting_load(spark, _feed(spark, rows), target)
    assert not os.path.exists(target)


def test_repair_restores_packed_records(spark, target):
    rows = parse_lines(_lines(spark, MALFORMED_CSV), "escaped", keep_positions=True)[0]
    repaired = {r["line_no"]: r for r in repair_packed_rows(rows).collect()}
    assert repaired[2]["iduser"] == "105" and repaired[2]["content_name"] == "Cops, Robbers"
    assert repaired[3]["iduser"] == "106" and repaired[3]["device_id"] is None
    assert repaired[3]["device_type"] == "Web"
    assert repaired[4]["iduser"] == "abc"


def test_headers_in_another_order(spark):
    reordered = ["Iduser,Device Id,start watching,Province,City,Content Name,"
                 "Playing Time Millisecond,Content Type,Device Type",
                 "101,d1,5/1/2023 8:00,bali,kuta,Show A,10,Movie,Web"]
    row = parse_lines(_lines(spark, reordered), "plain")[0].first()
    assert (row["iduser"], row["device_id"], row["start_watching"]) == ("101", "d1", "5/1/2023 8:00")


def test_one_parser_takes_files_with_other_headers(spark):
    parse = line_parser("plain")
    # Made-up files of one row each.
    for header, row in [(HEADER, "101,5/1/2023 8:00,d1"), ("Device Id,start watching,Iduser", "d1,5/1/2023 8:00,101")]:
        found = parse(_lines(spark, [header, row])).first()
        assert (found["iduser"], found["device_id"], found["start_watching"], found["n_fields"]) == ("101", "d1", "5/1/2023 8:00", 3)


def test_lines_with_too_many_fields_are_set_aside(spark):
    rows, rejected = parse_lines(_lines(spark, [HEADER, "1,2,3,4,5,6,7,8,9,10", "1,2"]), "plain")
    assert [r["line_no"] for r in rejected.collect()] == [2]
    short = rows.first()
    assert short["start_watching"] == "2" and short["device_type"] is None


def test_reporting_and_tolerant_profiles_on_empty_input(spark, target):
    result = loads.reporting_load(spark, _feed(spark, [HEADER]), target)
    assert result.fact.count() == 0
    assert result.metrics["loaded_rows"] == 0
    assert result.summaries["users_by_province"].count() == 0
    rows = parse_lines(_lines(spark, [HEADER]), "escaped")[0]
    assert loads.tolerant_load(spark, rows, target + "-tolerant").fact.count() == 0


def test_overflowing_id_fails_reporting_but_clips_in_basic(spark, target):
    rows = [HEADER, "3000000000,5/1/2023 8:00,d1,bali,kuta,Show A,10,Movie,Web"]
    with pytest.raises(loads.ConformanceError):
        loads.reporting_load(spark, _feed(spark, rows), target)
    basic = loads.basic_load(spark, _feed(spark, rows), target + "-basic")
    assert [r["user_id"] for r in basic.fact.collect()] == [1200000000]


def test_half_play_time_rounds_in_reporting_and_truncates_in_tolerant(spark, target):
    rows = [HEADER, "7,5/1/2023 8:00,d1,bali,kuta,Show A,12.5,Movie,Web",
            "8,5/1/2023 8:00,d1,bali,kuta,Show A,-12.5,Movie,Web"]
    reporting = loads.reporting_load(spark, _feed(spark, rows), target)
    assert sorted(r["play_time_ms"] for r in reporting.fact.collect()) == [0, 13]
    tolerant = loads.tolerant_load(spark, parse_lines(_lines(spark, rows), "escaped")[0], target + "-t")
    assert sorted(r["play_time_ms"] for r in tolerant.fact.collect()) == [-12, 12]
