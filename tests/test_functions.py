"""Column expressions on small hand-made rows, odd values included.  All
values are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedsmith.functions import (
    clamp, coerce_int, location, null_if_token, parse_timestamp, parse_timestamp_or_epoch,
    title_case,
)
from feedsmith.schemas import NULL_TOKENS


def _one_col(spark, values, fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_title_case_runs_of_letters(spark):
    values = ["pare-pare", "ka'lo", "14th", "  x ", "", None, "göBEL ñeve", "DKI JAKARTA", "o'neil-smith 2nd"]
    expected = ["Pare-Pare", "Ka'Lo", "14Th", "  X ", "", None, "Göbel Ñeve", "Dki Jakarta", "O'Neil-Smith 2Nd"]
    assert _one_col(spark, values, title_case) == expected


def test_title_case_laws(spark):
    values = ["bAnDuNg", "BANDUNG", "bandung", "sul-sel", "ÉCOLE d'été"]
    once = _one_col(spark, values, title_case)
    twice = _one_col(spark, once, title_case)
    assert once == twice
    assert len(set(once[:3])) == 1


def test_null_tokens_are_exact(spark):
    values = list(NULL_TOKENS) + ["", " NA", "na", "Null", "0", "x"]
    out = _one_col(spark, values, null_if_token)
    assert out[:len(NULL_TOKENS) + 1] == [None] * (len(NULL_TOKENS) + 1)
    assert out[len(NULL_TOKENS) + 1:] == [" NA", "na", "Null", "0", "x"]


def test_parse_timestamp_strict_form(spark):
    values = ["1/5/2024 7:03", "12/31/2024 23:59", "2/30/2025 10:00", "3/5/2025 25:10",
              "2025-03-05 19:00:00", "1/5/2024 7:3", "1/5/2024  7:03", " 1/5/2024 7:03",
              "13/1/2024 1:00", "2/29/2024 0:00", "yesterday", None, "01/05/2024 07:03"]
    expected = [dt.datetime(2024, 1, 5, 7, 3), dt.datetime(2024, 12, 31, 23, 59), None, None, None,
                None, None, None, None, dt.datetime(2024, 2, 29), None, None, dt.datetime(2024, 1, 5, 7, 3)]
    assert _one_col(spark, values, parse_timestamp) == expected


def test_parse_timestamp_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert _one_col(spark, ["3/10/2024 2:30"], parse_timestamp) == [dt.datetime(2024, 3, 10, 2, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_parse_timestamp_or_epoch(spark):
    assert _one_col(spark, ["bad", None, "5/1/2023 8:00"], parse_timestamp_or_epoch) == [
        dt.datetime(1970, 1, 1), dt.datetime(1970, 1, 1), dt.datetime(2023, 5, 1, 8)]


@pytest.mark.parametrize("text,number", [
    ("12.9", 12), ("-5", -5), ("-12.9", -12), ("1e3", 1000), ("12.", 12), ("+7", 7),
    ("abc", 0), ("12e", 0), ("123ms", 0), ("-", 0), (None, 0), ("", 0), (" 12", 0),
    ('"105,5/7/2023 16:00,d6"', 0), ("u123", 0),
])
def test_coerce_int(spark, text, number):
    assert _one_col(spark, [text], coerce_int) == [number]


def test_clamp_keeps_null(spark):
    df = spark.createDataFrame([(-3,), (5,), (20,), (None,)], "v int")
    assert [r[0] for r in df.select(clamp("v", 0, 10)).collect()] == [0, 5, 10, None]
    assert [r[0] for r in df.select(clamp("v", 0)).collect()] == [0, 5, 20, None]


def test_location_null_when_either_missing(spark):
    df = spark.createDataFrame([("Bali", "Ubud"), (None, "Ubud"), ("Bali", None)], "p string, c string")
    assert [r[0] for r in df.select(location("p", "c")).collect()] == ["Bali, Ubud", None, None]
