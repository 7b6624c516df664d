"""Exact round trips: records written as CSV lines in either dialect parse
back to the same fields, and packed records unpack to the row they came
from.  Field text is drawn at random, odd characters included."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedsmith.operators.packed import repair_packed_rows
from feedsmith.sources.lines import parse_fields, parse_lines

HEADER = ("Iduser,start watching,Device Id,Province,City,Content Name,"
          "Playing Time Millisecond,Content Type,Device Type")

TEXT = st.text(alphabet=st.sampled_from(list('ab ,"\\\'-é1ñ;x')), min_size=1, max_size=12)
RECORDS = st.lists(st.lists(TEXT, min_size=9, max_size=9), min_size=1, max_size=40)


def plain_line(fields):
    return ",".join('"' + f.replace('"', '""') + '"' if any(ch in f for ch in ',"') else f for f in fields)


def escaped_line(fields):
    return ",".join(f.replace("\\", "\\\\").replace(",", "\\,").replace('"', '\\"') for f in fields)


def _parse(spark, lines, dialect):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    return [r[0] for r in df.orderBy("i").select(parse_fields(F.col("line"), dialect)).collect()]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records=RECORDS)
def test_plain_round_trip(spark, records):
    assert _parse(spark, [plain_line(r) for r in records], "plain") == records


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records=RECORDS)
def test_escaped_round_trip(spark, records):
    assert _parse(spark, [escaped_line(r) for r in records], "escaped") == records


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records=RECORDS)
def test_packed_record_unpacks_to_its_row(spark, records):
    # Plain-quoted records containing a comma, packed into one quoted field.
    records = [[f.replace("\\", "") or "v" for f in r] for r in records]
    records = [[r[0] + ",x"] + r[1:] for r in records]
    lines = [HEADER] + ['"' + plain_line(r).replace('"', '""') + '"' for r in records]
    df = spark.createDataFrame([("f.csv", i + 1, line) for i, line in enumerate(lines)],
                               "file_name string, line_no bigint, line string")
    repaired = repair_packed_rows(parse_lines(df, "escaped", keep_positions=True)[0])
    unpacked = parse_lines(spark.createDataFrame(
        [("f.csv", i + 1, line) for i, line in enumerate([HEADER] + [plain_line(r) for r in records])],
        "file_name string, line_no bigint, line string"), "plain")[0]
    assert sorted(map(tuple, repaired.collect())) == sorted(map(tuple, unpacked.collect()))
