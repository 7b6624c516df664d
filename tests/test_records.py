"""Records whose quoted fields hold line breaks, and the grammar of fields."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from feedsmith.functions import coerce_int, parse_timestamp
from feedsmith.operators.cleaning import tolerant_clean
from feedsmith.plans.deliveries import load_files, time_order_report
from feedsmith.schemas import FEED_COLUMNS
from feedsmith.sources import records
from feedsmith.sources.lines import over_long, parse_fields
from feedsmith.sources.tables import table_scan

HEADER = "Iduser,start watching,Device Id,Province,City,Content Name,Playing Time Millisecond,Content Type,Device Type"


def read_fields(text, escaped=False, spanning=True):
    """A plain state machine: the records of a text, as lists of fields."""
    found, fields, field, i, quoted, start = [], [], "", 0, False, True
    while i < len(text):
        c = text[i]
        if escaped and c == "\\" and i + 1 < len(text):
            field, i, start = field + text[i + 1], i + 2, False
            continue
        if quoted:
            if c == '"' and text[i + 1:i + 2] == '"':
                field, i = field + '"', i + 1
            elif c == '"':
                quoted = False
            else:
                field += c
        elif c == '"' and start:
            quoted = True
        elif c == ",":
            fields, field, i, start = fields + [field], "", i + 1, True
            continue
        elif c == "\n" and spanning:
            found, fields, field, i, start = found + [fields + [field]], [], "", i + 1, True
            continue
        else:
            field += c
        i, start = i + 1, False
    return found + [fields + [field]]


@pytest.mark.parametrize("dialect", ["plain", "escaped"])
def test_fields_match_a_state_machine(spark, dialect):
    rng = random.Random(5)
    lines = ["".join(rng.choice('ab,,""\\ ') for _ in range(rng.randrange(1, 14))) for _ in range(3000)]
    found = spark.createDataFrame([(line,) for line in lines], "line string").select("line", parse_fields(F.col("line"), dialect)).collect()
    for line, fields in found:
        assert fields == read_fields(line, dialect == "escaped")[0], line


@pytest.mark.parametrize("block", [2, 7, 100_000])
def test_records_match_a_state_machine(spark, monkeypatch, block):
    monkeypatch.setattr(records, "BLOCK_LINES", block)
    rng = random.Random(block)
    texts = {f"f{i}": "".join(rng.choice('ab,,"""\n\n') for _ in range(rng.randrange(1, 120))) for i in range(150)}
    lines = [(name, n, line) for name, text in texts.items() for n, line in enumerate(text.split("\n"), 1)]
    frame = spark.createDataFrame(lines, "file_name string, line_no long, line string").repartition(3)
    found = {}
    for name, _, line in sorted(map(tuple, records.join_records(frame).collect())):
        found.setdefault(name, []).append(read_fields(line)[0])
    assert found == {name: read_fields(text) for name, text in texts.items()}


def test_a_record_that_crosses_splits_is_loaded(spark, tmp_path):
    # Made-up views; one title is longer than several splits of the file.
    title = "\n\n".join(f'Part {i}, "so called"' for i in range(8))
    rows = [f"{i},{13 + i % 9}/1/2025 8:00,d{i},Bali,Kuta,Show {i},5,Movie,Web" for i in range(1, 40)]
    rows[20] = '99,14/1/2025 8:00,d,Bali,Kuta,"' + title.replace('"', '""') + '",5,Movie,Web'
    rows[30] += ",one,field,more"
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text("\n".join([HEADER, *rows]) + "\n")
    (tmp_path / "in/b.csv").write_text(f"{HEADER}\n7,2/3/2025 8:00,d,Bali,Kuta,Open,5,Movie,Web\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
        assert spark.read.text(f"{tmp_path}/in").rdd.getNumPartitions() > 10
        result = load_files(spark, f"{tmp_path}/in", f"{tmp_path}/out", exports=True)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    found = {row.user_id: row for row in result.fact.collect()}
    assert set(found) == {*range(1, 40), 99} - {21, 31}
    assert found[99].event_type == title and found[99].event_time.day == 14
    assert [(r.line_no, r.n_fields) for r in table_scan(spark, f"{tmp_path}/out/rejected_lines").collect()] == [(32 + title.count("\n"), 12)]
    report = {r.file_name[-5:]: r.time_order for r in table_scan(spark, f"{tmp_path}/out/time_orders").collect()}
    assert report == {"a.csv": "day_first", "b.csv": "ambiguous"}


def test_a_file_without_records_has_an_order(spark):
    lines = spark.createDataFrame([("f", 1, HEADER)], "file_name string, line_no long, line string")
    assert [tuple(r) for r in time_order_report(lines).collect()] == [("f", "any", 0, 0, 0)]


def test_over_long_lines(spark):
    lines = [("f", 1, "x," * 12), ("f", 2, "," * 8), ("f", 3, "," * 9), ("f", 4, "\\," * 9), ("f", 5, '"' + "," * 12), ("f", 6, '"a"b' + "," * 9)]
    found = over_long(spark.createDataFrame(lines, "file_name string, line_no long, line string"), "escaped")
    assert {(r.line_no, r.n_fields) for r in found.collect()} == {(3, 10), (6, 10)}


def test_numbers_are_truncated_from_their_digits(spark):
    cases = {"1999999999999e-12": 1, "-19e-1": -1, "1e3": 1000, "1e9999999999": 0, "1e-9999999999": 0, "0e5": 0, "99999999999999999999": 0,
             "0012.9": 12, ".5": 0, "12e": 0, None: 0, "9223372036854775807": 9223372036854775807}
    found = spark.createDataFrame([(c,) for c in cases], "v string").select("v", coerce_int("v")).collect()
    assert {tuple(row) for row in found} == set(cases.items())


def test_a_number_too_large_for_the_table_keeps_its_row(spark):
    row = dict.fromkeys(FEED_COLUMNS, "x") | {"iduser": "99999999999", "playing_time_ms": "7"}
    rows = spark.createDataFrame([tuple(row.values())], ", ".join(f"{c} string" for c in FEED_COLUMNS))
    assert [(r.user_id, r.play_time_ms) for r in tolerant_clean(rows).collect()] == [(0, 7)]


def test_the_first_format_that_fits_is_read(spark):
    found = spark.createDataFrame([("2/1/2025 3:04",), ("2025-01-02 03:04:05",), ("1/13/2025 3:4",)], "v string").select(
        parse_timestamp("v", "d/M/yyyy H:mm", "yyyy-MM-dd HH:mm:ss")).collect()
    assert [row[0] and row[0].isoformat() for row in found] == ["2025-01-02T03:04:00", "2025-01-02T03:04:05", None]
