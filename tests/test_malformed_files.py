"""Malformed-file jobs against the plain-Python statement of the same rules
(tests/plain_model.py) over the raw lines at scale 0.01."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from feedsmith import jobs
from feedsmith.operators.packed import SPLIT_COLUMNS
from feedsmith.schemas import FEED_COLUMNS
from tests import plain_model as pm
from tests.conftest import _norm, assert_same_rows, rows_of_spark


@pytest.fixture(scope="module")
def lines(sf):
    path = os.path.join(sf, "feed_lines.parquet")
    return duckdb.connect().execute(
        f"SELECT file_name, line_no, line FROM read_parquet('{path}') ORDER BY file_name, line_no").fetchall()


@pytest.fixture(scope="module")
def escaped(lines):
    return pm.parse_files(lines, escaped=True)


def _counter(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _as_tuples(dict_rows, cols):
    return [tuple(r[c] for c in cols) for r in dict_rows]


ROW_COLS = ["file_name", "line_no", *FEED_COLUMNS]


def test_csv_scan_plain(spark, sf, lines):
    rows, rejected, _ = pm.parse_files(lines, escaped=False)
    assert rejected, "lines with backslash escapes give too many fields under plain rules"
    assert_same_rows(rows_of_spark(jobs.csv_scan(spark, sf)), _counter(_as_tuples(rows, ROW_COLS)))


def test_csv_scan_rejects(spark, sf, lines):
    _, rejected, _ = pm.parse_files(lines, escaped=False)
    text = {(f, no): line for f, no, line in lines}
    expected = [(f, no, text[(f, no)], len(pm.split_line(text[(f, no)], False))) for f, no in rejected]
    assert_same_rows(rows_of_spark(jobs.csv_scan_rejects(spark, sf)), _counter(expected))


def test_csv_scan_escaped(spark, sf, escaped):
    rows, rejected, _ = escaped
    assert not rejected
    assert_same_rows(rows_of_spark(jobs.csv_scan_escaped(spark, sf)), _counter(_as_tuples(rows, ROW_COLS)))


def test_rows_with_nulls_and_quotes(spark, sf, escaped):
    rows = escaped[0]
    with_null = [r for r in rows if any(r[c] is None for c in FEED_COLUMNS)]
    quoted = [r for r in rows if r["iduser"] is not None and '"' in r["iduser"]]
    assert_same_rows(rows_of_spark(jobs.rows_with_nulls(spark, sf)), _counter(_as_tuples(with_null, ROW_COLS)))
    assert_same_rows(rows_of_spark(jobs.rows_with_quotes(spark, sf)), _counter(_as_tuples(quoted, ROW_COLS)))


def test_split_and_attach(spark, sf, escaped):
    rows = escaped[0]
    split = [(r["file_name"], r["line_no"], *(lambda t: (t[0], *t[1]))(pm.split_tokens(r["iduser"]))) for r in rows]
    assert_same_rows(rows_of_spark(jobs.split_packed_rows(spark, sf)), _counter(split))
    attached = [(*_as_tuples([r], ROW_COLS)[0], *pm.split_tokens(r["iduser"])[1]) for r in rows]
    df = jobs.attach_split_fields(spark, sf)
    assert df.columns == ROW_COLS + SPLIT_COLUMNS
    assert_same_rows(rows_of_spark(df), _counter(attached))


def test_profile(spark, sf, escaped):
    rows = escaped[0]
    nulls = sum(r[c] is None for r in rows for c in FEED_COLUMNS)
    expected = (len(rows), nulls, sum(any(r[c] is None for c in FEED_COLUMNS) for r in rows),
                sum(r["iduser"] is not None and '"' in r["iduser"] for r in rows),
                sum(pm.split_tokens(r["iduser"])[0] >= 9 for r in rows))
    assert_same_rows(rows_of_spark(jobs.malformed_feed_profile(spark, sf)), _counter([expected]))


def test_coerce_and_epoch(spark, sf, escaped):
    rows = escaped[0]
    values = {r["iduser"] for r in rows} | {r["playing_time_ms"] for r in rows}
    assert_same_rows(rows_of_spark(jobs.coerce_int_values(spark, sf)),
                     _counter([(v, pm.coerce(v)) for v in values]))
    times = {r["start_watching"] for r in rows}
    assert_same_rows(rows_of_spark(jobs.parse_timestamp_or_epoch_values(spark, sf)),
                     _counter([(v, pm.parse_time(v) or pm.EPOCH) for v in times]))


def test_repair_packed_rows(spark, sf, escaped):
    rows, _, headers = escaped
    repaired = [pm.repair(r, headers[r["file_name"]]) for r in rows]
    assert_same_rows(rows_of_spark(jobs.repair_packed_rows(spark, sf)), _counter(_as_tuples(repaired, ROW_COLS)))
    packed = [r for r in rows if r["iduser"] and "," in r["iduser"] and all(r[c] is None for c in FEED_COLUMNS[1:])]
    assert packed, "the raw lines hold packed records"


def test_tolerant_load_and_summaries(spark, sf, escaped):
    rows = escaped[0]
    fact = pm.number_rows([pm.tolerant_row(r) for r in rows])
    assert_same_rows(rows_of_spark(jobs.tolerant_load(spark, sf)), _counter(fact))
    by_province, by_type = {}, {}
    for r in fact:
        by_province.setdefault(r[7], set()).add(r[1])
        by_type.setdefault(r[5], set()).add(r[1])
    assert_same_rows(rows_of_spark(jobs.tolerant_users_by_province(spark, sf)),
                     _counter([(k, len(v)) for k, v in by_province.items()]))
    assert_same_rows(rows_of_spark(jobs.tolerant_users_by_content_type(spark, sf)),
                     _counter([(k, len(v)) for k, v in by_type.items()]))


def test_tolerant_load_repaired(spark, sf, escaped):
    rows, _, headers = escaped
    fact = pm.number_rows([pm.tolerant_row(pm.repair(r, headers[r["file_name"]])) for r in rows])
    assert_same_rows(rows_of_spark(jobs.tolerant_load_repaired(spark, sf)), _counter(fact))
