"""Reading delivered CSV files from storage, column renaming and NaN
handling."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from feedsmith.operators.cleaning import nan_to_null, rename_columns
from feedsmith.plans import loads
from feedsmith.sources.csv_files import read_feed_csv, read_lines
from tests.test_profiles_small import EDGE_CSV, HEADER, MALFORMED_CSV


def _write(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_read_lines_numbers_every_line(spark):
    folder = tempfile.mkdtemp(prefix="feedsmith-csv-")
    _write(folder, "a.csv", EDGE_CSV)
    _write(folder, "b.csv", MALFORMED_CSV)
    rows = read_lines(spark, folder).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(os.path.basename(r["file_name"]), []).append((r["line_no"], r["line"]))
    assert sorted(by_file["a.csv"]) == list(enumerate(EDGE_CSV, 1))
    assert sorted(by_file["b.csv"]) == list(enumerate(MALFORMED_CSV, 1))


def test_reporting_load_from_csv_files_with_reordered_header(spark):
    folder = tempfile.mkdtemp(prefix="feedsmith-csv-")
    _write(folder, "part1.csv", EDGE_CSV[:6])
    order = [1, 0, 2, 3, 4, 5, 6, 7, 8]
    cols = HEADER.split(",")
    swapped = [",".join(cols[i] for i in order)]
    for line in EDGE_CSV[6:]:
        fields = line.split(",")
        swapped.append(",".join(fields[i] for i in order))
    _write(folder, "part2.csv", swapped)
    feed, rejected = read_feed_csv(spark, folder)
    assert rejected.count() == 0
    assert feed.count() == len(EDGE_CSV) - 1
    result = loads.reporting_load(spark, feed, os.path.join(tempfile.mkdtemp(), "out"))
    assert result.metrics["loaded_rows"] == 6
    assert result.fact.where(F.col("user_id") == 1300000000).first()["session_id"] == "unknown"


def test_rename_columns_is_exact(spark):
    df = spark.createDataFrame([(1, 2, 3)], "Iduser int, iduser int, other int")
    assert rename_columns(df, {"Iduser": "user_id", "Missing": "x"}).columns == ["user_id", "iduser", "other"]


def test_nan_to_null(spark):
    df = spark.createDataFrame([(float("nan"), "a"), (1.5, "b")], "v double, s string")
    assert [r["v"] for r in nan_to_null(df).collect()] == [None, 1.5]


def test_line_numbers_hold_across_splits_of_one_file(spark):
    folder = tempfile.mkdtemp(prefix="feedsmith-csv-")
    # Made-up rows: one file large enough to be read in several splits.
    body = [f"{i},5/1/2023 8:{i % 60:02d},d{i},bali,kuta,Show {i},{i},Movie,Web" for i in range(1, 3001)]
    _write(folder, "big.csv", [HEADER] + body)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
        lines = read_lines(spark, folder)
        assert spark.read.text(folder).rdd.getNumPartitions() > 5
        got = sorted((r["line_no"], r["line"]) for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == list(enumerate([HEADER] + body, 1))
