"""Values at the edge of what the feed's number and time rules accept."""

from pyspark.sql import functions as F

from feedsmith.functions import coerce_int, parse_timestamp


def test_numbers_truncate_before_any_rounding(spark):
    rows = ["0.99999999999", "-1.99999999999", "12.", "1.5e1", "7\n", "12e", None]
    found = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "i int, t string").orderBy("i").select(coerce_int("t")).collect()
    assert [row[0] for row in found] == [0, -1, 12, 15, 0, 0, 0]


def test_time_with_a_trailing_newline_is_invalid(spark):
    found = spark.createDataFrame([("3/5/2025 9:10",), ("3/5/2025 9:10\n",)], "t string")
    assert [row[0] for row in found.select(parse_timestamp("t").isNull()).collect()] == [False, True]


def test_equal_rows_are_numbered_by_id(spark):
    from feedsmith.operators.keys import dense_ids

    rows = spark.createDataFrame([(i, "same") for i in (5, 3, 9, 1)], "old long, name string").repartition(4)
    found = dense_ids(rows, ["name"], id_col="new", tiebreak=["old"]).orderBy("new").select("old").collect()
    assert [row[0] for row in found] == [1, 3, 5, 9]
    assert rows.select(F.count("*")).first()[0] == 4
