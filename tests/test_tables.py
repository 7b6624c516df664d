"""Replacing a stored table never loses rows."""

import pytest
from pyspark.sql import functions as F

from feedsmith.operators.graph import connected_users
from feedsmith.sources.tables import replace_table, table_exists, table_scan


def values(df):
    return sorted(row[0] for row in df.collect())


def test_failed_write_leaves_the_old_rows(spark, tmp_path):
    path = f"{tmp_path}/table"
    assert not table_exists(spark, path)
    replace_table(spark.range(3), path)
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("made up for the test"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made up for the test"):
        replace_table(broken, path)
    assert table_exists(spark, path)
    assert values(table_scan(spark, path)) == [0, 1, 2]


def test_earlier_frame_keeps_its_version(spark, tmp_path):
    path = f"{tmp_path}/table"
    replace_table(spark.range(3), path)
    before = table_scan(spark, path)
    replace_table(before.where("id > 0"), path)
    assert values(before) == [0, 1, 2]
    assert values(table_scan(spark, path)) == [1, 2]


def test_long_chain_is_one_cluster(spark):
    chain = [*range(2, 301), 1]
    rows = [(user, f"device{i}") for i in range(299) for user in chain[i:i + 2]]
    found = connected_users(spark.createDataFrame(rows, "user_id long, session_id string"))
    assert {(row.cluster_id, row.cluster_size) for row in found.collect()} == {(1, 300)}
    assert found.count() == 300
