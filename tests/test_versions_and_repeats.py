"""Published versions, and repeats found by hashes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from feedsmith.sources.versions import PublishedTable


def test_only_the_newest_versions_stay(spark, tmp_path):
    table = PublishedTable(spark, f"{tmp_path}/t", keep=2)
    assert [table.publish(spark.range(n)) for n in (1, 2, 3)] == [1, 2, 3]
    assert table.versions() == [2, 3]
    assert not (tmp_path / "t/versions/version=1").exists()
    with table.reader() as rows:
        for n in (4, 5, 6):
            table.publish(spark.range(n))
        assert table.versions() == [3, 5, 6]
        assert rows.count() == 3
    assert table.expired() == [3]
    table.publish(spark.range(7))
    assert table.versions() == [6, 7]


def test_a_failed_load_changes_no_version(spark, tmp_path):
    table = PublishedTable(spark, f"{tmp_path}/t", keep=1)
    table.publish(spark.range(3))
    with pytest.raises(Exception, match="made up for the test"):
        table.publish(spark.range(3).select(F.raise_error(F.lit("made up for the test")).cast("string").alias("x")))
    assert table.versions() == [1]
    table.publish(spark.range(5))
    assert table.version(table.versions()[-1]).count() == 5


def test_versions_of_earlier_runs_are_listed_not_removed(spark, tmp_path):
    PublishedTable(spark, f"{tmp_path}/t", keep=1).publish(spark.range(3))
    later = PublishedTable(spark, f"{tmp_path}/t", keep=1)
    later.publish(spark.range(4))
    assert later.versions() == [1, 2] and later.expired() == [1]
