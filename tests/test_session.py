"""Where jobs put their checkpoints and tables."""

from __future__ import annotations

from feedsmith import session


def test_checkpoint_dir_comes_from_the_session(spark):
    assert session.checkpoint_dir(spark) == spark.sparkContext.getCheckpointDir()


def test_output_root_prefers_the_setting(spark):
    old = spark.conf.get(session.OUTPUT_ROOT_KEY, None)
    try:
        spark.conf.set(session.OUTPUT_ROOT_KEY, "/shared/tables/")
        assert session.table_path(spark, "reporting") == "/shared/tables/reporting"
        assert session.fresh_folder(spark, "x") != session.fresh_folder(spark, "x")
    finally:
        if old is None:
            spark.conf.unset(session.OUTPUT_ROOT_KEY)
        else:
            spark.conf.set(session.OUTPUT_ROOT_KEY, old)
    assert session.output_root(spark).startswith(session.checkpoint_dir(spark).rstrip("/"))


def test_data_path_names_the_table_file():
    assert session.data_path("/data/feeds", "view_feed") == "/data/feeds/view_feed.parquet"
    assert session.data_path("s3a://bucket/feeds/", "feed_lines") == "s3a://bucket/feeds/feed_lines.parquet"
