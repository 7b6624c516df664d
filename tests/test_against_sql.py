"""Each job compared row for row with its DuckDB statement at scale 0.01 and
on the odd tables (nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import os

import pytest

from feedsmith import duckdb_sql as sql
from feedsmith import jobs
from tests.conftest import assert_same_rows, duck_connection, rows_of_duck, rows_of_spark

CASES = {
    "feed_typed_read": (jobs.feed_typed_read, sql.FEED_TYPED_SQL),
    "fill_constant": (jobs.fill_constant, sql.FILL_CONSTANT_SQL),
    "fill_by_type": (jobs.fill_by_type, sql.FILL_BY_TYPE_SQL),
    "parse_timestamp": (jobs.parse_timestamp_values, sql.PARSE_TIMESTAMP_SQL),
    "clamp_values": (jobs.clamp_values, sql.CLAMP_VALUES_SQL),
    "title_case_places": (jobs.title_case_places, sql.TITLE_CASE_PLACES_SQL),
    "build_location": (jobs.build_location, sql.BUILD_LOCATION_SQL),
    "drop_invalid_timestamps": (jobs.drop_invalid_timestamps, sql.DROP_INVALID_TIMESTAMPS_SQL),
    "reporting_clean": (jobs.reporting_clean, sql.REPORTING_CLEAN_SQL),
    "keep_latest": (jobs.keep_latest, sql.KEEP_LATEST_SQL),
    "keep_earliest": (jobs.keep_earliest, sql.KEEP_EARLIEST_SQL),
    "rank_keep_all": (jobs.rank_keep_all, sql.RANK_KEEP_ALL_SQL),
    "reporting_load": (jobs.reporting_load, sql.REPORTING_FACT_SQL),
    "reporting_users_by_province": (jobs.reporting_users_by_province, sql.USERS_BY_PROVINCE_SQL),
    "reporting_users_by_content_type": (jobs.reporting_users_by_content_type, sql.USERS_BY_CONTENT_TYPE_SQL),
    "enriched_load": (jobs.enriched_load, sql.ENRICHED_FACT_SQL),
    "basic_load": (jobs.basic_load, sql.BASIC_FACT_SQL),
    "null_profile": (jobs.null_profile, sql.NULL_PROFILE_SQL),
    "duplicate_count": (jobs.duplicate_count, sql.DUPLICATE_COUNT_SQL),
    "distinct_rows": (jobs.distinct_rows, sql.DISTINCT_ROWS_SQL),
    "duplicate_row_listing": (jobs.duplicate_row_listing, sql.DUPLICATE_ROW_LISTING_SQL),
    "invalid_timestamp_count": (jobs.invalid_timestamp_count, sql.INVALID_TIMESTAMP_COUNT_SQL),
    "range_check": (jobs.range_check, sql.RANGE_CHECK_SQL),
    "quality_checks_report": (jobs.quality_checks_report, sql.QUALITY_CHECKS_REPORT_SQL),
    "file_quality_report": (jobs.file_quality_report, sql.FILE_QUALITY_REPORT_SQL),
    "target_conformance_check": (jobs.target_conformance_check, sql.TARGET_CONFORMANCE_CHECK_SQL),
    "late_rows_report": (jobs.late_rows_report, sql.LATE_ROWS_REPORT_SQL),
    "resent_file_detection": (jobs.resent_file_detection, sql.RESENT_FILE_DETECTION_SQL),
    "bad_row_quarantine": (jobs.bad_row_quarantine, sql.BAD_ROW_QUARANTINE_SQL),
    "table_scan": (jobs.table_scan_fact, sql.TABLE_SCAN_SQL),
    "table_overwrite": (jobs.table_overwrite, sql.TABLE_SCAN_SQL),
    "surrogate_key": (jobs.surrogate_key, sql.SURROGATE_KEY_SQL),
    "fact_upsert_latest": (jobs.fact_upsert_latest, sql.FACT_UPSERT_LATEST_SQL),
    "daily_partition_load": (jobs.daily_partition_load, sql.DAILY_PARTITION_LOAD_SQL),
    "resume_unloaded_files": (jobs.resume_unloaded_files, sql.RESUME_UNLOADED_FILES_SQL),
    "csv_scan": (jobs.csv_scan, sql.CSV_SCAN_SQL),
    "csv_scan_rejects": (jobs.csv_scan_rejects, sql.CSV_SCAN_REJECTS_SQL),
    "csv_scan_escaped": (jobs.csv_scan_escaped, sql.CSV_SCAN_ESCAPED_SQL),
    "rows_with_nulls": (jobs.rows_with_nulls, sql.ROWS_WITH_NULLS_SQL),
    "rows_with_quotes": (jobs.rows_with_quotes, sql.ROWS_WITH_QUOTES_SQL),
    "split_packed_rows": (jobs.split_packed_rows, sql.SPLIT_PACKED_ROWS_SQL),
    "attach_split_fields": (jobs.attach_split_fields, sql.ATTACH_SPLIT_FIELDS_SQL),
    "malformed_feed_profile": (jobs.malformed_feed_profile, sql.MALFORMED_FEED_PROFILE_SQL),
    "repair_packed_rows": (jobs.repair_packed_rows, sql.REPAIR_PACKED_ROWS_SQL),
    "coerce_int": (jobs.coerce_int_values, sql.COERCE_INT_SQL),
    "parse_timestamp_or_epoch": (jobs.parse_timestamp_or_epoch_values, sql.PARSE_TIMESTAMP_OR_EPOCH_SQL),
    "tolerant_load": (jobs.tolerant_load, sql.TOLERANT_LOAD_SQL),
    "tolerant_load_repaired": (jobs.tolerant_load_repaired, sql.TOLERANT_LOAD_REPAIRED_SQL),
    "tolerant_users_by_province": (jobs.tolerant_users_by_province, sql.TOLERANT_USERS_BY_PROVINCE_SQL),
    "tolerant_users_by_content_type": (jobs.tolerant_users_by_content_type, sql.TOLERANT_USERS_BY_CONTENT_TYPE_SQL),
    "shared_device_clusters": (jobs.shared_device_clusters, sql.SHARED_DEVICE_CLUSTERS_SQL),
    "fact_history": (jobs.fact_history, sql.FACT_HISTORY_SQL),
    "users_by_province_trend": (jobs.users_by_province_trend, sql.USERS_BY_PROVINCE_TREND_SQL),
    "fact_version_retention": (jobs.fact_version_retention, sql.FACT_VERSION_RETENTION_SQL),
    "fact_reconciliation": (jobs.fact_reconciliation, sql.FACT_RECONCILIATION_SQL),
    "related_titles": (jobs.related_titles, sql.RELATED_TITLES_SQL),
    "viewing_sessions": (jobs.viewing_sessions, sql.VIEWING_SESSIONS_SQL),
    "simultaneous_devices": (jobs.simultaneous_devices, sql.SIMULTANEOUS_DEVICES_SQL),
    "peak_concurrent_views": (jobs.peak_concurrent_views, sql.PEAK_CONCURRENT_VIEWS_SQL),
    "device_type_imputation": (jobs.device_type_imputation, sql.DEVICE_TYPE_IMPUTATION_SQL),
    "load_log_audit": (jobs.load_log_audit, sql.LOAD_LOG_AUDIT_SQL),
    "csv_scan_escaped_rejects": (jobs.csv_scan_escaped_rejects, sql.CSV_SCAN_ESCAPED_REJECTS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, name, scale):
    job, statement = CASES[name]
    folder = os.path.join(data_root, scale)
    actual = rows_of_spark(job(spark, folder))
    expected = rows_of_duck(duck_connection(folder), statement)
    assert_same_rows(actual, expected)
