"""Every job that has a DuckDB statement of its result matches it on the shared tables."""

import pytest

from ingestkit.operators import backlog, history, identity, notifications, quality, runs, stored
from ingestkit.plans import archive, ingest, records
from ingestkit.sources import landing
from ingestkit.streaming import volume
from tests.compare import diff

CASES = [
    (stored.current_users_by_state, stored.CURRENT_USERS_BY_STATE_SQL),
    (stored.birth_year_distribution, stored.BIRTH_YEAR_DISTRIBUTION_SQL),
    (stored.stored_birthdate_repair, stored.STORED_BIRTHDATE_REPAIR_SQL),
    (stored.user_lookup_by_ids, stored.USER_LOOKUP_BY_IDS_SQL),
    (stored.username_collisions, stored.USERNAME_COLLISIONS_SQL),
    (volume.landing_hourly_volume, volume.LANDING_HOURLY_VOLUME_SQL),
    (volume.hourly_new_users, volume.HOURLY_NEW_USERS_SQL),
    (volume.stream_notification_dedup, volume.STREAM_NOTIFICATION_DEDUP_SQL),
    (identity.person_duplicate_groups, identity.PERSON_DUPLICATE_GROUPS_SQL),
    (history.user_version_history, history.USER_VERSION_HISTORY_SQL),
    (history.user_change_capture, history.USER_CHANGE_CAPTURE_SQL),
    (history.point_in_time_users, history.POINT_IN_TIME_USERS_SQL),
    (history.user_first_last_seen, history.USER_FIRST_LAST_SEEN_SQL),
    (history.new_vs_returning_per_file, history.NEW_VS_RETURNING_PER_FILE_SQL),
    (history.upsert_effect_summary, history.UPSERT_EFFECT_SUMMARY_SQL),
    (history.running_distinct_users, history.RUNNING_DISTINCT_USERS_SQL),
    (history.landing_order_conflicts, history.LANDING_ORDER_CONFLICTS_SQL),
    (quality.hot_id_report, quality.HOT_ID_REPORT_SQL),
    (quality.per_file_ingest_counts, quality.PER_FILE_INGEST_COUNTS_SQL),
    (quality.empty_key_quarantine, quality.EMPTY_KEY_QUARANTINE_SQL),
    (quality.birthdate_parse_failures, quality.BIRTHDATE_PARSE_FAILURES_SQL),
    (quality.birthdate_zone_day_shift, quality.BIRTHDATE_ZONE_DAY_SHIFT_SQL),
    (quality.duplicate_ids_within_file, quality.DUPLICATE_IDS_WITHIN_FILE_SQL),
    (quality.exact_duplicate_records, quality.EXACT_DUPLICATE_RECORDS_SQL),
    (quality.key_variant_groups, quality.KEY_VARIANT_GROUPS_SQL),
    (quality.zip_format_audit, quality.ZIP_FORMAT_AUDIT_SQL),
    (quality.column_null_profile, quality.COLUMN_NULL_PROFILE_SQL),
    (quality.file_record_profile, quality.FILE_RECORD_PROFILE_SQL),
    (quality.late_landed_files, quality.LATE_LANDED_FILES_SQL),
    (runs.run_error_summary, runs.RUN_ERROR_SUMMARY_SQL),
    (runs.run_argument_check, runs.RUN_ARGUMENT_CHECK_SQL),
    (runs.run_outcome_daily, runs.RUN_OUTCOME_DAILY_SQL),
    (runs.run_duration_quantiles, runs.RUN_DURATION_QUANTILES_SQL),
    (runs.run_retry_chains, runs.RUN_RETRY_CHAINS_SQL),
    (notifications.unprocessed_landed_files, notifications.UNPROCESSED_LANDED_FILES_SQL),
    (notifications.notification_run_match, notifications.NOTIFICATION_RUN_MATCH_SQL),
    (notifications.unresolvable_notification_paths, notifications.UNRESOLVABLE_NOTIFICATION_PATHS_SQL),
    (notifications.duplicate_notification_filter, notifications.DUPLICATE_NOTIFICATION_FILTER_SQL),
    (notifications.notification_paths, notifications.NOTIFICATION_PATHS_SQL),
    (notifications.notification_first_paths, notifications.NOTIFICATION_FIRST_PATHS_SQL),
    (ingest.file_ingest_run, ingest.FILE_INGEST_RUN_SQL),
    (ingest.landing_backfill_ingest, ingest.LANDING_BACKFILL_INGEST_SQL),
    (ingest.notified_file_ingest, ingest.NOTIFIED_FILE_INGEST_SQL),
    (ingest.users_table_compaction, ingest.USERS_TABLE_COMPACTION_SQL),
    (ingest.keyed_upsert_merge, ingest.KEYED_UPSERT_MERGE_SQL),
    (ingest.ingest_stage_counts, ingest.INGEST_STAGE_COUNTS_SQL),
    (backlog.load_backlog_hourly, backlog.LOAD_BACKLOG_HOURLY_SQL),
    (backlog.users_stale_after_runs, backlog.USERS_STALE_AFTER_RUNS_SQL),
    (archive.landing_archive_build, archive.LANDING_ARCHIVE_BUILD_SQL),
    (landing.jsonl_landing_write, landing.JSONL_LANDING_WRITE_SQL),
    (records.normalized_records, records.BIRTHDATE_NORMALIZE_SQL),
    (records.created_at_stamped_records, records.CREATED_AT_STAMP_SQL),
    (records.last_login_drawn_records, records.LAST_LOGIN_DRAW_SQL),
    (records.enriched_records, records.USER_ENRICH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, tables, duck, job, sql):
    assert diff(job(spark, tables), duck, sql) == ""


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_on_dirty_tables(spark, odd_tables, duck_odd, job, sql):
    assert diff(job(spark, odd_tables), duck_odd, sql) == ""
