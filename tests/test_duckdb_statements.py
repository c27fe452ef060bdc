"""Jobs compared with DuckDB statements of what they return, at sf0.01."""

import pytest

from tests.helpers import duckdb_rows, rows_of
from tidewater.plans import messages, pages, store, topic_health, topic_rewrites

CASES = [
    (store.readback_preview, store.SMALLEST_IDS_PREVIEW_SQL),
    (store.field_completeness_profile, store.FIELD_COMPLETENESS_SQL),
    (store.email_format_check, store.MALFORMED_EMAILS_SQL),
    (store.email_domain_counts, store.EMAIL_DOMAIN_SHARES_SQL),
    (store.username_collisions, store.USERNAMES_SHARED_SQL),
    (store.shared_email_ids, store.EMAIL_KEYS_SHARED_SQL),
    (store.date_text_validation, store.DATE_PROBLEMS_SQL),
    (store.registration_cohorts_monthly, store.REGISTRATION_MONTHS_SQL),
    (store.age_band_distribution, store.AGE_BANDS_SQL),
    (store.name_normalization_report, store.NAMES_NOT_CLEAN_SQL),
    (topic_health.offset_gap_report, topic_health.OFFSET_GAPS_SQL),
    (topic_health.consumer_lag_by_partition, topic_health.PARTITION_LAG_SQL),
    (topic_rewrites.apply_topic_retention, topic_rewrites.RETAINED_MESSAGES_SQL),
    (topic_health.commit_latency_per_hour, topic_health.COMMIT_LATENCY_SQL),
    (topic_health.late_message_report, topic_health.LATE_MESSAGES_SQL),
    (topic_health.duplicate_delivery_report, topic_health.REPEATED_PAYLOADS_SQL),
    (topic_health.partition_skew_report, topic_health.PARTITION_SPREAD_SQL),
    (pages.fetch_run_durations, pages.RUN_DURATIONS_SQL),
    (pages.runs_without_pages, pages.RUNS_AND_PAGES_UNMATCHED_SQL),
    (pages.fetch_outages, pages.FETCH_OUTAGES_SQL),
    (store.build_typed_user_table, store.TYPED_USERS_SQL),
    (messages.dedup_landed_messages, messages.DISTINCT_POSITIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb_statement(spark, data_root, scale, job, sql):
    import os

    tables = os.path.join(data_root, scale)
    assert rows_of(job(spark, tables)) == duckdb_rows(tables, sql)
