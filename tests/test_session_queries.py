"""Session jobs against expected-result SQL over the sf0.01 tables."""

import pytest

from driftwood.jobs import sessions as jobs
from driftwood.jobs import sessions_sql as sql
from tests.oracle import assert_same, duck

CASES = {
    "clean_session_docs": sql.CLEAN_SESSION_DOCS_SQL,
    "session_doc_rejects": sql.SESSION_DOC_REJECTS_SQL,
    "strict_time_audit": sql.STRICT_TIME_AUDIT_SQL,
    "session_doc_duplicates": sql.SESSION_DOC_DUPLICATES_SQL,
    "user_activity_daily": sql.USER_ACTIVITY_DAILY_SQL,
    "page_action_popularity_daily": sql.PAGE_ACTION_POPULARITY_DAILY_SQL,
    "user_retention_weekly": sql.USER_RETENTION_WEEKLY_SQL,
    "items_viewed_together": sql.ITEMS_VIEWED_TOGETHER_SQL,
    "activity_from_docs": sql.ACTIVITY_FROM_DOCS_SQL,
    "popularity_from_docs": sql.POPULARITY_FROM_DOCS_SQL,
    "daily_mart_reconciliation": sql.DAILY_MART_RECONCILIATION_SQL,
    "session_device_labels": sql.SESSION_DEVICE_LABELS_SQL,
    "audit_stored_sessions": sql.AUDIT_STORED_SESSIONS_SQL,
    "audit_popularity_mart": sql.AUDIT_POPULARITY_MART_SQL,
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, sf001, con, name):
    assert_same(getattr(jobs, name)(spark, sf001), con, CASES[name])


LOAD_CASES = {
    "session_load_counts": sql.SESSION_LOAD_COUNTS_SQL,
    "sessions_by_start_date": sql.SESSIONS_BY_START_DATE_SQL,
    "session_warehouse_run": sql.SESSION_WAREHOUSE_RUN_SQL,
    "refresh_activity_for_batch_dates": sql.REFRESH_ACTIVITY_FOR_BATCH_DATES_SQL,
    "popularity_after_load": sql.POPULARITY_AFTER_LOAD_SQL,
}


@pytest.mark.parametrize("name", sorted(LOAD_CASES))
def test_load_matches_expected_sql(spark, sf001, con, name):
    assert_same(getattr(jobs, name)(spark, sf001), con, LOAD_CASES[name])


def test_replicate_sessions_stamps_touched_rows_only(spark, sf001, con):
    loaded = jobs.replicate_sessions(spark, sf001)
    assert_same(loaded.drop("loaded_at"), con, sql.LOADED_SESSIONS_SQL)
    stored = spark.read.parquet(f"{sf001}/stored_sessions.parquet")
    stamps = loaded.select("loaded_at").distinct().count()
    untouched = loaded.join(stored.select("session_id", "start_time", "loaded_at"),
                            ["session_id", "start_time", "loaded_at"], "left_semi").count()
    counts = jobs.session_load_counts(spark, sf001).first()
    assert untouched == counts["rows_untouched"]
    assert loaded.count() == counts["rows_untouched"] + counts["sessions_kept"]
    assert stamps >= 1
