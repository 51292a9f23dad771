"""Session warehouse jobs: cleaning, loading and the daily marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood import runtime
from driftwood.operators import audit
from driftwood.plans import items, marts, sessions
from driftwood.plans.warehouse import SessionWarehouse
from driftwood.sinks.tables import append_rows, publish_version, replace_table
from driftwood.sources.documents import wait_for_rows


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runtime.read_table(runtime.configure(spark), tables_dir, "session_docs")


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runtime.read_table(runtime.configure(spark), tables_dir, "stored_sessions")


def clean_session_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest valid version of every session, cleaned."""
    return sessions.clean_sessions(_docs(spark, tables_dir))


def session_doc_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid documents with the first rule they break, written to a quarantine."""
    rejects = sessions.rejected_documents(_docs(spark, tables_dir))
    path = f"{runtime.run_dir(spark, 'session_doc_rejects')}/quarantine"
    append_rows(rejects, path)
    return spark.read.parquet(path)


def strict_time_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-NULL time text a strict load cannot parse, by document and field.

    A strict load calls :func:`driftwood.plans.sessions.require_parseable_times`,
    which fails on the first of these rows.
    """
    return sessions.unparseable_times(_docs(spark, tables_dir)).select("doc_id", "field", "value")


def session_doc_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid documents that lost deduplication, with the document that won."""
    return sessions.superseded_documents(_docs(spark, tables_dir))


def user_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship mart: daily activity per user over the stored sessions, refreshed in place."""
    mart = marts.user_activity(_stored(spark, tables_dir))
    return replace_table(mart, runtime.published_path(spark, "user_activity_daily"), marts.ACTIVITY_SCHEMA)


def page_action_popularity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily hits and unique users per page and action, refreshed in place."""
    mart = marts.page_action_popularity(_stored(spark, tables_dir))
    with runtime.small_parts(spark):
        return replace_table(mart, runtime.published_path(spark, "page_action_popularity_daily"), marts.POPULARITY_SCHEMA)


def activity_from_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user activity mart straight from cleaned raw documents."""
    return marts.user_activity(sessions.clean_sessions(_docs(spark, tables_dir)))


def popularity_from_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The popularity mart straight from cleaned raw documents."""
    return marts.page_action_popularity(sessions.clean_sessions(_docs(spark, tables_dir)))


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions and sketch-estimated distinct users per day."""
    return marts.approx_daily_active_users(_stored(spark, tables_dir))


def approx_page_action_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The popularity mart with sketch-estimated unique users."""
    return marts.approx_page_action_popularity(_stored(spark, tables_dir))


def daily_mart_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, whether both marts agree on page and action totals."""
    stored = _stored(spark, tables_dir)
    return marts.daily_reconciliation(marts.user_activity(stored), marts.page_action_popularity(stored))


def session_device_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A normalised device label for every stored session."""
    return marts.device_labels(_stored(spark, tables_dir))


def audit_stored_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the stored session table's constraints, one row per rule.

    The table is copied to the warehouse only when every rule passes.
    """
    stored = _stored(spark, tables_dir)
    report = runtime.cut_lineage(audit.run_rules(stored, audit.stored_session_rules()),
                                 f"{runtime.run_dir(spark, 'audit_stored_sessions')}/report")
    target = runtime.published_path(spark, "stored_sessions")
    audit.publish_if_passed(report, lambda: replace_table(stored, target))
    return report


def audit_popularity_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the popularity mart's constraints; a failed rule blocks its refresh.

    The mart is computed once into staging; it replaces the published mart
    only when every rule passes.
    """
    run = runtime.run_dir(spark, "audit_popularity_mart")
    mart = runtime.cut_lineage(marts.page_action_popularity(_stored(spark, tables_dir)), f"{run}/staged_mart")
    report = runtime.cut_lineage(audit.run_rules(mart, audit.popularity_rules()), f"{run}/report")
    audit.publish_if_passed(report, lambda: replace_table(
        mart, runtime.published_path(spark, "page_action_popularity_daily"), marts.POPULARITY_SCHEMA))
    return report


def sessions_to_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored sessions as nested JSON documents, replacing a document collection."""
    docs = sessions.stored_to_documents(_stored(spark, tables_dir))
    publish_version(spark, runtime.published_path(spark, "session_documents"), docs.select("document").write.text)
    return docs


def wait_for_session_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wait up to 300 s (checking every 10 s) for session documents, then report."""
    runtime.configure(spark)
    n = wait_for_rows(lambda: runtime.read_table(spark, tables_dir, "session_docs"), 300, 10)
    return spark.createDataFrame([(n, n > 0)], "documents bigint, ready boolean")


def _warehouse(spark: SparkSession, tables_dir: str, job: str) -> SessionWarehouse:
    """A warehouse in a fresh folder, seeded with the current stored table."""
    wh = SessionWarehouse(spark, runtime.run_dir(spark, job))
    wh.seed(_stored(spark, tables_dir))
    return wh


def _clock() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def replicate_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the cleaned documents into the stored, date-partitioned session table."""
    wh = _warehouse(spark, tables_dir, "replicate_sessions")
    wh.load(_docs(spark, tables_dir), _clock())
    return wh.table().select(*sessions.STORED_COLUMNS)


def load_missed_days(spark: SparkSession, warehouse_dir: str, docs: DataFrame) -> DataFrame:
    """Catch up on missed daily loads in the existing warehouse at ``warehouse_dir``; return the session table."""
    wh = SessionWarehouse(runtime.configure(spark), warehouse_dir)
    wh.catch_up(docs, _clock())
    return wh.table().select(*sessions.SESSION_COLUMNS, "load_day")


def strict_session_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load only if every time text parses; report bad times, rows written and the table's size."""
    docs, stored = _docs(spark, tables_dir), _stored(spark, tables_dir)
    bad = sessions.unparseable_times(docs).count()
    if bad:
        written, rows = 0, stored.count()
    else:
        wh, clock = _warehouse(spark, tables_dir, "strict_session_load"), _clock()
        wh.load(docs, clock, strict=True)
        written, rows = wh.table().agg(F.count_if(F.col("loaded_at") == F.lit(clock)), F.count("*")).first()
    return spark.createDataFrame([(bad, bad == 0, written, rows)],
                                 "bad_times bigint, loaded boolean, rows_written bigint, table_rows bigint")


def purchase_funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each day's sessions get from browsing to paying."""
    return marts.purchase_funnel(_stored(spark, tables_dir))


def user_retention_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly cohorts by first session, and how many of their users come back in later weeks."""
    return marts.weekly_retention(_stored(spark, tables_dir))


def items_viewed_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each item, the ten others that most of its viewers also viewed."""
    return items.viewed_together(_stored(spark, tables_dir), runtime.run_dir(spark, "items_viewed_together"))


def session_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents read, valid and kept; stored rows inserted, updated and untouched."""
    return SessionWarehouse.load_counts(_docs(spark, tables_dir), _stored(spark, tables_dir))


def sessions_by_start_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per UTC start date of the stored table after a load."""
    wh = _warehouse(spark, tables_dir, "sessions_by_start_date")
    wh.load(_docs(spark, tables_dir), _clock())
    return wh.rows_per_date()


def sessions_by_start_date_pruned_read(spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2025, 3, 1), last: dt.date = dt.date(2025, 3, 31)) -> DataFrame:
    """Read the sessions that start on a range of dates, and report which dates and files the read could skip."""
    return _warehouse(spark, tables_dir, "pruned_read").range_read(first, last)


def session_warehouse_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the source, load by upsert, then rebuild both marts over the loaded table."""
    wh = _warehouse(spark, tables_dir, "session_warehouse_run")
    activity, _popularity = wh.run(_docs(spark, tables_dir), _clock())
    return activity


def refresh_activity_for_batch_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After a load, recompute the activity mart only for the dates the batch touched."""
    wh = _warehouse(spark, tables_dir, "refresh_activity_for_batch_dates")
    wh.build_activity_mart()
    touched = wh.load(_docs(spark, tables_dir), _clock())
    return wh.refresh_activity_dates(touched)


def popularity_after_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page and action popularity mart a warehouse run publishes over the loaded table."""
    wh = _warehouse(spark, tables_dir, "popularity_after_load")
    _activity, popularity = wh.run(_docs(spark, tables_dir), _clock())
    return popularity
