"""Topic jobs: read back, decode, quarantine, collapse and republish course events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood import runtime
from driftwood.plans import topics
from driftwood.sinks.tables import append_rows
from driftwood.sinks.topics import publish_recorded
from driftwood.sources.topics import read_recorded_topic


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    runtime.configure(spark)
    return read_recorded_topic(spark, runtime.table_path(tables_dir, "topic_records"))


def topic_events_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record from earliest to latest offset, decoded, ordered by event_id."""
    return topics.decode_events(_records(spark, tables_dir)).orderBy(F.col("event_id").asc_nulls_first())


def topic_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's value as unparsed text."""
    return topics.raw_lines(_records(spark, tables_dir))


def topic_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that do not decode into a complete, well-typed event, written to a quarantine."""
    bad = topics.bad_records(_records(spark, tables_dir))
    path = f"{runtime.run_dir(spark, 'topic_bad_records')}/quarantine"
    append_rows(bad, path)
    return spark.read.parquet(path)


def latest_topic_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event id: the most recently appended record."""
    return topics.latest_events(_records(spark, tables_dir))


def events_by_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, scored events and score totals per course."""
    return topics.events_by_course(topics.decode_events(_records(spark, tables_dir)))


def student_course_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of attempts and scores per student and course."""
    return topics.student_results(_records(spark, tables_dir))


def republish_clean_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each well-formed event keyed by its id to the output topic."""
    messages = topics.keyed_json_messages(topics.good_events(_records(spark, tables_dir)))
    path = f"{runtime.run_dir(spark, 'republish_clean_events')}/clean-events"
    publish_recorded(messages, path)
    return read_recorded_topic_text(spark, path)


def publish_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every non-NULL record value to a topic unchanged and without a key."""
    messages = topics.unkeyed_lines(_records(spark, tables_dir))
    path = f"{runtime.run_dir(spark, 'publish_raw_lines')}/raw-lines"
    publish_recorded(messages, path)
    return read_recorded_topic_text(spark, path)


def read_recorded_topic_text(spark: SparkSession, path: str) -> DataFrame:
    msgs = spark.read.parquet(path)
    return msgs.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
