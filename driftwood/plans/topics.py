"""Message topic records: decoding, quarantine, latest versions and republishing.

Records come in the shape a topic source returns (``key``, ``value`` as
bytes, plus topic, partition, offset and timestamp). Values are UTF-8 JSON
events. Each field is decoded by its JSON type: a field of the wrong type
(a score sent as text) is NULL on its own, while a value that is not a
JSON object leaves every field NULL. Parsing runs once per record into a
variant; fields are read from it without re-parsing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.functions.jsonfields import json_object
from driftwood.operators.dedup import latest_per_key

# Event fields and their types, in payload order.
EVENT_FIELDS = [("event_id", "int"), ("student", "string"), ("course", "string"), ("score", "int"),
                ("event_time", "string")]
EVENT_COLUMNS = ["kafka_key"] + [name for name, _ in EVENT_FIELDS]
EVENT_SCHEMA = "kafka_key string, event_id int, student string, course string, score int, event_time string"

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
# Event time: date, 'T', time, optional fraction, then 'Z' or an offset.
EVENT_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"


def _field_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))


def _typed_field(v: Column, name: str, kind: str) -> Column:
    t = _field_type(v, name)
    if kind == "int":
        return F.when(t.isin(*_INTEGER_TYPES), F.try_variant_get(v, f"$.{name}", "int"))
    return F.when(t == F.lit("STRING"), F.try_variant_get(v, f"$.{name}", "string"))


def with_payload(records: DataFrame) -> DataFrame:
    """Adds ``line`` (value as UTF-8 text) and ``payload`` (parsed variant or NULL)."""
    return records.withColumn("line", F.col("value").cast("string")).withColumn(
        "payload", json_object(F.col("line")))


def _event_columns(parsed: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    v = F.col("payload")
    return parsed.select(
        *keep,
        F.col("key").cast("string").alias("kafka_key"),
        *[_typed_field(v, name, kind).alias(name) for name, kind in EVENT_FIELDS],
    )


def decode_events(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Key as text and the five typed event fields of every record.

    ``keep`` names source columns (such as partition and offset) to carry along.
    """
    return _event_columns(with_payload(records), keep)


def bad_record_reasons(records: DataFrame) -> DataFrame:
    """Adds the decoded event and ``reason``: why a record is not a complete, well-typed event (NULL when it is).

    In order: null_value (NULL or empty), not_json (not a JSON object),
    missing_field (absent or JSON null), bad_type, bad_time (event_time not
    a valid instant; seconds of 60 and over are invalid).
    """
    p = with_payload(records)
    events = _event_columns(p, tuple(p.columns))
    missing = F.lit(False)
    incomplete = F.lit(False)
    for name, _ in EVENT_FIELDS:
        t = _field_type(F.col("payload"), name)
        missing = missing | t.isNull() | (t == F.lit("VOID"))
        incomplete = incomplete | F.col(name).isNull()
    event_time = F.col("event_time")
    valid_time = event_time.rlike(EVENT_TIME) & event_time.try_cast("timestamp").isNotNull()
    # Types are looked up again only for records that lack a decoded field.
    reason = (
        F.when(F.col("line").isNull() | (F.col("line") == ""), F.lit("null_value"))
        .when(F.col("payload").isNull(), F.lit("not_json"))
        .when(incomplete & missing, F.lit("missing_field"))
        .when(incomplete, F.lit("bad_type"))
        .when(~valid_time, F.lit("bad_time"))
    )
    # Spark moves a filter on ``reason`` down to the source, with a copy of the parsing for every
    # use of a field in it. A filter on what a generator returns stays above it.
    judged = events.withColumn("reason", reason)
    return judged.select(*events.columns, F.stack(F.lit(1), F.col("reason")).alias("reason"))


def bad_records(records: DataFrame) -> DataFrame:
    return bad_record_reasons(records).filter(F.col("reason").isNotNull()).select("partition", "offset", "reason")


def good_events(records: DataFrame) -> DataFrame:
    """Decoded events of the records that have no reason to be quarantined."""
    return bad_record_reasons(records).filter(F.col("reason").isNull()).select(*EVENT_COLUMNS)


def latest_events(records: DataFrame) -> DataFrame:
    """One row per event_id: the record appended last (timestamp, then partition, offset)."""
    decoded = decode_events(records, keep=("timestamp", "partition", "offset")).filter(
        F.col("event_id").isNotNull())
    latest = latest_per_key(decoded, ["event_id"], [F.col("timestamp").desc(), F.col("partition").desc(),
                                                    F.col("offset").desc()])
    return latest.select("event_id", "kafka_key", "student", "course", "score", "event_time")


def student_results(records: DataFrame) -> DataFrame:
    """Attempts and scores per student and course, each republished event counted once.

    First and last score go by the instant of ``event_time``, down to the
    nanosecond; of simultaneous events the smallest id is first and the greatest last.
    """
    good = bad_record_reasons(records).filter(F.col("reason").isNull())
    appended = ("timestamp", "partition", "offset")
    events = latest_per_key(good.select(*appended, *EVENT_COLUMNS), ["event_id"], [F.col(c).desc() for c in appended])
    fraction = F.rpad(F.regexp_extract("event_time", r"\.(\d+)", 1), 9, "0")
    moment = F.struct(F.col("event_time").cast("timestamp"), fraction, F.col("event_id"))
    return events.groupBy("student", "course").agg(
        F.count("*").alias("attempts"),
        F.max("score").alias("best_score"),
        F.min_by("score", moment).alias("first_score"),
        F.max_by("score", moment).alias("last_score"),
        F.round(F.sum("score").cast("decimal(20,0)") / F.count("*"), 2).cast("decimal(12,2)").alias("avg_score"),
    )


def events_by_course(events: DataFrame) -> DataFrame:
    """Per course text: events, events with a score, and the score total; sorted by course."""
    return (
        events.filter(F.col("course").isNotNull())
        .groupBy("course")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count("score").alias("scored_events"),
            F.coalesce(F.sum("score"), F.lit(0)).cast("bigint").alias("total_score"),
        )
        .orderBy("course")
    )


def raw_lines(records: DataFrame) -> DataFrame:
    """Every record's value as UTF-8 text, unchanged; NULL stays NULL."""
    return records.select("partition", "offset", F.col("value").cast("string").alias("line"))


def keyed_json_messages(events: DataFrame) -> DataFrame:
    """Messages keyed by event id as text, with the event as a JSON object value."""
    value = F.to_json(F.struct(*[F.col(name) for name, _ in EVENT_FIELDS]), {"ignoreNullFields": "false"})
    return events.select(F.col("event_id").cast("string").alias("key"), value.alias("value"))


def unkeyed_lines(records: DataFrame) -> DataFrame:
    """Messages without a key whose value is each non-NULL record value, unchanged."""
    return records.filter(F.col("value").isNotNull()).select(
        F.lit(None).cast("string").alias("key"), F.col("value").cast("string").alias("value"))
