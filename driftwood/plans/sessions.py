"""Web sessions: validation, cleaning and version handling of raw documents.

Raw session documents arrive from a document store with dirty ids, time
text in several shapes, repeated versions of one session and arrays with
repeats. The functions here turn them into one clean row per session, in
the schema of the stored session table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.functions.arrays import clean_array
from driftwood.functions.jsonfields import json_object
from driftwood.functions.text import strip_space
from driftwood.functions.timefmt import duration_minutes, format_utc_iso, parse_iso_instant
from driftwood.operators.dedup import latest_per_key

# Columns of the stored session table, in order.
SESSION_COLUMNS = [
    "session_id",
    "start_time",
    "user_id",
    "end_time",
    "session_duration_minutes",
    "pages_visited",
    "device",
    "actions",
]
STORED_COLUMNS = SESSION_COLUMNS + ["loaded_at"]
UPSERT_KEYS = ["session_id", "start_time"]

# Reject reasons, in the order they are tested.
REJECT_REASONS = ["missing_session_id", "missing_user_id", "missing_time", "bad_time", "not_after_start"]


def _blank(c: Column) -> Column:
    return c.isNull() | (strip_space(c) == "")


def annotate_documents(docs: DataFrame) -> DataFrame:
    """Adds cleaned ids and times and the first broken rule.

    New columns: ``clean_session_id``, ``clean_user_id`` (whitespace
    stripped), ``start_ts``, ``end_ts`` (UTC instants, NULL when the text
    does not parse) and ``reject_reason`` (NULL for a valid document).
    """
    sid = strip_space(F.col("session_id"))
    uid = strip_space(F.col("user_id"))
    start = parse_iso_instant(F.col("start_time"))
    end = parse_iso_instant(F.col("end_time"))
    out = docs.select(
        "*",
        sid.alias("clean_session_id"),
        uid.alias("clean_user_id"),
        start.alias("start_ts"),
        end.alias("end_ts"),
    )
    c_sid, c_uid = F.col("clean_session_id"), F.col("clean_user_id")
    c_start, c_end = F.col("start_ts"), F.col("end_ts")
    reason = (
        F.when(c_sid.isNull() | (c_sid == ""), F.lit("missing_session_id"))
        .when(c_uid.isNull() | (c_uid == ""), F.lit("missing_user_id"))
        .when(_blank(F.col("start_time")) | _blank(F.col("end_time")), F.lit("missing_time"))
        .when(c_start.isNull() | c_end.isNull(), F.lit("bad_time"))
        .when(c_end <= c_start, F.lit("not_after_start"))
    )
    return out.withColumn("reject_reason", reason)


def valid_documents(docs: DataFrame) -> DataFrame:
    """Valid documents: non-empty cleaned ids, both times parse, end after start.

    The same rows as ``reject_reason IS NULL``, written so that each time is
    parsed once in the filter: a NULL or blank time does not parse, and a
    comparison with a NULL time is not true.
    """
    annotated = annotate_documents(docs).drop("reject_reason")
    return annotated.filter(
        (F.col("clean_session_id") != "") & (F.col("clean_user_id") != "") & (F.col("end_ts") > F.col("start_ts"))
    )


def rejected_documents(docs: DataFrame) -> DataFrame:
    """Every invalid document with the first rule it breaks."""
    return (
        annotate_documents(docs)
        .filter(F.col("reject_reason").isNotNull())
        .select("doc_id", "doc_seq", F.col("reject_reason").alias("reason"))
    )


def _version_order() -> list[Column]:
    # Latest end first; the earlier document in collection order wins a tie.
    return [F.col("end_ts").desc(), F.col("doc_seq").asc()]


def _to_session_row(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return df.select(
        F.col("clean_session_id").alias("session_id"),
        F.col("start_ts").alias("start_time"),
        F.col("clean_user_id").alias("user_id"),
        F.col("end_ts").alias("end_time"),
        duration_minutes(F.col("start_ts"), F.col("end_ts")).alias("session_duration_minutes"),
        clean_array(F.col("pages_visited")).alias("pages_visited"),
        F.coalesce(F.col("device"), F.lit("{}")).alias("device"),
        clean_array(F.col("actions")).alias("actions"),
        *extra,
    )


def _best_valid_version(docs: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the best valid version: valid documents rank before invalid ones.

    Ranking validity first and filtering after the top-1 keeps the time
    parsing in one projection (a filter would be pushed into the scan and
    evaluated apart from it), and the projection runs after the input is
    spread over all cores.
    """
    annotated = annotate_documents(docs).drop("reject_reason")
    valid = F.coalesce(
        (F.col("clean_session_id") != "") & (F.col("clean_user_id") != "") & (F.col("end_ts") > F.col("start_ts")),
        F.lit(False),
    )
    ranked = latest_per_key(annotated.withColumn("_valid", valid), keys, [F.col("_valid").desc(), *_version_order()])
    return ranked.filter(F.col("_valid")).drop("_valid")


def clean_sessions(docs: DataFrame) -> DataFrame:
    """One clean row per session: the latest valid version of each session_id.

    Validation runs before deduplication, so an invalid later version never
    displaces a valid one. Ties on end time go to the smallest ``doc_seq``.
    """
    return _to_session_row(_best_valid_version(docs, ["clean_session_id"]))


def daily_sessions(docs: DataFrame) -> DataFrame:
    """What is left of ``clean_sessions`` loads of one day each, in order: one row per (session_id, start_time).

    A document belongs to the UTC day of ``ingested_at``, kept as ``load_day``. A
    later day's version replaces an earlier one with the same start even if it
    ends sooner; versions with another start stay beside it.
    """
    by_day = _best_valid_version(docs.withColumn("load_day", F.to_date("ingested_at")), ["clean_session_id", "load_day"])
    return latest_per_key(_to_session_row(by_day, extra=("load_day",)), UPSERT_KEYS, [F.col("load_day").desc()])


def versioned_sessions(docs: DataFrame) -> DataFrame:
    """Per (session_id, start_time), the best valid version, with its version columns.

    ``version_end`` and ``version_seq`` (end time and ``doc_seq`` of the
    document) let a later merge compare it with a version applied earlier.
    """
    latest = _best_valid_version(docs, ["clean_session_id", "start_ts"])
    return _to_session_row(latest.withColumn("version_end", F.col("end_ts"))
                           .withColumn("version_seq", F.col("doc_seq")), extra=("version_end", "version_seq"))


def superseded_documents(docs: DataFrame) -> DataFrame:
    """Valid documents that lost deduplication, with the winning document.

    ``same_start`` is false when the loser started at another instant than
    the winner, so the stored table may keep a row for each start. The
    winner per session is a top-1 (limited on both sides of its shuffle),
    and the losers are found by joining it back; a session holding a large
    share of all documents is split by adaptive skew-join handling instead
    of being ranked whole in one task.
    """
    valid = valid_documents(docs)
    winners = latest_per_key(valid, ["clean_session_id"], _version_order()).select(
        "clean_session_id",
        F.col("doc_id").alias("winner_doc_id"),
        F.col("start_ts").alias("winner_start"),
    )
    return (
        valid.join(winners, "clean_session_id")
        .filter(F.col("doc_id") != F.col("winner_doc_id"))
        .select(
            "doc_id",
            F.col("clean_session_id").alias("session_id"),
            "winner_doc_id",
            (F.col("start_ts") == F.col("winner_start")).alias("same_start"),
        )
    )


def unparseable_times(docs: DataFrame) -> DataFrame:
    """One row per non-NULL start or end time text that does not parse.

    These are the values that make a strict load fail, whether or not the
    document would be dropped for another reason.
    """
    fields = F.array(
        F.struct(F.lit("start_time").alias("field"), F.col("start_time").alias("value")),
        F.struct(F.lit("end_time").alias("field"), F.col("end_time").alias("value")),
    )
    return (
        docs.select("doc_id", F.inline(fields))
        .filter(F.col("value").isNotNull() & parse_iso_instant(F.col("value")).isNull())
    )


class UnparseableTimeError(ValueError):
    """Raised by a strict load when some time text cannot be parsed."""


def require_parseable_times(docs: DataFrame) -> None:
    """Strict mode: fail when any document holds unparseable time text.

    Checked explicitly up front, because Catalyst may drop a row before its
    times would be cast.
    """
    sample = unparseable_times(docs).limit(5).collect()
    if sample:
        shown = ", ".join(f"{r['doc_id']}.{r['field']}={r['value']!r}" for r in sample)
        raise UnparseableTimeError(f"unparseable session times: {shown}")


def stored_to_documents(stored: DataFrame) -> DataFrame:
    """Stored rows as nested JSON documents, one per row.

    Times become ISO-8601 UTC text ending in Z; ``device`` is embedded as an
    object when its text is a JSON object and as a string otherwise.
    """
    parsed = json_object(F.col("device"))
    # The text as a JSON string value: wrap it in a one-element array, then take the element.
    as_string = F.variant_get(F.parse_json(F.to_json(F.array(F.col("device")))), "$[0]", "variant")
    device = F.when(parsed.isNotNull(), parsed).otherwise(as_string)
    doc = F.struct(
        F.col("session_id"),
        F.col("user_id"),
        format_utc_iso(F.col("start_time")).alias("start_time"),
        format_utc_iso(F.col("end_time")).alias("end_time"),
        F.col("session_duration_minutes"),
        F.col("pages_visited"),
        F.col("actions"),
        device.alias("device"),
    )
    return stored.select("session_id", "start_time", F.to_json(doc).alias("document"))
