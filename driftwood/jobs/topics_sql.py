"""Expected-result SQL (DuckDB dialect) for the topic jobs, used by the tests."""

_TEXT = "CASE WHEN value IS NOT NULL THEN decode(value) END"
_OBJ = "(j IS NOT NULL)"
# The value text when it is a JSON object, else NULL; field lookups read only this.
_J = "CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END AS j"


def _int(f: str) -> str:
    return (f"CASE WHEN {_OBJ} AND json_type(j, '$.{f}') IN ('BIGINT', 'UBIGINT') "
            f"THEN try_cast(json_extract(j, '$.{f}') AS INTEGER) END")


def _str(f: str) -> str:
    return f"CASE WHEN {_OBJ} AND json_type(j, '$.{f}') = 'VARCHAR' THEN json_extract_string(j, '$.{f}') END"


DECODED_SQL = f"""
SELECT partition, "offset", "timestamp",
       CASE WHEN key IS NOT NULL THEN decode(key) END AS kafka_key,
       {_int('event_id')} AS event_id, {_str('student')} AS student, {_str('course')} AS course,
       {_int('score')} AS score, {_str('event_time')} AS event_time
FROM (SELECT *, {_J} FROM (SELECT *, {_TEXT} AS line FROM topic_records))
"""

TOPIC_EVENTS_READBACK_SQL = f"""
SELECT kafka_key, event_id, student, course, score, event_time FROM ({DECODED_SQL})
"""

TOPIC_RAW_LINES_SQL = f"""SELECT partition, "offset", {_TEXT} AS line FROM topic_records"""

LATEST_TOPIC_EVENTS_SQL = f"""
SELECT event_id, kafka_key, student, course, score, event_time FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) AS rn
  FROM ({DECODED_SQL}) WHERE event_id IS NOT NULL)
WHERE rn = 1
"""

EVENTS_BY_COURSE_SQL = f"""
SELECT course, count(*) AS events, count(score) AS scored_events, coalesce(sum(score), 0)::BIGINT AS total_score
FROM ({DECODED_SQL}) WHERE course IS NOT NULL GROUP BY course
"""

_FIELDS = [("event_id", "i"), ("student", "s"), ("course", "s"), ("score", "i"), ("event_time", "s")]
_MISSING = " OR ".join(f"coalesce(json_type(j, '$.{f}'), 'NULL') = 'NULL'" for f, _ in _FIELDS)
_WRONG = " OR ".join(f"({_int(f) if k == 'i' else _str(f)}) IS NULL" for f, k in _FIELDS)
_ET = _str("event_time")
_TIME_OK = (f"(regexp_full_match({_ET}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?"
            f"(Z|[+-]\\d{{2}}:\\d{{2}})') AND substr({_ET}, 18, 2)::INTEGER < 60 "
            f"AND try_cast({_ET} AS TIMESTAMPTZ) IS NOT NULL)")

REASONS_SQL = f"""
SELECT partition, "offset", line, j,
  CASE WHEN line IS NULL OR line = '' THEN 'null_value'
       WHEN NOT {_OBJ} THEN 'not_json'
       WHEN {_MISSING} THEN 'missing_field'
       WHEN {_WRONG} THEN 'bad_type'
       WHEN NOT coalesce({_TIME_OK}, false) THEN 'bad_time'
  END AS reason
FROM (SELECT *, {_J} FROM (SELECT *, {_TEXT} AS line FROM topic_records))
"""

TOPIC_BAD_RECORDS_SQL = f"""SELECT partition, "offset", reason FROM ({REASONS_SQL}) WHERE reason IS NOT NULL"""

REPUBLISH_CLEAN_EVENTS_SQL = f"""
SELECT {_int('event_id')}::VARCHAR AS key,
       json_object('event_id', {_int('event_id')}, 'student', {_str('student')}, 'course', {_str('course')},
                   'score', {_int('score')}, 'event_time', {_str('event_time')})::VARCHAR AS value
FROM ({REASONS_SQL}) WHERE reason IS NULL
"""

PUBLISH_RAW_LINES_SQL = f"""SELECT NULL::VARCHAR AS key, {_TEXT} AS value FROM topic_records WHERE value IS NOT NULL"""
STREAM_TOPIC_EVENTS_SQL = TOPIC_EVENTS_READBACK_SQL
