"""Expected-result SQL (DuckDB dialect) for the session jobs, used by the tests.

Each constant states, over views named after the input tables, what the
job of the same name returns. They are written independently of the
Spark plans: integer arithmetic on cents stands in for decimal rounding.
"""

# Whitespace stripped by the id cleaning, spelled out for RE2.
_WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_ISO = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _ts(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '{_ISO}') THEN try_cast("
            f"CASE WHEN regexp_matches({c}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {c} ELSE {c} || 'Z' END"
            f" AS TIMESTAMPTZ) END")


def _dedup(c: str) -> str:
    return (f"list_filter(list_filter(coalesce({c}, []::VARCHAR[]), lambda v: v IS NOT NULL), "
            f"lambda v, i: list_position(list_filter(coalesce({c}, []::VARCHAR[]), lambda w: w IS NOT NULL), v) = i)")


ANNOTATED_DOCS_SQL = f"""
SELECT *,
  CASE
    WHEN sid IS NULL OR sid = '' THEN 'missing_session_id'
    WHEN uid IS NULL OR uid = '' THEN 'missing_user_id'
    WHEN start_time IS NULL OR {_strip('start_time')} = ''
      OR end_time IS NULL OR {_strip('end_time')} = '' THEN 'missing_time'
    WHEN st IS NULL OR et IS NULL THEN 'bad_time'
    WHEN et <= st THEN 'not_after_start'
  END AS reason
FROM (
  SELECT *, {_strip('session_id')} AS sid, {_strip('user_id')} AS uid,
         {_ts('start_time')} AS st, {_ts('end_time')} AS et
  FROM session_docs)
"""

_MICROS = "(epoch_us(et) - epoch_us(st))"
_DUR_HUNDREDTHS = f"(sign({_MICROS}) * ((abs({_MICROS}) + 300000) // 600000))"

CLEAN_SESSION_DOCS_SQL = f"""
SELECT sid AS session_id, st AS start_time, uid AS user_id, et AS end_time,
       ({_DUR_HUNDREDTHS}::DECIMAL(18,0) * 0.01)::DECIMAL(10,2) AS session_duration_minutes,
       {_dedup('pages_visited')} AS pages_visited,
       coalesce(device, '{{}}') AS device,
       {_dedup('actions')} AS actions
FROM (SELECT *, row_number() OVER (PARTITION BY sid ORDER BY et DESC, doc_seq) AS rn
      FROM ({ANNOTATED_DOCS_SQL}) WHERE reason IS NULL)
WHERE rn = 1
"""

SESSION_DOC_REJECTS_SQL = f"""
SELECT doc_id, doc_seq, reason FROM ({ANNOTATED_DOCS_SQL}) WHERE reason IS NOT NULL
"""

STRICT_TIME_AUDIT_SQL = f"""
SELECT doc_id, 'start_time' AS field, start_time AS value FROM session_docs
WHERE start_time IS NOT NULL AND ({_ts('start_time')}) IS NULL
UNION ALL
SELECT doc_id, 'end_time', end_time FROM session_docs
WHERE end_time IS NOT NULL AND ({_ts('end_time')}) IS NULL
"""

SESSION_DOC_DUPLICATES_SQL = f"""
WITH v AS (
  SELECT doc_id, sid, st, row_number() OVER (PARTITION BY sid ORDER BY et DESC, doc_seq) AS rn
  FROM ({ANNOTATED_DOCS_SQL}) WHERE reason IS NULL)
SELECT l.doc_id, l.sid AS session_id, w.doc_id AS winner_doc_id, l.st = w.st AS same_start
FROM v l JOIN v w ON l.sid = w.sid AND w.rn = 1
WHERE l.rn > 1
"""


def _activity(src: str) -> str:
    cents = "(session_duration_minutes * 100)::BIGINT"
    dtype = "lower(CASE WHEN json_valid(device) THEN json_extract_string(device, '$.type') END)"
    return f"""
SELECT activity_date, user_id, n AS sessions_count,
       (total_cents::DECIMAL(18,0) * 0.01)::DECIMAL(12,2) AS total_duration_minutes,
       ((sign(total_cents) * ((2 * abs(total_cents) + n) // (2 * n)))::DECIMAL(18,0) * 0.01)::DECIMAL(12,2)
         AS avg_duration_minutes,
       pages_visited_count, actions_count,
       {{'mobile': mobile, 'desktop': desktop, 'tablet': tablet}} AS devices
FROM (
  SELECT (start_time AT TIME ZONE 'UTC')::DATE AS activity_date, user_id,
         count(*) AS n, sum({cents})::BIGINT AS total_cents,
         coalesce(sum(len(pages_visited)), 0)::BIGINT AS pages_visited_count,
         coalesce(sum(len(actions)), 0)::BIGINT AS actions_count,
         count(*) FILTER (WHERE {dtype} = 'mobile') AS mobile,
         count(*) FILTER (WHERE {dtype} = 'desktop') AS desktop,
         count(*) FILTER (WHERE {dtype} = 'tablet') AS tablet
  FROM ({src}) GROUP BY 1, 2)
"""


def _popularity(src: str) -> str:
    return f"""
SELECT activity_date, item_type, item_value, count(*) AS hits, count(DISTINCT user_id) AS unique_users
FROM (
  SELECT (start_time AT TIME ZONE 'UTC')::DATE AS activity_date, user_id, 'page' AS item_type,
         unnest(pages_visited) AS item_value FROM ({src})
  UNION ALL
  SELECT (start_time AT TIME ZONE 'UTC')::DATE, user_id, 'action', unnest(actions) FROM ({src}))
GROUP BY 1, 2, 3
"""


USER_ACTIVITY_DAILY_SQL = _activity("SELECT * FROM stored_sessions")
PAGE_ACTION_POPULARITY_DAILY_SQL = _popularity("SELECT * FROM stored_sessions")
ACTIVITY_FROM_DOCS_SQL = _activity(CLEAN_SESSION_DOCS_SQL)
POPULARITY_FROM_DOCS_SQL = _popularity(CLEAN_SESSION_DOCS_SQL)

DAILY_MART_RECONCILIATION_SQL = f"""
WITH a AS (SELECT activity_date, sum(pages_visited_count) AS ap, sum(actions_count) AS aa
           FROM ({USER_ACTIVITY_DAILY_SQL}) GROUP BY 1),
     p AS (SELECT activity_date,
                  sum(hits) FILTER (WHERE item_type = 'page') AS pp,
                  sum(hits) FILTER (WHERE item_type = 'action') AS pa
           FROM ({PAGE_ACTION_POPULARITY_DAILY_SQL}) GROUP BY 1)
SELECT activity_date,
       coalesce(ap, 0)::BIGINT AS activity_pages, coalesce(pp, 0)::BIGINT AS popularity_pages,
       coalesce(aa, 0)::BIGINT AS activity_actions, coalesce(pa, 0)::BIGINT AS popularity_actions,
       coalesce(ap, 0) = coalesce(pp, 0) AND coalesce(aa, 0) = coalesce(pa, 0) AS balanced
FROM a FULL OUTER JOIN p USING (activity_date)
"""

SESSION_DEVICE_LABELS_SQL = f"""
SELECT session_id, start_time,
  coalesce(nullif(lower({_strip("CASE WHEN json_valid(device) AND json_type(device) = 'OBJECT' "
                                "AND json_type(device, '$.type') = 'VARCHAR' "
                                "THEN json_extract_string(device, '$.type') END")}), ''), 'unknown') AS device_label
FROM stored_sessions
"""

AUDIT_STORED_SESSIONS_SQL = """
SELECT rule, v::BIGINT AS violations, v = 0 AS passed FROM (
  SELECT 'not_null_session_id' AS rule, count(*) FILTER (WHERE session_id IS NULL) AS v FROM stored_sessions
  UNION ALL SELECT 'not_null_start_time', count(*) FILTER (WHERE start_time IS NULL) FROM stored_sessions
  UNION ALL SELECT 'not_null_user_id', count(*) FILTER (WHERE user_id IS NULL) FROM stored_sessions
  UNION ALL SELECT 'not_null_end_time', count(*) FILTER (WHERE end_time IS NULL) FROM stored_sessions
  UNION ALL SELECT 'not_null_session_duration_minutes',
    count(*) FILTER (WHERE session_duration_minutes IS NULL) FROM stored_sessions
  UNION ALL SELECT 'not_null_pages_visited', count(*) FILTER (WHERE pages_visited IS NULL) FROM stored_sessions
  UNION ALL SELECT 'not_null_device', count(*) FILTER (WHERE device IS NULL) FROM stored_sessions
  UNION ALL SELECT 'not_null_actions', count(*) FILTER (WHERE actions IS NULL) FROM stored_sessions
  UNION ALL SELECT 'not_null_loaded_at', count(*) FILTER (WHERE loaded_at IS NULL) FROM stored_sessions
  UNION ALL SELECT 'duplicate_key', coalesce(sum(n), 0) FROM (
    SELECT count(*) AS n FROM stored_sessions GROUP BY session_id, start_time HAVING count(*) > 1)
  UNION ALL SELECT 'end_not_after_start', count(*) FILTER (WHERE end_time <= start_time) FROM stored_sessions)
"""

AUDIT_POPULARITY_MART_SQL = f"""
WITH m AS ({PAGE_ACTION_POPULARITY_DAILY_SQL})
SELECT rule, v::BIGINT AS violations, v = 0 AS passed FROM (
  SELECT 'not_null_activity_date' AS rule, count(*) FILTER (WHERE activity_date IS NULL) AS v FROM m
  UNION ALL SELECT 'not_null_item_type', count(*) FILTER (WHERE item_type IS NULL) FROM m
  UNION ALL SELECT 'not_null_item_value', count(*) FILTER (WHERE item_value IS NULL) FROM m
  UNION ALL SELECT 'not_null_hits', count(*) FILTER (WHERE hits IS NULL) FROM m
  UNION ALL SELECT 'not_null_unique_users', count(*) FILTER (WHERE unique_users IS NULL) FROM m
  UNION ALL SELECT 'duplicate_key', coalesce(sum(n), 0) FROM (
    SELECT count(*) AS n FROM m GROUP BY activity_date, item_type, item_value HAVING count(*) > 1)
  UNION ALL SELECT 'item_type_allowed', count(*) FILTER (WHERE item_type NOT IN ('page', 'action')) FROM m
  UNION ALL SELECT 'uniques_not_above_hits', count(*) FILTER (WHERE unique_users > hits) FROM m)
"""

_BATCH = f"SELECT * FROM ({CLEAN_SESSION_DOCS_SQL})"

# The stored table after an upsert of the cleaned documents, without loaded_at.
LOADED_SESSIONS_SQL = f"""
SELECT session_id, start_time, user_id, end_time, session_duration_minutes, pages_visited, device, actions
FROM stored_sessions s
WHERE NOT EXISTS (SELECT 1 FROM ({_BATCH}) b WHERE b.session_id = s.session_id AND b.start_time = s.start_time)
UNION ALL
{_BATCH}
"""

SESSION_LOAD_COUNTS_SQL = f"""
WITH a AS ({ANNOTATED_DOCS_SQL}), b AS ({_BATCH}),
     f AS (SELECT b.session_id, EXISTS (SELECT 1 FROM stored_sessions s
                  WHERE s.session_id = b.session_id AND s.start_time = b.start_time) AS hit FROM b)
SELECT (SELECT count(*) FROM a) AS docs_read,
       (SELECT count(*) FROM a WHERE reason IS NULL) AS docs_valid,
       (SELECT count(DISTINCT sid) FROM a WHERE reason IS NULL) AS sessions_kept,
       (SELECT count(*) FROM f WHERE NOT hit) AS rows_inserted,
       (SELECT count(*) FROM f WHERE hit) AS rows_updated,
       (SELECT count(*) FROM stored_sessions s WHERE NOT EXISTS (
          SELECT 1 FROM b WHERE b.session_id = s.session_id AND b.start_time = s.start_time)) AS rows_untouched
"""

SESSIONS_BY_START_DATE_SQL = f"""
SELECT (start_time AT TIME ZONE 'UTC')::DATE AS start_date, count(*) AS rows
FROM ({LOADED_SESSIONS_SQL}) GROUP BY 1
"""

SESSION_WAREHOUSE_RUN_SQL = _activity(LOADED_SESSIONS_SQL)
REFRESH_ACTIVITY_FOR_BATCH_DATES_SQL = SESSION_WAREHOUSE_RUN_SQL
RESUME_SESSION_LOAD_SQL = LOADED_SESSIONS_SQL

# Streaming load: one version per (session_id, start_time) instead of per session_id.
_KEYED_BATCH = CLEAN_SESSION_DOCS_SQL.replace("PARTITION BY sid ORDER BY", "PARTITION BY sid, st ORDER BY")
STREAM_SESSION_UPSERT_SQL = f"""
SELECT session_id, start_time, user_id, end_time, session_duration_minutes, pages_visited, device, actions
FROM stored_sessions s
WHERE NOT EXISTS (SELECT 1 FROM ({_KEYED_BATCH}) b WHERE b.session_id = s.session_id AND b.start_time = s.start_time)
UNION ALL
SELECT * FROM ({_KEYED_BATCH})
"""
STREAM_USER_ACTIVITY_DAILY_SQL = _activity(STREAM_SESSION_UPSERT_SQL)
STREAM_PAGE_ACTION_POPULARITY_SQL = _popularity(STREAM_SESSION_UPSERT_SQL)

WAIT_FOR_SESSION_DOCS_SQL = "SELECT count(*) AS documents, count(*) > 0 AS ready FROM session_docs"
POPULARITY_AFTER_LOAD_SQL = _popularity(LOADED_SESSIONS_SQL)

USER_RETENTION_WEEKLY_SQL = """
WITH active AS (SELECT DISTINCT user_id, date_trunc('week', start_time AT TIME ZONE 'UTC')::DATE AS week FROM stored_sessions),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, date_diff('day', cohort_week, week) // 7 AS weeks_later, count(*) AS active_users, any_value(cohort_users) AS cohort_users
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week) GROUP BY ALL
"""

ITEMS_VIEWED_TOGETHER_SQL = """
WITH views AS (
    SELECT DISTINCT user_id, item FROM (SELECT user_id, unnest(pages_visited) AS item FROM stored_sessions) WHERE starts_with(item, '/item/')
),
pairs AS (
    SELECT a.item, b.item AS other_item, count(*) AS common_viewers
    FROM views a JOIN views b ON a.user_id = b.user_id AND a.item != b.item GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY item ORDER BY common_viewers DESC, other_item) AS rank FROM pairs)
SELECT item, rank, other_item, common_viewers, viewers
FROM ranked JOIN (SELECT item, count(*) AS viewers FROM views GROUP BY item) USING (item) WHERE rank <= 10
"""
