"""Expected-result SQL (DuckDB dialect) for the temperature log jobs, used by the tests."""

_NUM = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_T = f"regexp_replace(temp, '^{_WS}+|{_WS}+$', '', 'g')"

PARSED_INDOOR_SQL = f"""
SELECT reading_id, room_id, out_in, ts, t AS temp FROM (
  SELECT *, coalesce(try_strptime(noted_date, '%Y-%m-%d %H:%M:%S'), try_strptime(noted_date, '%d-%m-%Y %H:%M')) AS ts,
         CASE WHEN regexp_matches({_T}, '{_NUM}') THEN try_cast({_T} AS DOUBLE) END AS t
  FROM sensor_readings WHERE out_in = 'In')
WHERE ts IS NOT NULL AND t IS NOT NULL
"""

SENSOR_TEMP_PERCENTILES_SQL = f"""
SELECT count(*) AS n, quantile_cont(temp, 0.05) AS p5, quantile_cont(temp, 0.95) AS p95
FROM ({PARSED_INDOOR_SQL})
"""

CLEAN_SENSOR_READINGS_SQL = f"""
WITH p AS ({PARSED_INDOOR_SQL}), b AS (SELECT quantile_cont(temp, 0.05) AS lo, quantile_cont(temp, 0.95) AS hi FROM p)
SELECT reading_id, room_id, strftime(ts, '%Y-%m-%d') AS noted_date, temp, out_in, ts::DATE AS date
FROM p, b WHERE temp > lo AND temp < hi
"""

SENSOR_DAILY_STATS_SQL = f"""
SELECT date, avg(temp) AS avg_temp, min(temp) AS min_temp, max(temp) AS max_temp, count(*) AS cnt
FROM ({CLEAN_SENSOR_READINGS_SQL}) GROUP BY date
"""

SENSOR_EXTREME_DAYS_SQL = f"""
WITH d AS ({SENSOR_DAILY_STATS_SQL})
SELECT * FROM (
  SELECT 'hot' AS kind, row_number() OVER (ORDER BY avg_temp DESC, date)::INTEGER AS rank, * FROM d)
WHERE rank <= 5
UNION ALL
SELECT * FROM (
  SELECT 'cold' AS kind, row_number() OVER (ORDER BY avg_temp, date)::INTEGER AS rank, * FROM d)
WHERE rank <= 5
"""

SENSOR_STAGE_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM sensor_readings) AS rows_total,
       (SELECT count(*) FROM sensor_readings WHERE out_in = 'In') AS rows_indoor,
       (SELECT count(*) FROM ({PARSED_INDOOR_SQL})) AS rows_parsed,
       (SELECT count(*) FROM ({CLEAN_SENSOR_READINGS_SQL})) AS rows_in_band
"""
