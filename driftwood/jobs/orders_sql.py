"""Expected-result SQL (DuckDB dialect) for the order jobs, used by the tests."""

_CENTS = "(amount * 100)::BIGINT"

ORDERS_DAILY_STATS_SQL = f"""
SELECT created_at::DATE AS order_date, count(*) AS orders_count,
       (sum({_CENTS})::DECIMAL(38,0) * 0.01)::DECIMAL(22,2) AS total_amount,
       ((sign(sum({_CENTS})) * ((2 * abs(sum({_CENTS})) + count(*)) // (2 * count(*))))::DECIMAL(38,0) * 0.01)
         ::DECIMAL(22,2) AS avg_amount,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM shop_orders GROUP BY 1
"""

AUDIT_SHOP_ORDERS_SQL = """
SELECT rule, v::BIGINT AS violations, v = 0 AS passed FROM (
  SELECT 'not_null_order_id' AS rule, count(*) FILTER (WHERE order_id IS NULL) AS v FROM shop_orders
  UNION ALL SELECT 'not_null_customer_name', count(*) FILTER (WHERE customer_name IS NULL) FROM shop_orders
  UNION ALL SELECT 'not_null_status', count(*) FILTER (WHERE status IS NULL) FROM shop_orders
  UNION ALL SELECT 'not_null_amount', count(*) FILTER (WHERE amount IS NULL) FROM shop_orders
  UNION ALL SELECT 'not_null_created_at', count(*) FILTER (WHERE created_at IS NULL) FROM shop_orders
  UNION ALL SELECT 'duplicate_order_id', coalesce(sum(n), 0) FROM (
    SELECT count(*) AS n FROM shop_orders GROUP BY order_id HAVING count(*) > 1))
"""

EXPORT_ORDERS_SNAPSHOT_SQL = """
SELECT order_id::VARCHAR AS order_id, customer_name, status, amount::VARCHAR AS amount,
       strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at
FROM shop_orders
"""

VERIFY_ORDERS_SNAPSHOT_SQL = """
SELECT count(*) AS source_rows, count(*) AS snapshot_rows, 0::BIGINT AS mismatched_rows FROM shop_orders
"""

ORDERS_BY_STATUS_SQL = """
SELECT status, count(*) AS orders_count, sum(amount)::DECIMAL(22,2) AS total_amount
FROM shop_orders GROUP BY status
"""

# Each order takes the row of the highest batch holding it, else keeps its own.
APPLY_ORDER_UPDATES_SQL = """
WITH latest AS (
  SELECT order_id, customer_name, status, amount, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY batch_no DESC) AS rn FROM order_updates)
  WHERE rn = 1)
SELECT * FROM latest
UNION ALL
SELECT order_id, customer_name, status, amount, created_at FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.order_id = o.order_id)
"""

APPLY_ORDER_AMOUNT_UPDATES_SQL = """
WITH hi AS (SELECT order_id, arg_max(amount, batch_no) AS amount FROM order_updates GROUP BY order_id),
     lo AS (SELECT order_id, arg_min(customer_name, batch_no) AS customer_name,
                   arg_min(status, batch_no) AS status, arg_min(created_at, batch_no) AS created_at
            FROM order_updates GROUP BY order_id)
SELECT o.order_id, o.customer_name, o.status, coalesce(hi.amount, o.amount) AS amount, o.created_at
FROM shop_orders o LEFT JOIN hi USING (order_id)
UNION ALL
SELECT lo.order_id, lo.customer_name, lo.status, hi.amount, lo.created_at
FROM lo JOIN hi USING (order_id)
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = lo.order_id)
"""

ORDERS_BY_STATUS_AFTER_UPDATES_SQL = f"""
SELECT status, count(*) AS orders_count, sum(amount)::DECIMAL(22,2) AS total_amount
FROM ({APPLY_ORDER_UPDATES_SQL}) GROUP BY status
"""
STREAM_ORDER_UPDATES_SQL = APPLY_ORDER_UPDATES_SQL

ORDERS_HISTORY_SQL = """
WITH steps AS (
    SELECT order_id, NULL::INTEGER AS from_batch, 0 AS step, customer_name, status, amount, created_at FROM shop_orders
    UNION ALL SELECT order_id, batch_no, batch_no, customer_name, status, amount, created_at FROM order_updates
),
compared AS (
    SELECT *, (customer_name, status, amount, created_at) AS held,
        lag((customer_name, status, amount, created_at)) OVER (PARTITION BY order_id ORDER BY step) AS before
    FROM steps
),
versions AS (SELECT * FROM compared WHERE before IS NULL OR held != before)
SELECT order_id, row_number() OVER w AS version, from_batch, lead(from_batch) OVER w AS to_batch, customer_name, status, amount, created_at
FROM versions WINDOW w AS (PARTITION BY order_id ORDER BY step)
"""
