"""DuckDB reference queries for the tests, giving each streaming job's expected output after all input is processed."""

from ordermill.operators.queries_sql import (
    FIRST_PER_ORDER,
    LAST_PER_ORDER,
    ORDER_COLUMNS,
    ORDER_MONTH,
    VALID_ORDERS,
)
from ordermill.quality.queries_sql import (
    IS_INACCURATE,
    IS_INCOMPLETE,
    IS_INCONSISTENT,
    IS_INVALID,
)

STREAM_CLEANSE_ORDERS_SQL = (
    f"SELECT {ORDER_COLUMNS} FROM {VALID_ORDERS} {FIRST_PER_ORDER}"
)

STREAM_ORDER_STATUS_SQL = f"""
SELECT order_id, count(*) AS messages, first(status ORDER BY ingest_seq) AS first_status,
    last(status ORDER BY ingest_seq) AS current_status, max(ingest_seq) AS last_seq,
    last(received_at ORDER BY ingest_seq) AS updated_at
FROM {VALID_ORDERS} GROUP BY order_id
"""

STREAM_DQ_MONITOR_SQL = f"""
SELECT {ORDER_MONTH} AS order_month, count(*) AS row_count, count(*) FILTER (copy = 2) AS duplicate_ids,
    count(*) FILTER ({IS_INCOMPLETE}) AS incomplete_rows, count(*) FILTER ({IS_INVALID}) AS invalid_rows,
    count(*) FILTER ({IS_INACCURATE}) AS inaccurate_rows, count(*) FILTER ({IS_INCONSISTENT}) AS inconsistent_rows
FROM (SELECT *, row_number() OVER (PARTITION BY {ORDER_MONTH}, order_id) AS copy FROM order_mart)
WHERE order_date IS NOT NULL GROUP BY order_month
"""

STREAM_DAILY_REVENUE_SQL = f"""
SELECT order_date, product_category, count(*) AS order_count, sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM (FROM {VALID_ORDERS} {LAST_PER_ORDER}) WHERE status NOT IN ('cancelled', 'отменен') GROUP BY ALL
"""

STREAM_REJECT_RATES_SQL = f"""
SELECT r.received_at::DATE - days::INTEGER AS window_start, count(*) AS row_count,
    count(*) - count(v.order_id) AS invalid_rows, invalid_rows / row_count AS invalid_share
FROM raw_orders r LEFT JOIN {VALID_ORDERS} v USING (ingest_seq), range(7) back(days)
WHERE r.received_at IS NOT NULL GROUP BY window_start
"""
