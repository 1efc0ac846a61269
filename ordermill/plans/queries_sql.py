"""DuckDB SQL reference queries that define the expected output of each warehouse job in the tests."""

from ordermill.operators.queries_sql import (
    BRIDGE_TABLE_SQL,
    CATEGORY_IS_ALLOWED,
    CONVERTED_ORDERS,
    DATE_IS_WELL_FORMED,
    EXTENDED_MEMBERS,
    FACTS_WITH_IDS,
    FIRST_PER_ORDER,
    ID_COLUMNS,
    IN_RELOAD_PERIOD,
    IN_STANDARD_PERIOD,
    LAST_PER_ORDER,
    REQUIRED_NOT_BLANK,
    ORDER_COLUMNS,
    ORDER_MONTH,
    PERIOD_ORDERS,
    PRICE_IS_WELL_FORMED,
    QUANTITY_IS_WELL_FORMED,
    STAR_LOOKUP_SQL,
    STORED_MEMBERS,
    USED_MEMBERS,
    VALID_ORDERS,
)
from ordermill.quality.queries_sql import (
    CHECK_RESULTS_BY_PERIOD,
    IS_INACCURATE,
    IS_INCOMPLETE,
    IS_INCONSISTENT,
    IS_INVALID,
)

_FIRST_PER_MONTH = f"QUALIFY row_number() OVER (PARTITION BY order_id, {ORDER_MONTH} ORDER BY ingest_seq) = 1"

CLEAN_ORDERS_FULL_SQL = (
    f"SELECT {ORDER_COLUMNS} FROM {CONVERTED_ORDERS} {FIRST_PER_ORDER}"
)

CLEAN_ORDERS_PERIOD_SQL = f"""
SELECT * FROM clean_orders WHERE ({IN_STANDARD_PERIOD}) IS NOT TRUE UNION ALL FROM {PERIOD_ORDERS}
"""

QUARANTINE_REJECTS_SQL = f"""
WITH candidates AS (
    SELECT ingest_seq, min(ingest_seq) OVER (PARTITION BY order_id) AS kept_seq
    FROM {VALID_ORDERS} WHERE {IN_STANDARD_PERIOD})
SELECT ingest_seq, order_id, CASE
        WHEN NOT ({REQUIRED_NOT_BLANK}) THEN 'missing'
        WHEN NOT {DATE_IS_WELL_FORMED} THEN 'date'
        WHEN NOT {QUANTITY_IS_WELL_FORMED} THEN 'quantity'
        WHEN NOT {PRICE_IS_WELL_FORMED} THEN 'price'
        WHEN NOT {CATEGORY_IS_ALLOWED} THEN 'category'
        WHEN NOT {IN_STANDARD_PERIOD} THEN 'period'
        WHEN kept_seq IS NULL THEN 'conversion'
        ELSE 'duplicate' END AS reason,
    kept_seq
FROM raw_orders LEFT JOIN candidates USING (ingest_seq) WHERE kept_seq IS DISTINCT FROM ingest_seq
"""

BACKFILL_BY_MONTH_SQL = f"SELECT {ORDER_COLUMNS} FROM {VALID_ORDERS} WHERE {IN_STANDARD_PERIOD} {_FIRST_PER_MONTH}"

RELOAD_LATE_MONTHS_SQL = f"""
WITH late AS (
    SELECT {ORDER_MONTH} FROM {VALID_ORDERS} WHERE order_date < '2025-01-01' AND received_at >= '2025-01-01')
SELECT * FROM clean_orders WHERE ({ORDER_MONTH} IN (FROM late)) IS NOT TRUE
UNION ALL (SELECT {ORDER_COLUMNS} FROM {VALID_ORDERS} WHERE {ORDER_MONTH} IN (FROM late) {_FIRST_PER_MONTH})
"""

UPSERT_CLEAN_ORDERS_SQL = f"""
WITH latest AS (SELECT {ORDER_COLUMNS} FROM {VALID_ORDERS} {LAST_PER_ORDER})
SELECT *, 'kept' AS merge_action FROM clean_orders ANTI JOIN latest USING (order_id)
UNION ALL SELECT *, 'replaced' FROM latest SEMI JOIN clean_orders USING (order_id)
UNION ALL SELECT *, 'inserted' FROM latest ANTI JOIN clean_orders USING (order_id)
"""

BUILD_DIMENSIONS_SQL = f"WITH facts AS (FROM clean_orders) FROM {EXTENDED_MEMBERS}"

CREATE_DICTIONARIES_SQL = f"""
WITH facts AS (FROM clean_orders)
SELECT dimension, member AS name, row_number() OVER (PARTITION BY dimension ORDER BY member) AS id
FROM {USED_MEMBERS} WHERE dimension IN ('product_category', 'status', 'region')
"""

BUILD_BRIDGE_SQL = f"""
SELECT product_name_id, product_category_id, id, id AS prior_id FROM name_category
UNION ALL
SELECT *, (SELECT greatest(max(id), 0) FROM name_category)
    + row_number() OVER (ORDER BY product_name_id, product_category_id), NULL
FROM ({BRIDGE_TABLE_SQL}) ANTI JOIN name_category USING (product_name_id, product_category_id)
"""

MERGE_DIMENSION_VARIANTS_SQL = " UNION ALL ".join(
    f"""
    SELECT *, (SELECT count(*) FROM order_mart WHERE {name}_id = id AND id <> survivor_id) AS moved_rows FROM (
        SELECT '{name}' AS dimension, id, name, first(id) OVER variants AS survivor_id,
            first(name) OVER variants AS survivor_name
        FROM dim_{name} WINDOW variants AS (PARTITION BY lower(trim(name, ' ')) ORDER BY id))"""
    for name in ("region", "status")
)

LOAD_MART_SQL = f"SELECT * FROM order_mart UNION ALL FROM ({STAR_LOOKUP_SQL}) WHERE {IN_STANDARD_PERIOD}"

RELOAD_MART_PERIOD_SQL = f"""
SELECT * FROM order_mart WHERE ({IN_RELOAD_PERIOD}) IS NOT TRUE
UNION ALL FROM ({STAR_LOOKUP_SQL}) WHERE {IN_RELOAD_PERIOD}
"""

CATCH_UP_MART_SQL = f"""
SELECT DISTINCT * FROM ({STAR_LOOKUP_SQL}) ANTI JOIN order_mart USING (order_id, order_date)
WHERE order_id IS NOT NULL AND order_date IS NOT NULL
"""

DEDUPLICATE_MART_SQL = "SELECT *, count(*) AS copies FROM order_mart GROUP BY ALL"

REPAIR_MART_IDS_SQL = f"""
WITH facts AS (SELECT {ORDER_COLUMNS}, [{ID_COLUMNS}] AS stored FROM order_mart), members AS {STORED_MEMBERS}
SELECT * EXCLUDE (stored),
    len([ids FOR ids IN list_zip(stored, [{ID_COLUMNS}]) IF ids[1] IS DISTINCT FROM ids[2]])::INTEGER AS changed_ids
FROM ({FACTS_WITH_IDS})
"""

DQ_CHECKS_FOR_MONTH_SQL = f"""
WITH periods(period_start, period_end) AS (SELECT DATE '2024-03-01', DATE '2024-03-31')
SELECT check_type, period_start, period_end, violations, status FROM {CHECK_RESULTS_BY_PERIOD}
"""

DQ_VIOLATION_ROWS_SQL = f"""
SELECT order_id, order_date, status, total_amount, count(*) OVER (PARTITION BY order_id) > 1 AS is_duplicate,
    {IS_INCOMPLETE} AS is_incomplete, {IS_INVALID} AS is_invalid, {IS_INACCURATE} AS is_inaccurate,
    {IS_INCONSISTENT} AS is_inconsistent
FROM order_mart WHERE {IN_STANDARD_PERIOD}
QUALIFY is_duplicate OR is_incomplete OR is_invalid OR is_inaccurate OR is_inconsistent
"""

REFRESH_WAREHOUSE_SQL = f"""
WITH facts AS ({CLEAN_ORDERS_PERIOD_SQL}), members AS {EXTENDED_MEMBERS}
SELECT * FROM order_mart WHERE ({IN_STANDARD_PERIOD}) IS NOT TRUE
UNION ALL FROM ({FACTS_WITH_IDS}) WHERE {IN_STANDARD_PERIOD}
"""

SYNC_REPLICA_SQL = f"""
SELECT {ORDER_MONTH} AS order_month,
    count(*) FILTER (side = 'mart') AS mart_rows, count(*) FILTER (side = 'replica') AS replica_rows,
    count(*) FILTER (side = 'missing') AS missing_rows, count(*) FILTER (side = 'extra') AS extra_rows,
    CASE WHEN missing_rows + extra_rows = 0 THEN 'keep' WHEN mart_rows = 0 THEN 'drop' ELSE 'replace' END
        AS sync_action
FROM (
    SELECT *, 'mart' AS side FROM order_mart UNION ALL SELECT *, 'replica' FROM mart_replica
    UNION ALL SELECT *, 'missing' FROM (FROM order_mart EXCEPT ALL FROM mart_replica)
    UNION ALL SELECT *, 'extra' FROM (FROM mart_replica EXCEPT ALL FROM order_mart))
GROUP BY order_month
"""

PUBLISH_CHECKED_MONTHS_SQL = f"""
SELECT * FROM order_mart WHERE {ORDER_MONTH} IN (
    SELECT {ORDER_MONTH} FROM order_mart GROUP BY ALL
    HAVING count(DISTINCT order_id) = count(*) AND count(total_amount) = count(*))
"""

REFRESH_REVENUE_SUMMARY_SQL = f"""
SELECT {ORDER_MONTH} AS order_month, product_name, count(*) AS row_count,
    coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue, max(total_amount) AS max_amount
FROM ({RELOAD_MART_PERIOD_SQL}) WHERE order_date IS NOT NULL GROUP BY ALL
"""

ERASE_INACTIVE_CUSTOMERS_SQL = """
WITH all_rows AS (
    SELECT 'raw_orders' AS table_name, customer_id, received_at::DATE AS day FROM raw_orders
    UNION ALL SELECT 'clean_orders', customer_id, order_date FROM clean_orders
    UNION ALL SELECT 'order_mart', customer_id, order_date FROM order_mart
    UNION ALL SELECT 'mart_replica', customer_id, order_date FROM mart_replica),
judged AS (
    SELECT *, trim(customer_id, ' ') <> '' AND bool_and((day < DATE '2023-01-01') IS TRUE)
        OVER (PARTITION BY lower(trim(customer_id, ' '))) AS is_inactive
    FROM all_rows)
SELECT table_name, if(is_inactive, 'erased', customer_id) AS customer_id, count(*) AS row_count
FROM judged GROUP BY 1, 2
"""
