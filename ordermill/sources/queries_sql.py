"""DuckDB reference queries that give the tests the expected result of each read and write operation."""

from ordermill.operators.queries_sql import EXTENDED_MEMBERS, IN_RELOAD_PERIOD

SCAN_TABLE_SQL = "SELECT * FROM clean_orders"

OVERWRITE_TABLE_SQL = "SELECT * FROM order_mart"

REPLACE_PERIOD_SQL = f"""
SELECT * FROM mart_replica WHERE ({IN_RELOAD_PERIOD}) IS NOT TRUE
UNION ALL SELECT * FROM order_mart WHERE {IN_RELOAD_PERIOD}
"""

APPEND_ROWS_SQL = "SELECT * FROM mart_replica UNION ALL SELECT * FROM order_mart"

INSERT_IF_ABSENT_SQL = f"""
WITH facts AS (FROM order_mart)
SELECT id, member AS name FROM {EXTENDED_MEMBERS} WHERE dimension = 'product_name'
"""

LOAD_ROW_COUNT_SQL = f"""
SELECT 'full' AS load, count(*) AS rows_written FROM order_mart
UNION ALL SELECT 'period', count(*) FROM order_mart WHERE {IN_RELOAD_PERIOD}
"""
