"""DuckDB reference queries that give the tests expected results for the checks, audits and profiles."""

from ordermill.operators.queries_sql import (
    CATEGORY_IS_ALLOWED,
    CATEGORY_LIST,
    DATE_IS_WELL_FORMED,
    IN_STANDARD_PERIOD,
    ORDER_COLUMNS,
    ORDER_KEY,
    ORDER_MONTH,
    PERIOD_ORDERS,
    STORED_MEMBERS,
    VALID_ORDERS,
)

IS_INCOMPLETE = "(order_id IS NULL OR total_amount IS NULL)"
IS_INVALID = (
    "(status NOT IN ('new', 'processed', 'shipped', 'cancelled', 'отменен')) IS TRUE"
)
IS_INACCURATE = "(total_amount <> price::DECIMAL(24, 2) * quantity) IS TRUE"
IS_INCONSISTENT = "(status = 'отменен' AND total_amount <> 0) IS TRUE"

# The five checks in logging order, each with its failure message suffix.
CHECKS = """(VALUES
    (1, 'уникальность', 'дубликатов order_id'),
    (2, 'полнота', 'записей с пропущенными критическими полями'),
    (3, 'валидность', 'недопустимых статусов'),
    (4, 'правильность', 'несоответствий total_amount = price * quantity'),
    (5, 'непротиворечивость', 'отмененных заказов с ненулевой суммой')) checks(place, check_type, finding)"""

# One result per check and date range. Requires a ``periods`` relation (period_start, period_end).
CHECK_RESULTS_BY_PERIOD = f"""(
    SELECT *, CASE WHEN violations > 0 THEN 'failed' ELSE 'passed' END AS status FROM (
        SELECT period_start, period_end, place, check_type, finding, row_count, counts[place] AS violations
        FROM {CHECKS}, (
            SELECT period_start, period_end, count(order_date) AS row_count, [
                count(*) FILTER (copy = 2), count(order_date) FILTER ({IS_INCOMPLETE}),
                count(*) FILTER ({IS_INVALID}), count(*) FILTER ({IS_INACCURATE}),
                count(*) FILTER ({IS_INCONSISTENT})] AS counts
            FROM (SELECT *, row_number() OVER (PARTITION BY period_start, order_id) AS copy
                FROM periods LEFT JOIN order_mart ON order_date BETWEEN period_start AND period_end)
            GROUP BY period_start, period_end)))"""

_STANDARD_PERIOD_CTE = "WITH periods(period_start, period_end) AS (SELECT DATE '2022-01-01', DATE '2025-01-31')"
_SINGLE_CHECK_QUERY = f"{_STANDARD_PERIOD_CTE} SELECT check_type, row_count, violations, status FROM {CHECK_RESULTS_BY_PERIOD}"

DQ_UNIQUENESS_SQL = f"{_SINGLE_CHECK_QUERY} WHERE place = 1"
DQ_COMPLETENESS_SQL = f"{_SINGLE_CHECK_QUERY} WHERE place = 2"
DQ_VALIDITY_SQL = f"{_SINGLE_CHECK_QUERY} WHERE place = 3"
DQ_ACCURACY_SQL = f"{_SINGLE_CHECK_QUERY} WHERE place = 4"
DQ_CONSISTENCY_SQL = f"{_SINGLE_CHECK_QUERY} WHERE place = 5"

DQ_RESULT_LOG_SQL = f"""
{_STANDARD_PERIOD_CTE}
SELECT * FROM dq_log
UNION ALL
SELECT (SELECT greatest(max(check_id), 0) FROM dq_log) + place, check_type, 'order_mart',
    TIMESTAMP '2025-02-01 06:00:00', status,
    CASE WHEN violations > 0 THEN concat_ws(' ', 'Обнаружено', violations, finding) END
FROM {CHECK_RESULTS_BY_PERIOD}
"""

DQ_CHECKS_BY_MONTH_SQL = f"""
WITH periods(period_start, period_end) AS (
    SELECT first_day::DATE, last_day(first_day)
    FROM generate_series(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) months(first_day))
SELECT period_start AS order_month, check_type, row_count, violations, status FROM {CHECK_RESULTS_BY_PERIOD}
"""

_LOGGED_RUNS = """(
    SELECT *, CASE status WHEN 'failed'
        THEN TRY_CAST(regexp_extract(error_message, '^Обнаружено ([0-9]{1,18}) ', 1) AS BIGINT) END AS found
    FROM dq_log WHERE table_name IS NOT NULL AND check_type IS NOT NULL AND execution_date IS NOT NULL)"""

DQ_LATEST_STATUS_SQL = f"""
SELECT table_name, check_type, count(*) OVER runs AS runs,
    count(*) FILTER (status = 'failed') OVER runs AS failed_runs,
    count(*) FILTER (status = 'error') OVER runs AS error_runs,
    execution_date AS last_run, status AS last_status, found AS last_count,
    max(execution_date) FILTER (status = 'passed') OVER runs AS last_passed
FROM {_LOGGED_RUNS}
WINDOW runs AS (PARTITION BY table_name, check_type)
QUALIFY row_number() OVER (runs ORDER BY execution_date DESC, check_id DESC) = 1
"""

DQ_FAILURE_STREAKS_SQL = f"""
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, check_type ORDER BY execution_date, check_id) AS run,
        row_number() OVER (PARTITION BY table_name, check_type, status ORDER BY execution_date, check_id) AS alike
    FROM {_LOGGED_RUNS} WHERE status IN ('passed', 'failed')),
streaks AS (
    SELECT table_name, check_type, arg_min(check_id, run) AS first_check_id, min(execution_date) AS started_at,
        count(*) AS failed_runs, max(found) AS peak_count, max(run) + 1 AS run
    FROM runs WHERE status = 'failed' GROUP BY table_name, check_type, runs.run - alike)
SELECT first_check_id, table_name, check_type, started_at, failed_runs, execution_date AS resolved_at, peak_count
FROM streaks LEFT JOIN runs USING (table_name, check_type, run)
"""

_DIMENSIONS = ["product_category", "product_name", "quantity", "region", "status"]

FOREIGN_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS child_table, '{name}_id' AS child_column, count({name}_id) AS checked_rows,
        count({name}_id) FILTER (parent.id IS NULL) AS orphan_rows,
        count(DISTINCT {name}_id) FILTER (parent.id IS NULL) AS orphan_ids
    FROM {child} LEFT JOIN dim_{name} parent ON parent.id = {name}_id"""
    for child, names in [
        ("order_mart", _DIMENSIONS),
        ("name_category", _DIMENSIONS[:2]),
    ]
    for name in names
)

KEY_CONSTRAINT_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{key}' AS key_columns, count(*) AS row_count,
        count(*) FILTER (has_null) AS null_rows, count(*) FILTER (NOT has_null AND copy = 2) AS duplicate_keys,
        count(*) FILTER (NOT has_null AND copy > 1) AS surplus_rows, null_rows + duplicate_keys = 0 AS holds
    FROM (SELECT {key.replace(",", " IS NULL OR ")} IS NULL AS has_null,
        row_number() OVER (PARTITION BY {key}) AS copy FROM {table})"""
    for table, key in [
        *((f"dim_{name}", "id") for name in _DIMENSIONS),
        *(
            (f"dim_{name}", "quantity" if name == "quantity" else "name")
            for name in _DIMENSIONS
        ),
        ("name_category", "id"),
        ("name_category", "product_name_id,product_category_id"),
        ("dq_log", "check_id"),
        ("clean_orders", "order_id"),
        ("order_mart", "order_id,order_date"),
    ]
)

DUPLICATE_ORDER_IDS_SQL = f"""
SELECT order_id, count(*) AS row_count, count(DISTINCT m) AS distinct_rows, min(order_date) AS first_date,
    max(order_date) AS last_date
FROM order_mart m WHERE {IN_STANDARD_PERIOD} GROUP BY order_id HAVING row_count > 1
"""

RECONCILE_CLEAN_WITH_MART_SQL = f"""
WITH mart AS (SELECT {ORDER_COLUMNS} FROM order_mart)
SELECT {ORDER_MONTH} AS order_month,
    count(*) FILTER (side = 'clean') AS clean_rows, count(*) FILTER (side = 'mart') AS mart_rows,
    coalesce(sum(total_amount) FILTER (side = 'clean'), 0)::DECIMAL(20, 2) AS clean_amount,
    coalesce(sum(total_amount) FILTER (side = 'mart'), 0)::DECIMAL(20, 2) AS mart_amount,
    count(*) FILTER (side = 'missing') AS missing_rows, count(*) FILTER (side = 'extra') AS extra_rows
FROM (
    SELECT *, 'clean' AS side FROM clean_orders UNION ALL SELECT *, 'mart' FROM mart
    UNION ALL SELECT *, 'missing' FROM (FROM clean_orders EXCEPT ALL FROM mart)
    UNION ALL SELECT *, 'extra' FROM (FROM mart EXCEPT ALL FROM clean_orders))
GROUP BY order_month
"""

TRACE_LOST_ORDERS_SQL = f"""
SELECT *, CASE 0 WHEN valid_rows THEN 'valid' WHEN clean_rows THEN 'clean' WHEN mart_rows THEN 'mart'
    WHEN replica_rows THEN 'replica' END AS lost_at
FROM (
    SELECT number AS order_id, raw_rows,
        (SELECT count(*) FROM {VALID_ORDERS} v WHERE v.order_id = number) AS valid_rows,
        (SELECT count(*) FROM clean_orders c WHERE c.order_id = number) AS clean_rows,
        (SELECT count(*) FROM order_mart m WHERE m.order_id = number) AS mart_rows,
        (SELECT count(*) FROM mart_replica r WHERE r.order_id = number) AS replica_rows
    FROM (SELECT {ORDER_KEY} AS number, count(*) AS raw_rows FROM raw_orders WHERE number IS NOT NULL GROUP BY ALL))
WHERE lost_at IS NOT NULL
"""

_MART_DIMENSION_REFS = " UNION ALL ".join(
    f"SELECT '{name}' AS dimension, {name}_id AS id, {name}::VARCHAR AS value, order_date FROM order_mart"
    for name in _DIMENSIONS
)

DIMENSION_USAGE_SQL = f"""
SELECT dimension, id, member, count(p.id) AS mart_rows,
    count(p.id) FILTER (value IS DISTINCT FROM member) AS mismatched_rows,
    min(order_date) AS first_date, max(order_date) AS last_date
FROM {STORED_MEMBERS} LEFT JOIN ({_MART_DIMENSION_REFS}) p USING (dimension, id) GROUP BY ALL
"""

PRODUCT_CATEGORY_CONFLICTS_SQL = """
SELECT product_name, count(*) AS categories, sum(n)::BIGINT AS row_count,
    first(product_category ORDER BY n DESC, product_category) AS main_category, max(n) / sum(n) AS main_share
FROM (SELECT product_name, product_category, count(*) AS n FROM clean_orders
    WHERE trim(product_name, ' ') <> '' AND trim(product_category, ' ') <> '' GROUP BY ALL)
GROUP BY product_name HAVING categories > 1
"""

PROFILE_RAW_COLUMNS_SQL = " UNION ALL ".join(
    f"""
    SELECT * FROM (
        SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_rows,
            count(*) FILTER (trim({name}, ' ') = '') AS blank_rows, count(DISTINCT {name}) AS distinct_values,
            min(length({name}))::INTEGER AS min_length, max(length({name}))::INTEGER AS max_length
        FROM raw_orders)
    LEFT JOIN (SELECT {name} AS top_value, count(*) AS top_rows FROM raw_orders WHERE {name} IS NOT NULL
        GROUP BY ALL ORDER BY top_rows DESC, top_value LIMIT 1) ON true"""
    for name in ORDER_COLUMNS.split(", ")
)

RAW_VALUE_FORMATS_SQL = r"""
SELECT column_name, regexp_replace(regexp_replace(value, '[0-9]', '9', 'g'), '\pL', 'A', 'g') AS shape,
    count(*) AS row_count, min(value) AS example, min(ingest_seq) AS first_seq
FROM (UNPIVOT raw_orders ON order_id, order_date, quantity, price, total_amount INTO NAME column_name VALUE value)
GROUP BY ALL
"""

ARRIVAL_DELAYS_SQL = f"""
SELECT {ORDER_MONTH} AS order_month, count(*) AS row_count, count(*) FILTER (delay < 0) AS early_rows,
    count(*) FILTER (received_on > last_day(order_date)) AS late_rows,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay, max(delay) AS max_delay
FROM (SELECT *, (received_on - order_date)::INTEGER AS delay FROM (
    SELECT TRY_CAST(order_date AS DATE) AS order_date, received_at::DATE AS received_on
    FROM raw_orders WHERE {DATE_IS_WELL_FORMED}))
WHERE delay IS NOT NULL GROUP BY order_month
"""

# DuckDB computes Levenshtein distance on bytes, so each pair is first re-encoded with one byte per code point.
RECOVER_CATEGORY_TYPOS_SQL = f"""
WITH pairs AS (
    SELECT ingest_seq, product_category, listed, string_split(lower(trim(product_category, ' ')), '') AS written,
        string_split(lower(listed), '') AS meant
    FROM raw_orders, unnest({CATEGORY_LIST}) categories(listed)
    WHERE trim(product_category, ' ') <> '' AND NOT {CATEGORY_IS_ALLOWED}),
distances AS (
    SELECT *, levenshtein(
        array_to_string([chr(65 + coalesce(list_position(meant, letter), 0)) FOR letter IN written], ''),
        array_to_string([chr(65 + list_position(meant, letter)) FOR letter IN meant], ''))::INTEGER AS edits
    FROM pairs)
SELECT DISTINCT ON (ingest_seq) ingest_seq, product_category,
    CASE WHEN edits <= 2 THEN listed END AS suggested_category, CASE WHEN edits <= 2 THEN edits END AS distance
FROM distances ORDER BY edits, list_position({CATEGORY_LIST}, listed)
"""

RECOVERABLE_REJECTS_SQL = rf"""
WITH stripped AS (
    SELECT *, ' ' || chr(9) || chr(10) || chr(13) AS space,
        regexp_replace(trim(order_date, space), '[ T]\d\d:\d\d:\d\d$', '') AS day,
        regexp_replace(trim(price, space), '( ?р\.?|\.)$', '') AS amount
    FROM raw_orders ANTI JOIN {VALID_ORDERS} USING (ingest_seq)),
mended AS (
    SELECT s.* REPLACE (
        regexp_replace(day, '^(\d\d)\.(\d\d)\.(\d\d\d\d)$', '\3-\2-\1') AS order_date,
        coalesce(listed, s.product_category) AS product_category,
        regexp_replace(regexp_replace(trim(quantity, space), '^\+', ''), ' ?шт\.?$', '') AS quantity,
        regexp_replace(regexp_replace(amount, ',(\d\d?)$', '.\1'), '^\.', '0.') AS price)
    FROM stripped s LEFT JOIN unnest({CATEGORY_LIST}) categories(listed) ON lower(listed) =
        lower(translate(trim(product_category, space), 'ABCEHKMOPTXacekopxy', 'АВСЕНКМОРТХасекорху')))
SELECT v.* EXCLUDE (received_at, is_complete, stated_text),
    concat_ws(',', CASE WHEN m.order_date <> r.order_date THEN 'order_date' END,
        CASE WHEN m.product_category <> r.product_category THEN 'product_category' END,
        CASE WHEN m.quantity <> r.quantity THEN 'quantity' END, CASE WHEN m.price <> r.price THEN 'price' END)
        AS repaired,
    v.order_id NOT IN (SELECT order_id FROM {VALID_ORDERS}) AS new_order
FROM {VALID_ORDERS.replace("raw_orders", "mended")} v
    JOIN mended m USING (ingest_seq) JOIN raw_orders r USING (ingest_seq)
"""

CLEANSE_ROW_COUNTS_SQL = f"""
WITH outcomes AS (
    SELECT ingest_seq, total_amount AS amount, CASE
        WHEN NOT {IN_STANDARD_PERIOD} THEN 'outside'
        WHEN ingest_seq = min(ingest_seq) OVER (PARTITION BY order_id, {IN_STANDARD_PERIOD}) THEN 'loaded'
        ELSE 'duplicate' END AS outcome
    FROM {VALID_ORDERS})
SELECT date_trunc('month', received_at)::DATE AS received_month, count(*) AS raw_rows,
    count(*) FILTER (outcome IS NULL) AS invalid_rows, count(*) FILTER (outcome = 'outside') AS out_of_period_rows,
    count(*) FILTER (outcome = 'duplicate') AS duplicate_rows, count(*) FILTER (outcome = 'loaded') AS loaded_rows,
    coalesce(sum(amount) FILTER (outcome = 'loaded'), 0)::DECIMAL(20, 2) AS loaded_amount
FROM raw_orders LEFT JOIN outcomes USING (ingest_seq) GROUP BY received_month
"""

PREVIEW_PERIOD_RELOAD_SQL = f"""
WITH sides AS (
    SELECT *, true AS is_old FROM clean_orders WHERE {IN_STANDARD_PERIOD}
    UNION ALL SELECT *, false FROM {PERIOD_ORDERS})
SELECT order_id,
    CASE WHEN bool_and(is_old) THEN 'delete' WHEN bool_or(is_old) THEN 'update' ELSE 'insert' END AS change_type,
    count(*) FILTER (is_old) AS old_rows, (sum(total_amount) FILTER (is_old))::DECIMAL(20, 2) AS old_total,
    max(total_amount) FILTER (NOT is_old) AS new_total
FROM sides GROUP BY order_id
HAVING NOT (count(*) = 2 AND old_rows = 1 AND count(DISTINCT ({ORDER_COLUMNS})) = 1)
"""

_CONFLICTING_COLUMNS = ", ".join(
    f"CASE WHEN count(DISTINCT {name}) > 1 THEN '{name}' END"
    for name in ORDER_COLUMNS.split(", ")
)

RESEND_CONFLICTS_SQL = f"""
SELECT order_id, count(*) AS copies, count(DISTINCT ({ORDER_COLUMNS})) AS versions, min(ingest_seq) AS first_seq,
    max(ingest_seq) AS last_seq, concat_ws(',', {_CONFLICTING_COLUMNS}) AS differing
FROM {VALID_ORDERS} GROUP BY order_id HAVING copies > 1
"""

RAW_TOTAL_DISCREPANCIES_SQL = rf"""
SELECT ingest_seq, order_id,
    CASE WHEN regexp_full_match(stated_text, '-?[0-9]{{1,15}}(\.[0-9]+)?')
        THEN regexp_extract(stated_text, '^-?[0-9]+(\.[0-9]{{1,3}})?')::DECIMAL(20, 2) END AS stated_total,
    total_amount AS computed_total, (stated_total - computed_total)::DECIMAL(20, 2) AS difference
FROM {VALID_ORDERS} WHERE stated_total IS DISTINCT FROM computed_total
"""

DAILY_VOLUME_ANOMALIES_SQL = """
SELECT day::DATE AS order_date, count(m.order_date) FILTER (weeks = 0) AS row_count,
    count(m.order_date) FILTER (weeks > 0) / 4 AS baseline,
    CASE WHEN row_count < baseline / 2 THEN 'low' WHEN row_count > baseline * 1.5 THEN 'high' ELSE 'normal' END
        AS verdict
FROM (FROM generate_series(DATE '2022-01-01', DATE '2025-01-31', INTERVAL 1 DAY) days(day), range(5) back(weeks))
LEFT JOIN order_mart m ON m.order_date = day::DATE - 7 * weeks::INTEGER
GROUP BY day
"""

PRICE_OUTLIERS_SQL = """
WITH priced AS (FROM clean_orders WHERE price > 0 AND trim(product_name, ' ') <> ''),
medians AS (
    SELECT product_name, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY product_name HAVING count(*) >= 5)
SELECT order_id, order_date, product_name, price, median_price,
    CASE WHEN price > median_price THEN 'high' ELSE 'low' END AS direction
FROM priced JOIN medians USING (product_name) WHERE price > 10 * median_price OR 10 * price < median_price
"""

DISTRIBUTION_DRIFT_SQL = f"""
WITH dated AS (SELECT *, {ORDER_MONTH} AS order_month FROM clean_orders WHERE order_date IS NOT NULL),
shares AS (
    SELECT column_name, order_month, [value] AS value,
        count(*) / sum(count(*)) OVER (PARTITION BY column_name, order_month) AS share
    FROM dated UNPIVOT INCLUDE NULLS (value FOR column_name IN (product_category, product_name, region, status))
    GROUP BY column_name, order_month, value),
earlier AS (SELECT * REPLACE ((order_month + INTERVAL 1 MONTH)::DATE AS order_month) FROM shares)
SELECT column_name, order_month, sum(abs(coalesce(s.share, 0) - coalesce(e.share, 0))) / 2 AS drift,
    count(*) - count(e.share) AS new_values, count(*) - count(s.share) AS lost_values
FROM shares s FULL JOIN earlier e USING (column_name, order_month, value)
GROUP BY ALL HAVING count(s.share) > 0 AND count(e.share) > 0
"""

ORDER_ID_GAPS_SQL = """
SELECT lower + 1 AS gap_start, order_id - 1 AS gap_end
FROM (SELECT order_id, lag(order_id) OVER (ORDER BY order_id) AS lower FROM clean_orders)
WHERE order_id::HUGEINT - lower > 1
"""
