"""DuckDB reference queries that give the expected test results for each cleansing and star schema load step.

The SQL shares no code with the library, so the two implementations can be cross-checked.
"""

ORDER_COLUMNS = "order_id, customer_id, order_date, product_category, product_name, quantity, price, total_amount, status, region"
ID_COLUMNS = "product_category_id, product_name_id, quantity_id, region_id, status_id"
IN_STANDARD_PERIOD = "order_date BETWEEN '2022-01-01' AND '2025-01-31'"
IN_RELOAD_PERIOD = "order_date BETWEEN '2024-03-10' AND '2025-01-20'"
ORDER_MONTH = "date_trunc('month', order_date)::DATE"
CATEGORY_LIST = "['Электроника', 'Одежда', 'Книги', 'Бытовая техника', 'Спорт']"

_REQUIRED_COLUMNS = [
    name for name in ORDER_COLUMNS.split(", ") if name != "total_amount"
]
REQUIRED_NOT_NULL = " AND ".join(f"{name} IS NOT NULL" for name in _REQUIRED_COLUMNS)
REQUIRED_NOT_BLANK = " AND ".join(
    f"coalesce(trim({name}, ' '), '') <> ''" for name in _REQUIRED_COLUMNS
)
DATE_IS_WELL_FORMED = """(
    regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND order_date[1:4] BETWEEN '2020' AND '2025'
    AND order_date[6:7] BETWEEN '01' AND '12' AND order_date[9:10] BETWEEN '01' AND '31')"""
QUANTITY_IS_WELL_FORMED = r"(regexp_full_match(quantity, '[0-9]+(\.0*)?') AND regexp_matches(quantity, '[1-9]'))"
PRICE_IS_WELL_FORMED = r"(regexp_full_match(price, '[0-9]+(\.[0-9]+)?') AND regexp_matches(price, '[1-9]'))"
CATEGORY_IS_ALLOWED = f"list_contains({CATEGORY_LIST}, product_category)"

ORDER_KEY = "CASE WHEN regexp_full_match(order_id[4:], ' *[+-]?[0-9]+ *') THEN TRY_CAST(order_id[4:] AS BIGINT) END"
_QUANTITY = "TRY_CAST(split_part(quantity, '.', 1) AS INTEGER)"
_PRICE = r"TRY_CAST(regexp_extract(price, '^[0-9]+(\.[0-9]{1,3})?') AS DECIMAL(10, 2))"

# Rows that cast successfully; blank strings don't count as missing. ``is_complete`` flags rows without blanks.
CONVERTED_ORDERS = f"""(
    SELECT * FROM (
        SELECT ingest_seq, received_at, {REQUIRED_NOT_BLANK} AS is_complete, total_amount AS stated_text,
            {ORDER_KEY} AS order_id, customer_id, TRY_CAST(order_date AS DATE) AS order_date, product_category,
            product_name[1:50] AS product_name, {_QUANTITY} AS quantity, {_PRICE} AS price,
            TRY_CAST({_QUANTITY} * {_PRICE}::DECIMAL(24, 2) AS DECIMAL(10, 2)) AS total_amount,
            status[1:50] AS status, region[1:50] AS region
        FROM raw_orders
        WHERE {REQUIRED_NOT_NULL} AND {DATE_IS_WELL_FORMED} AND {QUANTITY_IS_WELL_FORMED}
            AND {PRICE_IS_WELL_FORMED} AND {CATEGORY_IS_ALLOWED})
    WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND total_amount IS NOT NULL)"""
VALID_ORDERS = f"(SELECT * FROM {CONVERTED_ORDERS} WHERE is_complete)"
FIRST_PER_ORDER = (
    "QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) = 1"
)
LAST_PER_ORDER = (
    "QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq DESC) = 1"
)
PERIOD_ORDERS = f"(SELECT {ORDER_COLUMNS} FROM {VALID_ORDERS} WHERE {IN_STANDARD_PERIOD} {FIRST_PER_ORDER})"

STORED_MEMBERS = """(
    SELECT 'product_category' AS dimension, name AS member, id FROM dim_product_category
    UNION ALL SELECT 'product_name', name, id FROM dim_product_name
    UNION ALL SELECT 'quantity', quantity::VARCHAR, id FROM dim_quantity
    UNION ALL SELECT 'region', name, id FROM dim_region
    UNION ALL SELECT 'status', name, id FROM dim_status)"""

# The next three queries require a ``facts`` relation of clean orders; the last also requires ``members``.
USED_MEMBERS = """(
    SELECT DISTINCT dimension, member FROM (
        UNPIVOT (SELECT product_category, product_name, quantity::VARCHAR AS quantity, region, status FROM facts)
        ON COLUMNS(*) INTO NAME dimension VALUE member)
    WHERE trim(member, ' ') <> '')"""
EXTENDED_MEMBERS = f"""(
    SELECT dimension, member, id, id AS prior_id FROM {STORED_MEMBERS}
    UNION ALL
    SELECT dimension, member,
        (SELECT greatest(max(id), 0) FROM {STORED_MEMBERS} s WHERE s.dimension = u.dimension) + row_number() OVER (
            PARTITION BY dimension ORDER BY CASE dimension WHEN 'quantity' THEN member::INTEGER END, member),
        NULL
    FROM {USED_MEMBERS} u ANTI JOIN {STORED_MEMBERS} USING (dimension, member))"""
FACTS_WITH_IDS = """
SELECT f.*, c.id AS product_category_id, n.id AS product_name_id, q.id AS quantity_id, r.id AS region_id,
    s.id AS status_id
FROM facts f
LEFT JOIN members c ON c.dimension = 'product_category' AND c.member = f.product_category
LEFT JOIN members n ON n.dimension = 'product_name' AND n.member = f.product_name
LEFT JOIN members q ON q.dimension = 'quantity' AND q.member = f.quantity::VARCHAR
LEFT JOIN members r ON r.dimension = 'region' AND r.member = f.region
LEFT JOIN members s ON s.dimension = 'status' AND s.member = f.status
"""

REQUIRE_NOT_NULL_SQL = f"SELECT * FROM raw_orders WHERE {REQUIRED_NOT_NULL}"
REQUIRE_NOT_BLANK_SQL = f"SELECT * FROM raw_orders WHERE {REQUIRED_NOT_BLANK}"
VALID_DATE_TEXT_SQL = f"SELECT * FROM raw_orders WHERE {DATE_IS_WELL_FORMED}"
VALID_QUANTITY_SQL = f"SELECT * FROM raw_orders WHERE {QUANTITY_IS_WELL_FORMED}"
VALID_PRICE_SQL = f"SELECT * FROM raw_orders WHERE {PRICE_IS_WELL_FORMED}"
ALLOW_LIST_SQL = f"SELECT * FROM raw_orders WHERE {CATEGORY_IS_ALLOWED}"
PERIOD_FILTER_TEXT_SQL = f"SELECT * FROM raw_orders WHERE {IN_STANDARD_PERIOD}"
PERIOD_FILTER_DATE_SQL = f"SELECT * FROM clean_orders WHERE {IN_STANDARD_PERIOD}"
MONTH_FILTER_SQL = (
    "SELECT * FROM order_mart WHERE year(order_date) = 2024 AND month(order_date) = 3"
)
EXTRACT_ORDER_KEY_SQL = (
    f"SELECT ingest_seq, order_id, {ORDER_KEY} AS order_key FROM raw_orders"
)

CAST_COLUMNS_SQL = f"""
SELECT ingest_seq, TRY_CAST(order_date AS DATE) AS order_date, {_QUANTITY} AS quantity, {_PRICE} AS price
FROM raw_orders WHERE {DATE_IS_WELL_FORMED} AND {QUANTITY_IS_WELL_FORMED} AND {PRICE_IS_WELL_FORMED}
"""

TRUNCATE_STRINGS_SQL = """
SELECT * REPLACE (product_category[1:50] AS product_category, product_name[1:50] AS product_name,
    status[1:50] AS status, region[1:50] AS region)
FROM raw_orders
"""

RECOMPUTE_TOTAL_SQL = """
SELECT * REPLACE (TRY_CAST(quantity * price::DECIMAL(24, 2) AS DECIMAL(10, 2)) AS total_amount) FROM order_mart
"""

DEDUP_KEEP_FIRST_SQL = f"""
SELECT DISTINCT ON (order_key) *, {ORDER_KEY} AS order_key FROM raw_orders
WHERE order_key IS NOT NULL ORDER BY ingest_seq
"""

DUPLICATE_KEYS_SQL = "SELECT order_id, count(*) AS row_count FROM order_mart GROUP BY ALL HAVING row_count > 1"

DISTINCT_MEMBERS_SQL = f"WITH facts AS (FROM clean_orders) FROM {USED_MEMBERS}"

ASSIGN_SURROGATE_KEYS_SQL = f"""
WITH facts AS (FROM clean_orders)
SELECT id, member AS name FROM {EXTENDED_MEMBERS} WHERE dimension = 'product_name' AND prior_id IS NULL
"""

STAR_LOOKUP_SQL = (
    f"WITH facts AS (FROM clean_orders), members AS {STORED_MEMBERS} {FACTS_WITH_IDS}"
)

BRIDGE_TABLE_SQL = """
SELECT DISTINCT n.id AS product_name_id, c.id AS product_category_id
FROM clean_orders JOIN dim_product_name n ON n.name = product_name
    JOIN dim_product_category c ON c.name = product_category
WHERE trim(product_name, ' ') <> '' AND trim(product_category, ' ') <> ''
"""
