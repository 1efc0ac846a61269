"""DuckDB reference queries that give the tests expected results for the exact (non-approximate) reports."""

from ordermill.operators.queries_sql import ORDER_MONTH, VALID_ORDERS

_REVENUE = "coalesce(sum(total_amount), 0)::DECIMAL(20, 2)"
_IS_CANCELLED = "status IN ('cancelled', 'отменен')"

REVENUE_CUBE_SQL = f"""
SELECT grouping(order_month, category, region)::INTEGER AS rolled_up, order_month, category, region,
    count(*) AS row_count, coalesce(sum(quantity), 0)::BIGINT AS units, {_REVENUE} AS revenue
FROM (
    SELECT {ORDER_MONTH} AS order_month, c.name AS category, r.name AS region, quantity, total_amount
    FROM order_mart LEFT JOIN dim_product_category c ON c.id = product_category_id
        LEFT JOIN dim_region r ON r.id = region_id)
GROUP BY CUBE (order_month, category, region) HAVING row_count > 0
"""

DAILY_REVENUE_TREND_SQL = """
WITH grid AS (
    SELECT region, day::DATE AS day
    FROM (SELECT DISTINCT region FROM order_mart WHERE trim(region, ' ') <> ''),
        generate_series(DATE '2022-01-01', DATE '2025-01-31', INTERVAL 1 DAY) days(day)),
daily AS (SELECT region, order_date AS sold_on, sum(total_amount) AS amount FROM order_mart GROUP BY ALL)
SELECT grid.region, day AS order_date,
    coalesce(sum(amount) FILTER (sold_on = day), 0)::DECIMAL(20, 2) AS revenue,
    coalesce(sum(amount) FILTER (sold_on >= day - 6), 0)::DECIMAL(20, 2) AS revenue_7d,
    coalesce(sum(amount) FILTER (year(sold_on) = year(day)), 0)::DECIMAL(20, 2) AS revenue_ytd,
    coalesce(sum(amount) FILTER (sold_on = day - 364), 0)::DECIMAL(20, 2) AS revenue_year_ago
FROM grid LEFT JOIN daily ON daily.region = grid.region AND sold_on BETWEEN day - 366 AND day
GROUP BY grid.region, day
"""

CANCELLATION_RATES_SQL = f"""
SELECT year(order_date)::INTEGER AS order_year, region, product_category, count(*) AS row_count,
    count(*) FILTER ({_IS_CANCELLED}) AS cancelled_rows, cancelled_rows / row_count AS cancel_rate,
    coalesce(sum(price::DECIMAL(24, 2) * quantity) FILTER ({_IS_CANCELLED}), 0)::DECIMAL(31, 2) AS lost_value
FROM order_mart WHERE order_date IS NOT NULL AND status IS NOT NULL GROUP BY order_year, region, product_category
"""

TOP_PRODUCTS_SQL = f"""
SELECT order_quarter, product_category,
    row_number() OVER (PARTITION BY order_quarter, product_category ORDER BY revenue DESC, product_name)::INTEGER
        AS place,
    product_name, row_count, revenue
FROM (
    SELECT date_trunc('quarter', order_date)::DATE AS order_quarter, product_category, product_name,
        count(*) AS row_count, {_REVENUE} AS revenue
    FROM order_mart
    WHERE order_date IS NOT NULL AND trim(product_category, ' ') <> '' AND trim(product_name, ' ') <> ''
        AND ({_IS_CANCELLED}) IS NOT TRUE
    GROUP BY ALL)
QUALIFY place <= 10
"""

PRODUCT_ABC_CLASSES_SQL = f"""
WITH products AS (
    SELECT product_name, {_REVENUE} AS revenue FROM order_mart WHERE trim(product_name, ' ') <> ''
    GROUP BY product_name HAVING revenue > 0),
ranked AS (
    SELECT *, row_number() OVER best AS place, sum(revenue) OVER best AS so_far, sum(revenue) OVER () AS total
    FROM products WINDOW best AS (ORDER BY revenue DESC, product_name))
SELECT product_name, revenue, place, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE WHEN so_far - revenue < 0.8 * total THEN 'A' WHEN so_far - revenue < 0.95 * total THEN 'B' ELSE 'C' END
        AS abc_class
FROM ranked
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH purchases AS (
    SELECT *, count(*) OVER (PARTITION BY product_name) AS own_buyers FROM (
        SELECT DISTINCT customer_id, product_name FROM clean_orders
        WHERE trim(customer_id, ' ') <> '' AND trim(product_name, ' ') <> ''))
SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS buyers,
    count(*) * (SELECT count(DISTINCT customer_id) FROM purchases) / (a.own_buyers * b.own_buyers) AS lift
FROM purchases a JOIN purchases b ON a.customer_id = b.customer_id AND a.product_name < b.product_name
GROUP BY product_a, product_b, a.own_buyers, b.own_buyers HAVING buyers >= 3
"""

CUSTOMER_ORDER_HISTORY_SQL = f"""
SELECT *, row_number() OVER history AS order_index,
    (order_date - lag(order_date) OVER history)::INTEGER AS days_since_previous,
    (sum(amount) OVER history)::DECIMAL(20, 2) AS running_amount
FROM (
    SELECT customer_id, order_date, order_id, {_REVENUE} AS amount FROM clean_orders
    WHERE trim(customer_id, ' ') <> '' AND order_date IS NOT NULL AND order_id IS NOT NULL GROUP BY ALL)
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_id)
"""

CUSTOMER_RFM_SQL = f"""
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT customer_id, (DATE '2025-01-31' - max(order_date))::INTEGER AS recency_days, count(*) AS frequency,
        {_REVENUE} AS monetary
    FROM clean_orders WHERE trim(customer_id, ' ') <> '' AND order_date <= '2025-01-31' GROUP BY customer_id)
"""

COHORT_RETENTION_SQL = f"""
WITH dated AS (FROM clean_orders WHERE trim(customer_id, ' ') <> '' AND order_date IS NOT NULL),
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS size
    FROM (SELECT customer_id, min({ORDER_MONTH}) AS cohort_month FROM dated GROUP BY customer_id))
SELECT cohort_month, date_diff('month', cohort_month, {ORDER_MONTH})::INTEGER AS months_since,
    count(DISTINCT customer_id) AS active_customers, active_customers / size AS retention, {_REVENUE} AS revenue
FROM dated JOIN cohorts USING (customer_id) GROUP BY cohort_month, months_since, size
"""

ORDER_STATUS_HISTORY_SQL = f"""
WITH changes AS (
    FROM {VALID_ORDERS} QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY ingest_seq))
SELECT order_id, row_number() OVER life AS status_number, status, ingest_seq AS from_seq, received_at AS valid_from,
    lead(received_at) OVER life AS valid_to, lead(ingest_seq) OVER life IS NULL AS is_current
FROM changes WINDOW life AS (PARTITION BY order_id ORDER BY ingest_seq)
"""
