"""Reference SQL (DuckDB dialect) for the user and order reports, used to test them."""

# Parsed users and orders: one row per distinct line that parses.
PARSED_CTE = """
WITH ulines AS (
    SELECT DISTINCT ON (file_name, line_no) file_name, line_no, value FROM user_lines
), usplit AS (
    SELECT file_name, line_no, value,
           CASE WHEN regexp_replace(value, '[ \\t]+$', '') = '' THEN ['']
                ELSE regexp_split_to_array(regexp_replace(value, '[ \\t]+$', ''), '[ \\t]+') END AS f
    FROM ulines
), utyped AS (
    SELECT file_name, line_no, value, f,
           CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS uid,
           CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS age,
           CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN TRY_CAST(try_strptime(f[4], '%Y-%m-%d') AS DATE) END AS register_date
    FROM usplit
), users AS (
    SELECT file_name, line_no, uid, f[2] AS gender, age, register_date, f[5] AS role, f[6] AS region
    FROM utyped
    WHERE len(f) >= 6 AND uid IS NOT NULL AND age IS NOT NULL AND register_date IS NOT NULL
), olines AS (
    SELECT DISTINCT ON (file_name, line_no) file_name, line_no, value FROM order_lines
), osplit AS (
    SELECT file_name, line_no, value,
           CASE WHEN regexp_replace(value, '[ \\t]+$', '') = '' THEN ['']
                ELSE regexp_split_to_array(regexp_replace(value, '[ \\t]+$', ''), '[ \\t]+') END AS f
    FROM olines
), otyped AS (
    SELECT file_name, line_no, f,
           CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS order_id,
           CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN TRY_CAST(try_strptime(f[2], '%Y-%m-%d') AS DATE) END AS deal_date,
           CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+([.][0-9]{1,2})?')
                THEN TRY_CAST(f[4] AS DECIMAL(12,2)) END AS price,
           CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS uid
    FROM osplit
), orders AS (
    SELECT file_name, line_no, order_id, deal_date, f[3] AS product_id, price, uid
    FROM otyped
    WHERE len(f) >= 5 AND order_id IS NOT NULL AND deal_date IS NOT NULL AND price IS NOT NULL
          AND uid IS NOT NULL
), known_uids AS (SELECT DISTINCT uid FROM users)
"""

INGEST_USERS_SQL = PARSED_CTE + "SELECT * FROM users"

INGEST_ORDERS_SQL = PARSED_CTE + "SELECT * FROM orders"

USER_FIELDS_AS_STRINGS_SQL = PARSED_CTE + """
SELECT file_name, line_no, f[1] AS uid, f[2] AS gender, f[3] AS age, f[4] AS register_date,
       f[5] AS role, f[6] AS region
FROM usplit
"""

BUYERS_IN_YEAR_SQL = PARSED_CTE + """
SELECT 2015 AS year, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
       CAST(count(DISTINCT uid) AS BIGINT) AS buyer_count
FROM orders WHERE year(deal_date) = 2015 AND uid IN (SELECT uid FROM known_uids)
"""

ORDERS_IN_YEAR_SQL = PARSED_CTE + """
SELECT 2014 AS year, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count
FROM orders WHERE year(deal_date) = 2014
"""

USER_ORDERS_SQL = PARSED_CTE + """
SELECT order_id, product_id, price, uid FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY file_name, line_no) AS rn
    FROM orders WHERE uid = 1 AND uid IN (SELECT uid FROM known_uids)
) WHERE rn = 1
"""

USER_PRICE_STATS_SQL = PARSED_CTE + """
SELECT uid, max(price) AS max_price, min(price) AS min_price, avg(price) AS avg_price FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY file_name, line_no) AS rn
    FROM orders WHERE uid = 10 AND uid IN (SELECT uid FROM known_uids)
) WHERE rn = 1 GROUP BY uid
"""

ORDERS_WITH_USER_ROWS_SQL = PARSED_CTE + """
SELECT o.file_name AS order_file, o.line_no AS order_line, u.file_name AS user_file, u.line_no AS user_line,
       o.order_id, o.deal_date, o.product_id, o.price, o.uid, u.gender, u.age, u.role, u.region
FROM orders o JOIN users u ON o.uid = u.uid
"""

ORDER_STATS_BY_REGION_ROLE_SQL = PARSED_CTE + """
, pairs AS (
    SELECT o.file_name AS order_file, o.line_no AS order_line, u.file_name AS user_file, u.line_no AS user_line,
           o.order_id, o.price, o.uid, u.role, u.region
    FROM orders o JOIN users u ON o.uid = u.uid
), per_pair AS (
    SELECT region, role, price FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, user_file, user_line
                                     ORDER BY order_file, order_line) AS rn FROM pairs
    ) WHERE rn = 1
), ranges AS (
    SELECT region, role, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
           CAST(count(DISTINCT uid) AS BIGINT) AS buyers, min(price) AS min_price, max(price) AS max_price
    FROM pairs GROUP BY region, role
), totals AS (
    SELECT region, role, CAST(sum(price) AS DECIMAL(22,2)) AS total_price FROM per_pair GROUP BY region, role
)
SELECT r.region, r.role, r.orders, r.buyers, r.min_price, r.max_price, t.total_price
FROM ranges r JOIN totals t ON r.region IS NOT DISTINCT FROM t.region AND r.role IS NOT DISTINCT FROM t.role
"""

MEAN_AGE_BY_REGION_SQL = PARSED_CTE + """
SELECT region, CAST(count(*) AS BIGINT) AS users, sum(age) / nullif(count(age), 0) AS mean_age
FROM users GROUP BY region
"""

MEAN_PRICE_BY_PRODUCT_SQL = PARSED_CTE + """
SELECT product_id, avg(price) AS mean_price, CAST(count(*) AS BIGINT) AS orders FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY file_name, line_no) AS rn FROM orders
) WHERE rn = 1 GROUP BY product_id
"""

OBSERVED_ORDER_TOTAL_SQL = PARSED_CTE + """
SELECT CAST(count(*) AS BIGINT) AS orders, CAST(coalesce(sum(price), 0) AS DECIMAL(22,2)) AS price_total
FROM orders
"""

USER_ORDER_REPORT_SQL = PARSED_CTE + """
, stats AS (
    SELECT max(price) AS max_price, min(price) AS min_price, avg(price) AS avg_price FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY file_name, line_no) AS rn
        FROM orders WHERE uid = 10 AND uid IN (SELECT uid FROM known_uids)
    ) WHERE rn = 1
)
SELECT 2015 AS buyer_year,
       (SELECT CAST(count(DISTINCT order_id) AS BIGINT) FROM orders
        WHERE year(deal_date) = 2015 AND uid IN (SELECT uid FROM known_uids)) AS known_orders,
       (SELECT CAST(count(DISTINCT uid) AS BIGINT) FROM orders
        WHERE year(deal_date) = 2015 AND uid IN (SELECT uid FROM known_uids)) AS buyers,
       2014 AS count_year,
       (SELECT CAST(count(DISTINCT order_id) AS BIGINT) FROM orders WHERE year(deal_date) = 2014)
           AS orders_in_year,
       CAST(10 AS BIGINT) AS stats_uid,
       (SELECT max_price FROM stats) AS max_price,
       (SELECT min_price FROM stats) AS min_price,
       (SELECT avg_price FROM stats) AS avg_price
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = PARSED_CTE + """
, bought AS (SELECT DISTINCT uid, product_id FROM orders)
, singles AS (SELECT product_id, CAST(count(*) AS BIGINT) AS buyers FROM bought GROUP BY product_id)
, pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, CAST(count(*) AS BIGINT) AS buyers_both
    FROM bought a JOIN bought b ON a.uid = b.uid AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, a.buyers AS buyers_a, b.buyers AS buyers_b, buyers_both,
       buyers_both * (SELECT count(DISTINCT uid) FROM bought) / (a.buyers * b.buyers) AS lift
FROM pairs JOIN singles a ON a.product_id = product_a JOIN singles b ON b.product_id = product_b
"""

COHORT_REVENUE_SQL = PARSED_CTE + """
, registered AS (SELECT uid, year(min(register_date)) AS register_year FROM users GROUP BY uid)
, cohorts AS (SELECT register_year, CAST(count(*) AS BIGINT) AS cohort_users FROM registered GROUP BY register_year)
, bought AS (
    SELECT r.register_year, year(o.deal_date) AS order_year, CAST(count(DISTINCT o.uid) AS BIGINT) AS buyers,
           CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders, CAST(sum(o.price) AS DECIMAL(22,2)) AS revenue
    FROM orders o JOIN registered r ON r.uid = o.uid GROUP BY ALL
)
SELECT CAST(b.register_year AS INTEGER) AS register_year, CAST(order_year AS INTEGER) AS order_year, cohort_users,
       buyers, orders, revenue, buyers / cohort_users AS buyer_share
FROM bought b JOIN cohorts c ON c.register_year = b.register_year
"""
