"""Reference SQL (DuckDB dialect) for the storage round trips: what must come back."""

from tidemark.plans.commerce_sql import PARSED_CTE
from tidemark.plans.population_sql import PEOPLE_CTE

PEOPLE_TO_PARQUET_SQL = PEOPLE_CTE + "SELECT file_name, line_no, id, gender, height FROM people"

CATALOG_PEOPLE_TABLE_SQL = PEOPLE_CTE + "SELECT id, gender, height FROM people"

ORDERS_BY_YEAR_FOLDERS_SQL = PARSED_CTE + """
SELECT order_id, deal_date, product_id, price, uid, CAST(year(deal_date) AS INTEGER) AS year, file_name, line_no
FROM orders
"""

USERS_TO_DATABASE_SQL = PARSED_CTE + "SELECT * FROM users"

SHARED_SESSION_VIEW_SQL = USERS_TO_DATABASE_SQL

MERGED_SCHEMA_READ_SQL = PARSED_CTE + ", " + PEOPLE_CTE.strip()[len("WITH "):] + """
SELECT id, gender, height, CAST(NULL AS INTEGER) AS age, CAST(NULL AS DATE) AS register_date,
       CAST(NULL AS VARCHAR) AS role, CAST(NULL AS VARCHAR) AS region, 'people' AS kind, file_name, line_no
FROM people
UNION ALL
SELECT uid, gender, NULL, age, register_date, role, region, 'users', file_name, line_no FROM users
"""
