"""Reference SQL (DuckDB dialect) for the per-file ingest reject report."""

from tidemark.plans.commerce_sql import PARSED_CTE
from tidemark.plans.population_sql import PEOPLE_CTE
from tidemark.plans.posts_sql import POSTS_CTE

INGEST_REJECTS_SQL = (
    PARSED_CTE
    + ", "
    + PEOPLE_CTE.strip()[len("WITH "):]
    + ", "
    + POSTS_CTE.strip()[len("WITH "):].replace("lines AS (", "tlines AS (", 1).replace("FROM lines", "FROM tlines")
    + """
, totals AS (
    SELECT 'people_lines' AS tbl, file_name, count(*) AS n FROM (SELECT DISTINCT file_name, line_no FROM people_lines) GROUP BY ALL
    UNION ALL SELECT 'user_lines', file_name, count(*) FROM (SELECT DISTINCT file_name, line_no FROM user_lines) GROUP BY ALL
    UNION ALL SELECT 'order_lines', file_name, count(*) FROM (SELECT DISTINCT file_name, line_no FROM order_lines) GROUP BY ALL
    UNION ALL SELECT 'tweet_lines', file_name, count(*) FROM (SELECT DISTINCT file_name, line_no FROM tweet_lines) GROUP BY ALL
), bad AS (
    SELECT 'people_lines' AS tbl, file_name, count(*) AS n FROM people WHERE id = 0 AND gender = 'C' AND height = -1 GROUP BY ALL
    UNION ALL SELECT 'user_lines', file_name, count(*) FROM ulines
        WHERE (file_name, line_no) NOT IN (SELECT (file_name, line_no) FROM users) GROUP BY ALL
    UNION ALL SELECT 'order_lines', file_name, count(*) FROM olines
        WHERE (file_name, line_no) NOT IN (SELECT (file_name, line_no) FROM orders) GROUP BY ALL
    UNION ALL SELECT 'tweet_lines', file_name, count(*) FROM tlines
        WHERE (file_name, line_no) NOT IN (SELECT (file_name, line_no) FROM objects) GROUP BY ALL
)
SELECT t.tbl AS "table", t.file_name, CAST(t.n AS BIGINT) AS lines, CAST(coalesce(b.n, 0) AS BIGINT) AS rejected
FROM totals t LEFT JOIN bad b ON t.tbl = b.tbl AND t.file_name = b.file_name
"""
)
