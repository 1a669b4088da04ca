"""Reference SQL (DuckDB dialect) for the population reports, used to test them."""

PEOPLE_CTE = """
WITH lines AS (
    SELECT DISTINCT ON (file_name, line_no) file_name, line_no, value FROM people_lines
), split AS (
    SELECT file_name, line_no,
           CASE WHEN regexp_replace(value, '[ \\t]+$', '') = '' THEN ['']
                ELSE regexp_split_to_array(regexp_replace(value, '[ \\t]+$', ''), '[ \\t]+') END AS f
    FROM lines
), typed AS (
    SELECT file_name, line_no, f,
           len(f) = 3
           AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
           AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL AS ok
    FROM split
), people AS (
    SELECT file_name, line_no,
           CASE WHEN ok THEN CAST(f[1] AS BIGINT) ELSE 0 END AS id,
           CASE WHEN ok THEN f[2] ELSE 'C' END AS gender,
           CAST(CASE WHEN ok THEN CAST(f[3] AS INTEGER) ELSE -1 END AS INTEGER) AS height
    FROM typed
), real_people AS (
    SELECT * FROM people WHERE NOT (id = 0 AND gender = 'C' AND height = -1)
)
"""

INGEST_PEOPLE_SQL = PEOPLE_CTE + "SELECT file_name, line_no, id, gender, height FROM people"

POPULATION_BY_GENDER_SQL = PEOPLE_CTE + (
    "SELECT gender, CAST(count(*) AS BIGINT) AS people FROM people GROUP BY gender"
)

COUNT_TALLER_THAN_SQL = PEOPLE_CTE + """
SELECT 'M' AS gender, 180 AS threshold,
       CAST(count(*) FILTER (WHERE gender = 'M' AND height > 180) AS BIGINT) AS taller FROM people
UNION ALL
SELECT 'F', 170, CAST(count(*) FILTER (WHERE gender = 'F' AND height > 170) AS BIGINT) FROM people
"""

AVERAGE_HEIGHT_SQL = PEOPLE_CTE + (
    "SELECT 'M' AS gender, avg(height) FILTER (WHERE gender = 'M') AS avg_height FROM people"
)

MAX_HEIGHT_SQL = PEOPLE_CTE + (
    "SELECT 'F' AS gender, max(height) FILTER (WHERE gender = 'F') AS max_height FROM people"
)

TALLEST_PEOPLE_SQL = PEOPLE_CTE + """
SELECT CAST(rank AS INTEGER) AS rank, id, gender, height FROM (
    SELECT *, row_number() OVER (ORDER BY height DESC, id, file_name, line_no) AS rank FROM real_people
) WHERE rank <= 50
"""

HEIGHT_DISTRIBUTION_SQL = PEOPLE_CTE + """
SELECT gender, CAST(floor(height / 10) * 10 AS INTEGER) AS band_start, CAST(count(*) AS BIGINT) AS people
FROM real_people GROUP BY ALL
"""

POPULATION_HEIGHT_REPORT_SQL = PEOPLE_CTE + """
SELECT gender, CAST(count(*) AS BIGINT) AS people, avg(height) AS avg_height, max(height) AS max_height,
       CAST(count(*) FILTER (WHERE (gender = 'M' AND height > 180) OR (gender = 'F' AND height > 170)) AS BIGINT)
           AS tall
FROM people GROUP BY gender
"""
