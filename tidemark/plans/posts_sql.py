"""Reference SQL (DuckDB dialect) for the post reports, used to test them."""

POSTS_CTE = """
WITH lines AS (
    SELECT DISTINCT ON (file_name, line_no) file_name, line_no, value FROM tweet_lines WHERE value <> ''
), objects AS (
    SELECT file_name, line_no, CAST(value AS JSON) AS j FROM lines
    WHERE json_valid(value) AND CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END
), posts AS (
    SELECT file_name, line_no,
           CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(j->>'$.id' AS BIGINT) END AS id,
           CASE WHEN json_type(j, '$.created_at') = 'VARCHAR'
                THEN try_strptime(j->>'$.created_at', '%Y-%m-%dT%H:%M:%SZ') END AS created_at,
           CASE WHEN json_type(j, '$.retweetCount') IN ('BIGINT', 'UBIGINT')
                THEN CAST(j->>'$.retweetCount' AS BIGINT) END AS retweetCount,
           CASE WHEN json_type(j, '$.text') = 'VARCHAR' THEN j->>'$.text' END AS text,
           CASE WHEN json_type(j, '$.lang') = 'VARCHAR' THEN j->>'$.lang' END AS lang,
           CASE WHEN json_type(j, '$.user.name') = 'VARCHAR' THEN j->>'$.user.name' END AS user_name,
           CASE WHEN json_type(j, '$.user.age') IN ('BIGINT', 'UBIGINT')
                THEN CAST(j->>'$.user.age' AS BIGINT) END AS user_age,
           CASE WHEN json_type(j, '$.user.address.city') = 'VARCHAR' THEN j->>'$.user.address.city' END AS city,
           CASE WHEN json_type(j, '$.user.address.state') = 'VARCHAR' THEN j->>'$.user.address.state' END AS state
    FROM objects
)
"""

TWEET_USER_COLUMNS_SQL = POSTS_CTE + "SELECT file_name, line_no, id, user_name, user_age, city, state FROM posts"

POSTS_FILE_HANDOVER_SQL = POSTS_CTE + """
SELECT file_name, line_no, id, created_at, retweetCount, text, lang, user_name, user_age, city AS user_city, state AS user_state FROM posts
"""

LEAST_RETWEETED_SQL = POSTS_CTE + """
SELECT CAST(rank AS INTEGER) AS rank, id, text, retweetCount FROM (
    SELECT *, row_number() OVER (ORDER BY retweetCount ASC NULLS FIRST, id, file_name, line_no) AS rank FROM posts
) WHERE rank <= 10
"""

MOST_RETWEETED_SQL = POSTS_CTE + """
SELECT CAST(rank AS INTEGER) AS rank, id, text, retweetCount FROM (
    SELECT *, row_number() OVER (ORDER BY retweetCount DESC NULLS LAST, id, file_name, line_no) AS rank FROM posts
) WHERE rank <= 10
"""

POSTS_BY_USER_AGE_SQL = POSTS_CTE + "SELECT user_age AS age, CAST(count(*) AS BIGINT) AS posts FROM posts GROUP BY 1"

ADULT_AUTHOR_AGES_SQL = POSTS_CTE + """
SELECT file_name, line_no, id, user_name AS name, user_age AS age, user_age + 1 AS age_next
FROM posts WHERE user_age > 21
"""

TEEN_AUTHOR_LABELS_SQL = POSTS_CTE + """
SELECT file_name, line_no, 'Name: ' || coalesce(user_name, 'null') AS label
FROM posts WHERE user_age BETWEEN 13 AND 19
"""
