"""Reference SQL (DuckDB dialect) for the access-log reports, used to test them.

Each constant runs over views named after the raw tables (``access_lines``,
``search_engines``) and states the same result as the Spark job of the same
name, computed independently with DuckDB string functions.
"""

# One row per distinct line, its fields, engine, keyword and device.
ATTRIBUTED_LOG_CTE = """
WITH lines AS (
    SELECT DISTINCT ON (file_name, line_no) file_name, line_no, arrived_at, value
    FROM access_lines
), fields AS (
    SELECT file_name, line_no, arrived_at, value,
           nullif(split_part(value, ' ', 1), '') AS ip,
           nullif(split_part(nullif(split_part(value, '"', 2), ''), ' ', 2), '') AS page,
           nullif(split_part(value, '"', 4), '') AS referrer,
           nullif(split_part(value, '"', 6), '') AS agent
    FROM lines
), log AS (
    SELECT f.*,
           e.host AS engine,
           CASE WHEN e.host IS NOT NULL THEN nullif(split_part(
               list_filter(string_split(nullif(split_part(f.referrer, '?', 2), ''), '&'),
                           lambda x: starts_with(x, e.param || '='))[1], '=', 2), '') END AS keyword,
           CASE WHEN contains(f.agent, 'iPhone') THEN 'iPhone'
                WHEN contains(f.agent, 'Android') THEN 'Android'
                ELSE 'Default' END AS device,
           try_strptime(regexp_extract(f.value, '\\[([^\\]]*)\\]', 1), '%d/%b/%Y:%H:%M:%S %z') AS request_time
    FROM fields f
    LEFT JOIN search_engines e ON nullif(split_part(f.referrer, '/', 3), '') = e.host
)
"""

ACCESS_LOG_TABLE_SQL = ATTRIBUTED_LOG_CTE + """
SELECT file_name, line_no, ip, page, referrer, agent FROM log
"""

SEARCH_ATTRIBUTION_SQL = ATTRIBUTED_LOG_CTE + """
SELECT file_name, line_no, engine, keyword FROM log
"""

DEVICE_CLASS_SQL = ATTRIBUTED_LOG_CTE + """
SELECT file_name, line_no, device FROM log
"""

TRAFFIC_REPORT_SQL = ATTRIBUTED_LOG_CTE + """
SELECT 'total' AS metric, CAST(NULL AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS pv FROM log
UNION ALL SELECT 'ip', ip, count(*) FROM log WHERE ip IS NOT NULL GROUP BY ip
UNION ALL SELECT 'page', page, count(*) FROM log WHERE page IS NOT NULL GROUP BY page
UNION ALL SELECT 'engine', engine, count(*) FROM log WHERE engine IS NOT NULL GROUP BY engine
UNION ALL SELECT 'keyword', keyword, count(*) FROM log WHERE keyword IS NOT NULL GROUP BY keyword
UNION ALL SELECT 'device', device, count(*) FROM log GROUP BY device
"""

PV_TOTAL_SQL = """
SELECT CAST(count(*) AS BIGINT) AS pv
FROM (SELECT DISTINCT file_name, line_no FROM access_lines)
"""

PV_BY_IP_SQL = ATTRIBUTED_LOG_CTE + """
SELECT ip, CAST(count(*) AS BIGINT) AS pv FROM log WHERE ip IS NOT NULL GROUP BY ip
ORDER BY pv DESC, ip
"""

PV_BY_PAGE_SQL = ATTRIBUTED_LOG_CTE + """
SELECT page, CAST(count(*) AS BIGINT) AS pv FROM log WHERE page IS NOT NULL GROUP BY page
"""

PV_BY_SEARCH_ENGINE_SQL = ATTRIBUTED_LOG_CTE + """
SELECT engine, CAST(count(*) AS BIGINT) AS pv FROM log WHERE engine IS NOT NULL GROUP BY engine
"""

PV_BY_KEYWORD_SQL = ATTRIBUTED_LOG_CTE + """
SELECT keyword, CAST(count(*) AS BIGINT) AS pv FROM log WHERE keyword IS NOT NULL GROUP BY keyword
"""

PV_BY_DEVICE_SQL = ATTRIBUTED_LOG_CTE + """
SELECT device, CAST(count(*) AS BIGINT) AS pv FROM log GROUP BY device
"""

HOURLY_PV_BY_DEVICE_SQL = ATTRIBUTED_LOG_CTE + """
SELECT to_timestamp((epoch_us(request_time) // 3600000000) * 3600) AS hour_start,
       device, CAST(count(*) AS BIGINT) AS pv
FROM log WHERE request_time IS NOT NULL GROUP BY ALL
"""

HOURLY_PV_BY_ENGINE_SQL = ATTRIBUTED_LOG_CTE + """
SELECT to_timestamp((epoch_us(request_time) // 3600000000) * 3600) AS hour_start,
       engine, CAST(count(*) AS BIGINT) AS pv
FROM log WHERE request_time IS NOT NULL AND engine IS NOT NULL GROUP BY ALL
"""

KEYWORD_TOP_PER_ENGINE_SQL = ATTRIBUTED_LOG_CTE + """
SELECT engine, CAST(rank AS INTEGER) AS rank, keyword, pv FROM (
    SELECT engine, keyword, pv,
           row_number() OVER (PARTITION BY engine ORDER BY pv DESC, keyword) AS rank
    FROM (SELECT engine, keyword, CAST(count(*) AS BIGINT) AS pv FROM log
          WHERE engine IS NOT NULL AND keyword IS NOT NULL GROUP BY engine, keyword)
) WHERE rank <= 10
"""

ACCESS_ARRIVAL_LAG_SQL = ATTRIBUTED_LOG_CTE + """
SELECT file_name, max(arrived_at) AS arrived_at,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(request_time) AS BIGINT) AS timed,
       CAST(count_if(epoch_us(arrived_at) - epoch_us(request_time) > 600000000) AS BIGINT) AS late,
       CAST(max(floor(epoch_us(arrived_at) / 1000000) - floor(epoch_us(request_time) / 1000000)) AS BIGINT)
           AS max_lag_seconds
FROM log GROUP BY file_name
"""

# Per landing file: the traffic report of that file's lines alone.
TRAFFIC_REPORT_STREAM_SQL = ATTRIBUTED_LOG_CTE + """
SELECT file_name AS batch, 'total' AS metric, CAST(NULL AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS pv
FROM log GROUP BY file_name
UNION ALL SELECT file_name, 'ip', ip, count(*) FROM log WHERE ip IS NOT NULL GROUP BY ALL
UNION ALL SELECT file_name, 'page', page, count(*) FROM log WHERE page IS NOT NULL GROUP BY ALL
UNION ALL SELECT file_name, 'engine', engine, count(*) FROM log WHERE engine IS NOT NULL GROUP BY ALL
UNION ALL SELECT file_name, 'keyword', keyword, count(*) FROM log WHERE keyword IS NOT NULL GROUP BY ALL
UNION ALL SELECT file_name, 'device', device, count(*) FROM log GROUP BY ALL
"""

BROKEN_PAGES_SQL = ATTRIBUTED_LOG_CTE + """
, requests AS (
    SELECT split_part(page, '?', 1) AS path, referrer,
           regexp_matches(split_part(value, '"', 3), '^ [45][0-9][0-9]( |$)') AS failed
    FROM log WHERE page IS NOT NULL
), blamed AS (
    SELECT path, referrer, row_number() OVER (PARTITION BY path ORDER BY count(*) DESC, referrer) AS place
    FROM requests WHERE failed AND referrer <> '-' GROUP BY path, referrer
), pages AS (
    SELECT path, CAST(count(*) AS BIGINT) AS views, CAST(count_if(failed) AS BIGINT) AS failures
    FROM requests GROUP BY path
)
SELECT p.path, views, failures, failures / views AS failure_share, b.referrer AS top_referrer
FROM pages p LEFT JOIN blamed b ON b.path = p.path AND b.place = 1 WHERE failures > 0
"""

VISIT_SESSIONS_SQL = ATTRIBUTED_LOG_CTE + """
, timed AS (
    SELECT *, epoch_us(request_time) AS micros FROM log WHERE ip IS NOT NULL AND request_time IS NOT NULL
), opened AS (
    SELECT *, CASE WHEN micros - lag(micros) OVER w <= 1800000000 THEN 0 ELSE 1 END AS opens
    FROM timed WINDOW w AS (PARTITION BY ip ORDER BY micros, file_name, line_no)
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY ip ORDER BY micros, file_name, line_no ROWS UNBOUNDED PRECEDING) AS visit
    FROM opened
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY ip, visit ORDER BY micros, file_name, line_no) AS nth,
           row_number() OVER (PARTITION BY ip, visit ORDER BY micros DESC, file_name DESC, line_no DESC) AS nth_last
    FROM numbered
)
SELECT ip, min(request_time) AS visit_start, max(request_time) AS visit_end, CAST(count(*) AS BIGINT) AS page_views,
       max(page) FILTER (nth = 1) AS entry_page, max(page) FILTER (nth_last = 1) AS exit_page,
       max(engine) FILTER (nth = 1) AS entry_engine, max(keyword) FILTER (nth = 1) AS entry_keyword
FROM placed GROUP BY ip, visit
"""

PEAK_REQUEST_RATES_SQL = ATTRIBUTED_LOG_CTE + """
, timed AS (
    SELECT ip, request_time, epoch_us(request_time) AS micros FROM log WHERE ip IS NOT NULL AND request_time IS NOT NULL
), spans AS (
    SELECT *, count(*) OVER (PARTITION BY ip ORDER BY micros RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS in_span FROM timed
), ranked AS (SELECT *, max(in_span) OVER (PARTITION BY ip) AS peak FROM spans)
SELECT ip, CAST(count(*) AS BIGINT) AS requests, CAST(max(peak) AS BIGINT) AS peak_requests,
       min(request_time) FILTER (in_span = peak) AS peak_start
FROM ranked GROUP BY ip
"""

DAILY_TRAFFIC_TABLE_SQL = ATTRIBUTED_LOG_CTE + """
, dated AS (SELECT *, CAST(request_time AT TIME ZONE 'UTC' AS DATE) AS day FROM log)
SELECT day, 'total' AS metric, CAST(NULL AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS pv FROM dated GROUP BY day
UNION ALL SELECT day, 'ip', ip, count(*) FROM dated WHERE ip IS NOT NULL GROUP BY ALL
UNION ALL SELECT day, 'page', page, count(*) FROM dated WHERE page IS NOT NULL GROUP BY ALL
UNION ALL SELECT day, 'engine', engine, count(*) FROM dated WHERE engine IS NOT NULL GROUP BY ALL
UNION ALL SELECT day, 'keyword', keyword, count(*) FROM dated WHERE keyword IS NOT NULL GROUP BY ALL
UNION ALL SELECT day, 'device', device, count(*) FROM dated GROUP BY ALL
"""
