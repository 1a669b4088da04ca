"""Reference SQL (DuckDB dialect) for the text-line statistics, used to test them."""

# Tokens by the single-space rule: '' is one empty token, all-space lines have none,
# otherwise split the right-trimmed line on ' '.
TOKENS_CTE = """
WITH tokens AS (
    SELECT arrived_at, ts, host, CAST(t.pos AS INTEGER) AS position, t.word
    FROM word_events,
         LATERAL (SELECT unnest(toks) AS word, generate_subscripts(toks, 1) AS pos
                  FROM (SELECT CASE WHEN value = '' THEN ['']
                                    WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[])
                                    ELSE string_split(rtrim(value, ' '), ' ') END AS toks)) t
)
"""

TOKENIZE_SQL = TOKENS_CTE + "SELECT arrived_at, ts, host, position, word FROM tokens"

RUNNING_WORD_COUNT_SQL = TOKENS_CTE + "SELECT word, CAST(count(*) AS BIGINT) AS count FROM tokens GROUP BY word"

SLIDING_WORD_COUNT_SQL = TOKENS_CTE + """
, slots AS (
    SELECT word, epoch_us(ts) // 300000000 AS k FROM tokens WHERE ts IS NOT NULL
), windows AS (
    SELECT word, k AS start_slot FROM slots
    UNION ALL
    SELECT word, k - 1 FROM slots
)
SELECT to_timestamp(start_slot * 300) AS window_start, to_timestamp(start_slot * 300 + 600) AS window_end,
       word, CAST(count(*) AS BIGINT) AS count
FROM windows GROUP BY ALL
"""

LINE_FREQUENCIES_SQL = """
SELECT value AS line, CAST(count(*) AS BIGINT) AS count FROM word_events GROUP BY value ORDER BY line
"""

TOTAL_TEXT_LENGTH_SQL = """
SELECT CAST(coalesce(sum(length(value)), 0) AS BIGINT) AS chars FROM word_events
"""

TERM_LINE_COUNTS_SQL = """
SELECT 'a' AS term, CAST(count(*) FILTER (WHERE contains(value, 'a')) AS BIGINT) AS lines FROM word_events
UNION ALL
SELECT 'b', CAST(count(*) FILTER (WHERE contains(value, 'b')) AS BIGINT) FROM word_events
"""

ERROR_LINES_SQL = "SELECT arrived_at, ts, host, value FROM word_events WHERE contains(value, 'error')"

SOCKET_ERROR_LINES_SQL = ERROR_LINES_SQL
STREAM_ERROR_LINES_SQL = ERROR_LINES_SQL

ERROR_LINES_BY_HOST_WINDOW_SQL = """
SELECT host, to_timestamp((epoch_us(ts) // 600000000) * 600) AS window_start, CAST(count(*) AS BIGINT) AS errors
FROM word_events WHERE contains(value, 'error') AND ts IS NOT NULL GROUP BY ALL
"""

# Word counts per UTC day against the calendar day before.
RISING_WORDS_SQL = """
WITH words AS (
    SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, unnest(string_split(value, ' ')) AS word
    FROM (SELECT ts::TIMESTAMPTZ AS ts, value FROM word_events) WHERE ts IS NOT NULL
), counts AS (
    SELECT day, word, CAST(count(*) AS BIGINT) AS count FROM words WHERE word <> '' GROUP BY ALL
), compared AS (
    SELECT c.day, c.word, c.count, coalesce(p.count, 0) AS previous
    FROM counts c LEFT JOIN counts p ON p.word = c.word AND p.day = c.day - 1
)
SELECT day, CAST(rank AS INTEGER) AS rank, word, count, previous FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY count - previous DESC, word) AS rank
    FROM compared WHERE count > previous
) WHERE rank <= 20
"""
