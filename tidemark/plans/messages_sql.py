"""Reference SQL (DuckDB dialect) for the envelope jobs whose output needs no UTF-8 repair."""

RECORDS_CTE = """
WITH recs AS (
    SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages
)
"""

MESSAGE_HEADERS_SQL = RECORDS_CTE + """
SELECT topic, "partition", "offset", CAST(i - 1 AS INTEGER) AS position,
       headers[i].key AS header_key, headers[i].value AS header_value
FROM recs, range(1, len(headers) + 1) AS r(i)
WHERE headers IS NOT NULL AND len(headers) > 0
"""

TOPIC_SUBSCRIBE_SQL = RECORDS_CTE + """
SELECT key, value, topic, "partition", "offset", timestamp, timestampType FROM recs
WHERE topic IN ('chat-en', 'chat-intl')
"""

TOPIC_PATTERN_SQL = RECORDS_CTE + """
SELECT key, value, topic, "partition", "offset", timestamp, timestampType FROM recs
WHERE regexp_full_match(topic, 'chat-.*')
"""

TOPIC_OFFSET_RANGE_SQL = RECORDS_CTE + """
SELECT topic, "partition", "offset", key, value FROM recs
WHERE topic = 'chat-en' AND "offset" >= 23 AND "offset" < 50
"""

PARTITION_HIGH_OFFSETS_SQL = """
SELECT topic, "partition", max("offset") AS high_offset, max("offset") + 1 AS next_offset,
       CAST(count(DISTINCT "offset") AS BIGINT) AS records
FROM topic_messages GROUP BY topic, "partition"
"""

OFFSET_TRACKING_CONSUMER_SQL = """
SELECT topic, "partition", max("offset") + 1 AS next_offset, CAST(count(DISTINCT "offset") AS BIGINT) AS processed
FROM topic_messages GROUP BY topic, "partition"
"""

TOPIC_WRITE_SQL = RECORDS_CTE + """
SELECT 'audit-copy' AS topic, key, value FROM recs WHERE topic = 'audit-log'
"""

TOPIC_ROUTED_WRITE_SQL = RECORDS_CTE + """
SELECT 'copy-' || topic AS topic, key, value FROM recs
"""

TOPIC_STREAM_RELAY_SQL = RECORDS_CTE + """
SELECT 'chat-en-copy' AS topic, key, value FROM recs WHERE topic = 'chat-en'
"""
