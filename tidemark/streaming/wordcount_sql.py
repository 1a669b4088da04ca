"""Reference SQL (DuckDB dialect) for the watermarked word count's final output."""

from tidemark.plans.textstats_sql import TOKENS_CTE

WATERMARKED_WORD_COUNT_SQL = TOKENS_CTE + """
, batches AS (
    SELECT arrived_at, max(ts) AS batch_max FROM word_events GROUP BY arrived_at
), marks AS (
    SELECT arrived_at,
           max(batch_max) OVER (ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 10 MINUTE AS watermark
    FROM batches
), slots AS (
    SELECT arrived_at, word, epoch_us(ts) // 300000000 AS k FROM tokens WHERE ts IS NOT NULL
), windows AS (
    SELECT arrived_at, word, k AS s FROM slots
    UNION ALL
    SELECT arrived_at, word, k - 1 FROM slots
), kept AS (
    SELECT w.word, w.s FROM windows w JOIN marks m USING (arrived_at)
    WHERE m.watermark IS NULL OR to_timestamp(w.s * 300 + 600) > m.watermark
), final_mark AS (
    SELECT max(ts) - INTERVAL 10 MINUTE AS m FROM word_events
)
SELECT to_timestamp(s * 300) AS window_start, to_timestamp(s * 300 + 600) AS window_end, word,
       CAST(count(*) AS BIGINT) AS count
FROM kept, final_mark WHERE to_timestamp(s * 300 + 600) <= final_mark.m
GROUP BY ALL
"""

RUNNING_WORD_COUNT_SQL = TOKENS_CTE + "SELECT word, CAST(count(*) AS BIGINT) AS count FROM tokens GROUP BY word"
