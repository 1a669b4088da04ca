"""Events landed by a log-shipping agent: ``received_at, headers, body``.

Headers are an ordered list of name-value pairs; the body is UTF-8 bytes.
Rows are not deduplicated: the source carries no event id, so an event
delivered twice is two rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.codec import epoch_millis_as_local_text, first_header, utf8_text
from tidemark.functions.text import integer_or_null
from tidemark.sources.tables import load

AGENT_EVENT_SCHEMA = "received_at TIMESTAMP, headers ARRAY<STRUCT<key: STRING, value: STRING>>, body BINARY"


def event_times(events: DataFrame, zone: str = "Asia/Shanghai") -> DataFrame:
    """The ``timestamp`` header (epoch milliseconds) and its wall-clock text in ``zone``."""
    millis = integer_or_null(first_header(F.col("headers"), "timestamp"), "bigint")
    return events.select(
        "received_at",
        millis.alias("millis"),
        epoch_millis_as_local_text(millis, zone).alias("local_time"),
    )


def event_lines(events: DataFrame) -> DataFrame:
    """Decoded bodies with the event type and host headers; works on streams too."""
    return events.select(
        "received_at",
        first_header(F.col("headers"), "type").alias("event_type"),
        first_header(F.col("headers"), "host").alias("host"),
        utf8_text(F.col("body")).alias("line"),
    )


def run_agent_event_times(spark, data_dir):
    return event_times(load(spark, data_dir, "agent_events"))
