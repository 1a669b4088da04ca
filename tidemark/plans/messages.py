"""Work on message-topic records in the Kafka envelope schema.

All functions take an envelope frame -- from :func:`tidemark.sources.topics.kafka_stream`,
:func:`~tidemark.sources.topics.kafka_batch` or a stored copy -- so the same
logic serves live topics and archived ones.  A re-delivered record (same
topic, partition and offset) is one record.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.codec import HOUR_MICROS, utc_floor, utf8_text
from tidemark.functions.text import space_tokens
from tidemark.operators.broadcast import broadcast_if_small
from tidemark.operators.dedup import RECORD_KEY, one_row_per
from tidemark.operators.once import computed_once
from tidemark.session import scratch_path
from tidemark.sources.tables import load
from tidemark.sources.topics import EARLIEST, ENVELOPE_COLUMNS, LATEST, TopicLog

CHAT_TOPICS = ("chat-en", "chat-intl")
AUDIT_TOPIC = "audit-log"
_UNKEYED = [c for c in ENVELOPE_COLUMNS if c not in RECORD_KEY]


def records(envelope: DataFrame, *columns: str) -> DataFrame:
    """Each record once, with the named columns beside its key (all when none is named)."""
    return one_row_per(envelope.select(*RECORD_KEY, *columns) if columns else envelope, RECORD_KEY)


def decode_messages(envelope: DataFrame) -> DataFrame:
    """String key and value (UTF-8, invalid bytes replaced); NULL stays NULL."""
    return computed_once(
        records(envelope, "timestamp", "key", "value"),
        ["topic", "partition", "offset", "timestamp"],
        {"key": utf8_text(F.col("key")), "value": utf8_text(F.col("value"))},
    )


def message_headers(envelope: DataFrame) -> DataFrame:
    """One row per header entry with its 0-based position; records without headers give none."""
    return records(envelope, "headers").select(
        "topic", "partition", "offset", F.posexplode("headers").alias("position", "h")
    ).select(
        "topic",
        "partition",
        "offset",
        F.col("position").cast("int").alias("position"),
        F.col("h.key").alias("header_key"),
        F.col("h.value").alias("header_value"),
    )


def subscribe(envelope: DataFrame, topics: Sequence[str] = CHAT_TOPICS) -> DataFrame:
    """Records of the named topics (exact names), envelope columns unchanged."""
    return records(envelope.where(F.col("topic").isin(list(topics))), *_UNKEYED).select(*ENVELOPE_COLUMNS)


def topic_pattern(envelope: DataFrame, pattern: str = "chat-.*") -> DataFrame:
    """Records of topics whose whole name matches ``pattern``."""
    anchored = f"^(?:{pattern})$"
    return records(envelope.where(F.col("topic").rlike(anchored)), *_UNKEYED).select(*ENVELOPE_COLUMNS)


def topic_snapshot(envelope: DataFrame, topics: Sequence[str] | None = None) -> DataFrame:
    """All records of ``topics`` (all when None), with decoded key and value text."""
    src = envelope if topics is None else envelope.where(F.col("topic").isin(list(topics)))
    return records(src, "timestamp", "key", "value").select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        utf8_text(F.col("key")).alias("key_text"),
        utf8_text(F.col("value")).alias("value_text"),
    )


def topic_offset_range(
    envelope: DataFrame,
    topic: str = "chat-en",
    start: int | Mapping[int, int] = 23,
    end: int | Mapping[int, int] = 50,
) -> DataFrame:
    """Records of ``topic`` with ``start <= offset < end`` per partition.

    ``start``/``end`` are one value for every partition or a partition map;
    -2 means the earliest offset present and -1 one past the latest.  The
    per-partition bounds are a table with one row per partition, joined back
    by broadcast after a size check.
    """
    markers = {EARLIEST, LATEST}
    specs = [v for spec in (start, end) for v in (spec.values() if isinstance(spec, Mapping) else [spec])]
    if not isinstance(start, Mapping) and not isinstance(end, Mapping) and not markers & set(specs):
        # plain bounds: a filter on the scan, which Parquet can use to skip data
        bounded = envelope.where((F.col("topic") == topic) & (F.col("offset") >= start) & (F.col("offset") < end))
        return records(bounded, "key", "value").select("topic", "partition", "offset", "key", "value")
    rows = records(envelope.where(F.col("topic") == topic), "key", "value")
    extent = rows.groupBy("partition").agg(
        F.min("offset").alias("_first"), (F.max("offset") + 1).alias("_after_last")
    )

    def bound(spec, name):
        if isinstance(spec, Mapping):
            expr = F.lit(None).cast("bigint")
            for p, v in spec.items():
                expr = F.when(F.col("partition") == p, F.lit(v)).otherwise(expr)
        else:
            expr = F.lit(spec)
        expr = expr.cast("bigint")
        return (
            F.when(expr == EARLIEST, F.col("_first")).when(expr == LATEST, F.col("_after_last")).otherwise(expr)
        ).alias(name)

    bounds = broadcast_if_small(extent.select("partition", bound(start, "_lo"), bound(end, "_hi")), 1_000_000)
    picked = rows.join(bounds, "partition").where((F.col("offset") >= F.col("_lo")) & (F.col("offset") < F.col("_hi")))
    return picked.select("topic", "partition", "offset", "key", "value")


def partition_high_offsets(envelope: DataFrame) -> DataFrame:
    """Highest offset per topic and partition, where a resumed read starts, and distinct records."""
    return (
        envelope.groupBy("topic", "partition")
        .agg(F.max("offset").alias("high_offset"), F.count_distinct("offset").alias("records"))
        .select("topic", "partition", "high_offset", (F.col("high_offset") + 1).alias("next_offset"), "records")
    )


def audit_actions_by_user(envelope: DataFrame, topic: str = AUDIT_TOPIC) -> DataFrame:
    """Audit actions per UTC hour, action (token 1) and user (token 2)."""
    decoded = decode_messages(envelope.where(F.col("topic") == topic)).where(
        F.col("value").isNotNull() & (F.col("value") != "")
    )
    tokens = space_tokens(F.col("value"))
    return decoded.groupBy(
        utc_floor(F.col("timestamp"), HOUR_MICROS).alias("hour_start"),
        F.get(tokens, 0).alias("action"),
        F.get(tokens, 1).alias("user"),
    ).agg(F.count(F.lit(1)).alias("events"))


def action_topic(value: Column) -> Column:
    """The topic for an audit record's action, its first word: ``action-<action>``, or ``unrouted-actions`` if no topic may have that name."""
    action = F.get(space_tokens(utf8_text(value)), 0)
    return F.when(action.rlike(r"\A[A-Za-z0-9._-]{1,200}\z"), F.concat(F.lit("action-"), action)).otherwise(F.lit("unrouted-actions"))


def consumer_streams(envelope: DataFrame, topics: Sequence[str] = CHAT_TOPICS, consumers: int = 3) -> list:
    """The streams of ``consumers`` members of one group: member ``i`` reads partitions ``p % consumers == i``."""
    mine = envelope.where(F.col("topic").isin(list(topics)))
    return [mine.where(F.pmod(F.col("partition"), F.lit(consumers)) == i) for i in range(consumers)]


def merge_streams(*streams: DataFrame, redelivery: str = "1 day") -> DataFrame:
    """Merge consumer streams by column name (duplicates kept), then take each record once, decoded.

    A live stream remembers a record for ``redelivery`` of record time, so its state does not grow with
    the stream's age; records that come later than that behind the newest one are left out.
    """
    merged = streams[0]
    for s in streams[1:]:
        merged = merged.unionByName(s)
    if merged.isStreaming:
        timed = merged.select(*RECORD_KEY, "timestamp", "value").withWatermark("timestamp", redelivery)
        once = timed.dropDuplicatesWithinWatermark(list(RECORD_KEY))
    else:
        once = records(merged, "value")
    return once.select("topic", "partition", "offset", utf8_text(F.col("value")).alias("value"))


def receiver_union(envelope: DataFrame, topics: Sequence[str] = CHAT_TOPICS, consumers: int = 3) -> DataFrame:
    """One stream from the members of a consumer group that split the topics' partitions.

    A stored table needs no consumers: what they would read between them is read in one scan.
    """
    if not envelope.isStreaming:
        return merge_streams(envelope.where(F.col("topic").isin(list(topics))))
    return merge_streams(*consumer_streams(envelope, topics, consumers))


def copy_topic(envelope: DataFrame, log: TopicLog, source: str = AUDIT_TOPIC, target: str = "audit-copy") -> DataFrame:
    """Write every record of ``source`` (key and value) to ``target``; return ``target`` read back."""
    if target == source:
        raise ValueError("the target topic must differ from the source")
    log.write(records(envelope.where(F.col("topic") == source), "key", "value").select("key", "value"), target)
    return log.read(envelope.sparkSession, [target]).select("topic", "key", "value")


def route_topics(envelope: DataFrame, log: TopicLog, prefix: str = "copy-") -> DataFrame:
    """Write each record to ``prefix + its topic``; return the written topics read back."""
    routed = records(envelope, "key", "value").select("key", "value", F.concat(F.lit(prefix), F.col("topic")).alias("topic"))
    log.write(routed)
    stored = log.read(envelope.sparkSession)
    return stored.where(F.col("topic").startswith(prefix)).select("topic", "key", "value")


# Jobs over a data folder holding ``topic_messages``.


def _envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "topic_messages")


def run_decode_messages(spark, data_dir):
    return decode_messages(_envelope(spark, data_dir))


def run_message_headers(spark, data_dir):
    return message_headers(_envelope(spark, data_dir))


def run_topic_subscribe(spark, data_dir):
    return subscribe(_envelope(spark, data_dir))


def run_topic_pattern(spark, data_dir):
    return topic_pattern(_envelope(spark, data_dir))


def run_topic_snapshot(spark, data_dir):
    return topic_snapshot(_envelope(spark, data_dir))


def run_topic_offset_range(spark, data_dir):
    return topic_offset_range(_envelope(spark, data_dir))


def run_partition_high_offsets(spark, data_dir):
    return partition_high_offsets(_envelope(spark, data_dir))


def run_audit_actions_by_user(spark, data_dir):
    return audit_actions_by_user(_envelope(spark, data_dir))


def run_receiver_union(spark, data_dir):
    return receiver_union(_envelope(spark, data_dir))


def run_topic_write(spark, data_dir):
    return copy_topic(_envelope(spark, data_dir), TopicLog(scratch_path(spark, "topics")))


def run_topic_routed_write(spark, data_dir):
    return route_topics(_envelope(spark, data_dir), TopicLog(scratch_path(spark, "topics")))
