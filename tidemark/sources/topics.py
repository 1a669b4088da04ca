"""Message topics: the Kafka connector, and a file-backed topic log for offline runs.

Records use the Kafka source schema (the "envelope"): ``key BINARY, value
BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP,
timestampType INT`` and optionally ``headers``.  The ``kafka_*`` functions
configure Spark's Kafka data source (which needs the ``spark-sql-kafka``
package on the cluster); everything downstream works on any envelope frame.

``TopicLog`` keeps topics as Parquet folders partitioned by topic, for jobs
that must run where no broker is reachable.  Rows keep key, value and topic;
partitions and offsets are not assigned.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

ENVELOPE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")
EARLIEST = -2
LATEST = -1


def _kafka_options(
    servers: str,
    topics=None,
    pattern: str | None = None,
    extra: Mapping[str, str] | None = None,
    assign: Mapping[str, Sequence[int]] | None = None,
):
    if sum(x is not None for x in (topics, pattern, assign)) != 1:
        raise ValueError("give exactly one of topics, pattern or assign")
    opts = {"kafka.bootstrap.servers": servers}
    if topics is not None:
        opts["subscribe"] = topics if isinstance(topics, str) else ",".join(topics)
    elif pattern is not None:
        opts["subscribePattern"] = pattern
    else:
        opts["assign"] = json.dumps({t: list(ps) for t, ps in assign.items()})
    opts.update(extra or {})
    return opts


def offsets_json(offsets: Mapping[str, Mapping[int, int]]) -> str:
    """``{"topic": {"0": 23}}`` text for ``startingOffsets``/``endingOffsets`` (-2 earliest, -1 latest)."""
    return json.dumps({t: {str(p): int(o) for p, o in parts.items()} for t, parts in offsets.items()})


def kafka_stream(
    spark: SparkSession,
    servers: str,
    topics: str | Sequence[str] | None = None,
    pattern: str | None = None,
    group: str | None = None,
    starting: str | Mapping[str, Mapping[int, int]] = "earliest",
    max_offsets_per_trigger: int | None = None,
    include_headers: bool = False,
    options: Mapping[str, str] | None = None,
    assign: Mapping[str, Sequence[int]] | None = None,
) -> DataFrame:
    """Subscribe to topics (a list, a whole-name regex, or assigned partitions) as a stream of envelopes."""
    opts = _kafka_options(servers, topics, pattern, options, assign)
    opts["startingOffsets"] = starting if isinstance(starting, str) else offsets_json(starting)
    if group:
        opts["kafka.group.id"] = group
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if include_headers:
        opts["includeHeaders"] = "true"
    return spark.readStream.format("kafka").options(**opts).load()


def kafka_batch(
    spark: SparkSession,
    servers: str,
    topics: str | Sequence[str] | None = None,
    pattern: str | None = None,
    starting: str | Mapping[str, Mapping[int, int]] = "earliest",
    ending: str | Mapping[str, Mapping[int, int]] = "latest",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Batch read of topics between offsets (end exclusive; -2 earliest, -1 latest)."""
    opts = _kafka_options(servers, topics, pattern, options)
    opts["startingOffsets"] = starting if isinstance(starting, str) else offsets_json(starting)
    opts["endingOffsets"] = ending if isinstance(ending, str) else offsets_json(ending)
    return spark.read.format("kafka").options(**opts).load()


def kafka_write(df: DataFrame, servers: str, topic: str | None = None) -> None:
    """Batch write of ``key``/``value`` rows to ``topic``, or to each row's ``topic`` column."""
    writer = df.write.format("kafka").option("kafka.bootstrap.servers", servers)
    if topic is not None:
        writer = writer.option("topic", topic)
    writer.save()


def kafka_stream_writer(
    sdf: DataFrame, servers: str, checkpoint: str, topic: str | None = None
) -> DataStreamWriter:
    """Streaming writer to ``topic`` (or each row's topic); a checkpoint is required."""
    if not checkpoint:
        raise ValueError("a checkpoint location is required for a streaming topic write")
    writer = (
        sdf.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("checkpointLocation", checkpoint)
    )
    if topic is not None:
        writer = writer.option("topic", topic)
    return writer


class TopicLog:
    """Topics stored as Parquet below ``root``, one ``topic=<name>`` folder per topic."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _rows(self, df: DataFrame, topic: str | None) -> DataFrame:
        target = F.lit(topic) if topic is not None else F.col("topic")
        return df.select("key", "value", F.current_timestamp().alias("timestamp"), target.alias("topic"))

    def write(self, df: DataFrame, topic: str | None = None) -> None:
        """Append key/value rows to ``topic``, or to each row's own ``topic``.

        Routed rows are gathered by topic first, else every task writes a file for every topic;
        a topic too large for one task is split.
        """
        rows = self._rows(df, topic)
        if topic is None:
            rows = rows.hint("rebalance", "topic")
        rows.write.mode("append").partitionBy("topic").parquet(self.root)

    def stream_writer(self, sdf: DataFrame, checkpoint: str, topic: str | None = None) -> DataStreamWriter:
        if not checkpoint:
            raise ValueError("a checkpoint location is required for a streaming topic write")
        return (
            self._rows(sdf, topic)
            .writeStream.format("parquet")
            .partitionBy("topic")
            .option("path", self.root)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
        )

    def read(self, spark: SparkSession, topics: Sequence[str] | None = None) -> DataFrame:
        df = spark.read.schema(
            "key binary, value binary, timestamp timestamp, topic string"
        ).option("basePath", self.root).parquet(self.root)
        if topics is not None:
            df = df.where(F.col("topic").isin(list(topics)))
        return df
