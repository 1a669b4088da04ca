"""Pass-through streams: error lines, agent event bodies and topic copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.dedup import RECORD_KEY
from tidemark.plans.agent import event_lines
from tidemark.plans.textstats import error_lines
from tidemark.sources.topics import TopicLog, kafka_write
from tidemark.streaming import state
from tidemark.streaming.sources import socket_stream, trigger_args


def _append_parquet(sdf: DataFrame, out_dir: str, checkpoint: str, interval: str | None) -> StreamingQuery:
    return (
        sdf.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_args(interval))
        .start()
    )


def start_error_lines(
    lines: DataFrame, out_dir: str, checkpoint: str, text: str = "error", interval: str | None = "10 seconds"
) -> StreamingQuery:
    """Append each batch's lines containing ``text`` (case-sensitive) to ``out_dir``."""
    return _append_parquet(error_lines(lines, text), out_dir, checkpoint, interval)


def start_socket_error_lines(
    spark: SparkSession, host: str, port: int, out_dir: str, checkpoint: str, interval: str | None = "10 seconds"
) -> StreamingQuery:
    """Append the error lines that a TCP peer sends; lines sent while the job is down are lost."""
    return start_error_lines(socket_stream(spark, host, port), out_dir, checkpoint, interval=interval)


def start_agent_event_ingest(
    events: DataFrame, out_dir: str, checkpoint: str, interval: str | None = "1 second"
) -> StreamingQuery:
    """Append decoded agent event bodies (with type and host headers) to ``out_dir``."""
    return _append_parquet(event_lines(events), out_dir, checkpoint, interval)


def start_topic_relay(
    envelopes: DataFrame,
    source: str,
    destination: str,
    checkpoint: str,
    state_dir: str,
    log: TopicLog | None = None,
    servers: str | None = None,
    interval: str | None = "1 second",
    route: Column | None = None,
) -> StreamingQuery:
    """Copy records of ``source`` to ``destination``, or to the topic ``route`` names for each row.

    Writes to Kafka when ``servers`` is given, else to the file-backed ``log``.
    Each batch skips records already relayed (offsets saved under
    ``state_dir``) and duplicates within the batch, so a re-delivered record
    is copied once.  The destination must differ from the source and a
    checkpoint is required; after a failure the relay resumes from it, so
    records may repeat but none is lost.
    A batch is read twice, for its records and for its offsets: cached rows would
    stay in as many partitions as shuffles have, each written as a file of its own.
    """
    if not checkpoint:
        raise ValueError("a checkpoint location is required")
    if route is None and destination == source:
        raise ValueError("the destination topic must differ from the source")
    rows = envelopes.where(F.col("topic") == source)
    wanted = [*RECORD_KEY, "key", "value"]
    if route is not None:
        wanted.append("_target")
        target_col = route.alias("_target")
        rows = rows.withColumn(
            "_target",
            F.when(target_col == F.col("topic"), F.raise_error(F.lit("a record may not be routed to its own topic")).cast("string"))
            .otherwise(target_col),
        )

    ledger = state.run_dir(state_dir, checkpoint)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        saved = state.processed_before(spark, ledger, batch_id)
        fresh = state.unseen_records(batch, saved)
        if route is not None:
            out, target = fresh.select("key", "value", F.col("_target").alias("topic")), None
        else:
            out, target = fresh.select("key", "value"), destination
        if servers:
            kafka_write(out, servers, target)
        else:
            log.write(out, target)
        state.save_processed(saved, batch, ledger, batch_id)

    return (
        rows.select(*wanted).writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_args(interval))
        .start()
    )
