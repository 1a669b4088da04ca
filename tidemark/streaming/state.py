"""Small tables kept beside a stream: per-batch outputs, snapshots and the offsets a consumer has processed.

Every micro-batch writes its rows under ``batch_id=<n>`` with overwrite, so a
replayed batch (``foreachBatch`` is at-least-once) replaces its own output
instead of adding to it.  Where only the newest state counts, batches write a
complete snapshot to two folders in turn: batch ``n`` reads what batch
``n - 1`` wrote and replaces what batch ``n - 2`` wrote, so storage stays
constant and a replayed batch starts from the same state.

Processed offsets are saved as ranges ``[first_offset, next_offset)`` per
topic and partition.  A record is new exactly when no range holds its offset,
whatever order records arrive in: a re-delivery is skipped, a late record
is not lost.  Offsets without gaps take one row per topic and partition.
Lines of landing files are told apart in the same way, by file and line number.

Batch ids start at 0 again when a stream gets a new checkpoint.  Outputs and
snapshots are therefore kept apart by ``run=<checkpoint>``, and the first
batch of a run goes on from the offsets that earlier runs saved.
"""

from __future__ import annotations

import hashlib
from contextlib import AbstractContextManager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.dedup import RECORD_KEY, one_row_per
from tidemark.session import settings

SNAPSHOT_SCHEMA = "topic string, partition int, first_offset bigint, next_offset bigint, batch_id bigint"
LEDGER_SCHEMA = SNAPSHOT_SCHEMA + ", run string"
RANGE = ("topic", "partition", "first_offset", "next_offset")
OFFSETS_PER_BLOCK = 100_000
LARGE_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def large_state(spark: SparkSession) -> AbstractContextManager[None]:
    """Streams started inside keep their state in RocksDB, on disk, and save only what a batch changed.

    The default store keeps all state in executor memory.  A stream that goes on from a checkpoint stays with the
    store it began with.
    """
    return settings(spark, LARGE_STATE)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's rows under ``root/batch_id=<n>``, replacing a replayed batch."""
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def snapshot_dir(root: str, batch_id: int) -> str:
    """The folder that holds the complete state after ``batch_id`` until two batches later."""
    return f"{root}/slot={batch_id % 2}"


def write_snapshot(df: DataFrame, root: str, batch_id: int) -> None:
    """Write the complete state after ``batch_id``, tagged with it, over the state of two batches before."""
    tagged = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    tagged.write.mode("overwrite").parquet(snapshot_dir(root, batch_id))


def run_dir(root: str, checkpoint: str) -> str:
    """The folder below ``root`` for the batches of the stream with this checkpoint."""
    return f"{root}/run={hashlib.sha256(checkpoint.rstrip('/').encode()).hexdigest()[:16]}"


def joined_ranges(ranges: DataFrame) -> DataFrame:
    """The same offsets in as few ranges as possible: ranges that touch or overlap become one."""
    order = Window.partitionBy("topic", "partition").orderBy("first_offset", "next_offset")
    reached = F.max("next_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = ranges.select(*RANGE, F.when(F.col("first_offset") <= reached, 0).otherwise(1).alias("_opens"))
    numbered = opened.withColumn(
        "_range", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return (
        numbered.groupBy("topic", "partition", "_range")
        .agg(F.min("first_offset").alias("first_offset"), F.max("next_offset").alias("next_offset"))
        .select(*RANGE)
    )


def offset_ranges(records: DataFrame) -> DataFrame:
    """The offsets of records as ranges, found in blocks so that no task orders a whole partition."""
    order = Window.partitionBy("topic", "partition", "_block").orderBy("offset")
    placed = records.select(*RECORD_KEY, _block(F.col("offset")).alias("_block")).withColumn(
        "_range", F.col("offset") - F.dense_rank().over(order)
    )
    return (
        placed.groupBy("topic", "partition", "_block", "_range")
        .agg(F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("next_offset"))
        .select(*RANGE)
    )


def _block(offset: Column) -> Column:
    return F.floor(offset / F.lit(OFFSETS_PER_BLOCK))


def processed_before(spark: SparkSession, ledger_dir: str, batch_id: int) -> DataFrame:
    """The offset ranges processed before ``batch_id``; ``ledger_dir`` is a folder of :func:`run_dir`.

    Every batch saves a snapshot, so this reads the one of batch ``batch_id - 1``
    and fails if it is gone, since going on without it would count records
    twice.  The first batch of a run takes over what all earlier runs saved.
    """
    if batch_id > 0:
        saved = spark.read.schema(SNAPSHOT_SCHEMA).parquet(snapshot_dir(ledger_dir, batch_id - 1))
        return saved.where(F.col("batch_id") == batch_id - 1).select(*RANGE)
    root, _, run = ledger_dir.rpartition("/run=")
    return joined_ranges(read_or_empty(spark, root, LEDGER_SCHEMA).where(F.col("run") != run))


def processed_offsets(spark: SparkSession, root: str) -> DataFrame:
    """All processed offset ranges of all runs (processed offsets only ever grow, so older snapshots add nothing)."""
    return joined_ranges(read_or_empty(spark, root, LEDGER_SCHEMA))


def not_processed(records: DataFrame, processed: DataFrame) -> DataFrame:
    """Records whose offsets lie in no processed range.

    Ranges are looked up by block of offsets: those of a busy partition are
    spread over as many tasks as it has blocks, not sent to one.
    """
    reached = F.sequence(_block(F.col("first_offset")), _block(F.col("next_offset") - 1))
    done = processed.select(*RANGE, F.explode(reached).alias("_block")).alias("d")
    rows = records.withColumn("_block", _block(F.col("offset"))).alias("r")
    same = [F.col(f"r.{name}") == F.col(f"d.{name}") for name in ("topic", "partition", "_block")]
    inside = (F.col("r.offset") >= F.col("d.first_offset")) & (F.col("r.offset") < F.col("d.next_offset"))
    return rows.join(done, [*same, inside], "left_anti").drop("_block")


def unseen_records(batch: DataFrame, processed: DataFrame) -> DataFrame:
    """Records of a batch not yet processed, each (topic, partition, offset) once."""
    return not_processed(one_row_per(batch, RECORD_KEY), processed)


def as_records(lines: DataFrame) -> DataFrame:
    """Lines of landing files with the key of message records: the file is the topic, the line number the offset."""
    return lines.select("*", F.col("file_name").alias("topic"), F.lit(0).alias("partition"), F.col("line_no").alias("offset"))


def save_processed(processed: DataFrame, records: DataFrame, ledger_dir: str, batch_id: int) -> None:
    """Save the offsets processed after ``batch_id``: those before it and those of its ``records``, new or not."""
    ranges = joined_ranges(processed.unionByName(offset_ranges(records)))
    write_snapshot(ranges, ledger_dir, batch_id)


def records_added(before: DataFrame, after: DataFrame) -> DataFrame:
    """``topic, partition, records``: how many more offsets the ranges ``after`` hold than those ``before``."""
    size = F.col("next_offset") - F.col("first_offset")
    sizes = after.select("topic", "partition", size.alias("size")).union(before.select("topic", "partition", -size))
    return sizes.groupBy("topic", "partition").agg(F.sum("size").alias("records")).where("records > 0")
