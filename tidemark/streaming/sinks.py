"""Stream sinks beyond files: console heads and user code per partition."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StreamingQuery

from tidemark.streaming.sources import trigger_args


def start_console(sdf: DataFrame, rows: int = 10, mode: str = "append", interval: str | None = None) -> StreamingQuery:
    """Print the first ``rows`` rows of every batch (for watching a job, not for results)."""
    return (
        sdf.writeStream.format("console")
        .outputMode(mode)
        .option("numRows", rows)
        .option("truncate", "false")
        .trigger(**trigger_args(interval))
        .start()
    )


def start_partition_sink(
    sdf: DataFrame,
    handle_partition: Callable[[int, Iterator[Row]], None],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Hand each partition of each batch to ``handle_partition(batch_id, rows)`` on the executors.

    The function runs where the data is (``foreachPartition``), so a batch is
    never gathered on the driver.  Batches may be replayed after a failure, so
    the handler should be idempotent per ``batch_id``.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.foreachPartition(lambda rows: handle_partition(batch_id, rows))

    return (
        sdf.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_args(interval))
        .start()
    )
