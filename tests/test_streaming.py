"""Multi-batch stream tests: batch resets, running state across restarts, watermarks and replays."""

import datetime as dt
import glob
import os
import re
import shutil
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tidemark.session import settings
from tidemark.sources.topics import TopicLog
from tidemark.streaming import  state

WORDS = "arrived_at timestamp, ts timestamp, host string, value string"
ENVELOPE = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "timestampType int, headers array<struct<key: string, value: binary>>"
)


@pytest.fixture()
def workdir(spark):
    base = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()).replace("file:", "")
    os.makedirs(base, exist_ok=True)
    return tempfile.mkdtemp(prefix="stream-test-", dir=base)


def t(hh, mm):
    day = dt.datetime(2026, 3, 2) if hh < 12 else dt.datetime(2026, 3, 1)
    return day.replace(hour=hh, minute=mm)


def _envelope(topic, partition, offset, value):
    return (None, value.encode(), topic, partition, offset, dt.datetime(2026, 3, 2), 0, None)


def _simulate_watermark(rows, size_min=10, slide_min=5, delay_min=10):
    """Batch-by-batch watermark semantics in plain Python (rows: arrived, ts, value)."""
    import collections

    size, slide, delay = (dt.timedelta(minutes=m) for m in (size_min, slide_min, delay_min))
    epoch = dt.datetime(1970, 1, 1)
    counts, seen_max = collections.Counter(), None
    for arrived in sorted({r[0] for r in rows}):
        batch = [r for r in rows if r[0] == arrived]
        mark = None if seen_max is None else seen_max - delay
        for _, ts, value in batch:
            if ts is None:
                continue
            toks = [""] if value == "" else ([] if value.rstrip(" ") == "" else value.rstrip(" ").split(" "))
            k = (ts - epoch) // slide
            for start_k in range(k - (size // slide) + 1, k + 1):
                start = epoch + start_k * slide
                if mark is None or start + size > mark:
                    for tok in toks:
                        counts[(start, tok)] += 1
        stamps = [r[1] for r in batch if r[1] is not None]
        if stamps:
            seen_max = max(stamps) if seen_max is None else max(seen_max, max(stamps))
    final = None if seen_max is None else seen_max - delay
    return {k: v for k, v in counts.items() if final is not None and k[0] + size <= final}


def test_a_busy_partition_is_looked_up_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(state, "OFFSETS_PER_BLOCK", 100)
    shuffled = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, shuffled):
        offsets = spark.range(6000).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"))
        processed = spark.createDataFrame(
            [("t", 0, 0, 150), ("t", 0, 199, 1000), ("t", 0, 5999, 7000), ("u", 0, 0, 9000)],
            "topic string, partition int, first_offset long, next_offset long",
        )
        fresh = state.unseen_records(offsets.union(offsets.limit(500)), processed)
        tasks = fresh.groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in tasks) == 49 + 4999
        assert len(tasks) >= 6 and max(r["count"] for r in tasks) < 2500
        assert sorted(r.offset for r in fresh.collect()) == [*range(150, 199), *range(1000, 5999)]


def most_tasks(spark, query):
    """The most tasks that a stage of the finished stream had."""
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup(str(query.runId)) for stage in tracker.getJobInfo(job).stageIds]
    return max(info.numTasks for info in map(tracker.getStageInfo, stages) if info)


def test_routed_records_are_stored_in_one_file_per_topic(spark, workdir):
    rows = spark.range(0, 900, 1, 9).selectExpr("cast(null as binary) as key", "binary(string(id)) as value", "concat('t', id % 3) as topic")
    log = TopicLog(f"{workdir}/topics")
    log.write(rows)
    stored = glob.glob(f"{workdir}/topics/topic=*/*.parquet")
    assert len(stored) == len({os.path.dirname(path) for path in stored}) == 3
    assert sorted((r.topic, int(r.value)) for r in log.read(spark).collect()) == sorted((f"t{n % 3}", n) for n in range(900))
