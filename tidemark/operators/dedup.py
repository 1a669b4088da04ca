"""Collapsing stored copies of the same record.

Line tables may hold a record twice (same ``file_name`` and ``line_no``);
message envelopes may hold a re-delivered record (same topic, partition and
offset).  Such copies are identical in every column, so any deterministic
projection that keeps the key columns maps copies to identical rows, and a
plain ``distinct()`` leaves exactly one row per key.

``distinct()`` plans as a hash aggregate with every column as grouping key:
a partial aggregate drops copies that share an input split before the
shuffle, and no aggregation buffer holds strings (``dropDuplicates(keys)``
would keep ``first()`` of each string column and fall back to a sort-based
aggregate on both sides of the shuffle).  Project to the needed, parsed
columns first so the shuffle carries only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

LINE_KEY = ("file_name", "line_no")
RECORD_KEY = ("topic", "partition", "offset")


def one_row_per(df: DataFrame, key=LINE_KEY) -> DataFrame:
    """One row per ``key`` of a frame whose rows with equal keys are identical."""
    missing = [k for k in key if k not in df.columns]
    if missing:
        raise ValueError(f"the projection must keep the key columns; missing {missing}")
    return df.distinct()


def one_row_per_key(df: DataFrame, key) -> DataFrame:
    """One (arbitrary) row per ``key`` when rows with equal keys may differ."""
    return df.dropDuplicates(list(key))


def first_row_per(df: DataFrame, key, order) -> DataFrame:
    """The first row of each ``key`` group in ``order`` (a total order within the group).

    One hash shuffle on ``key`` and one sort inside each partition; meant for
    keys that rarely repeat, where a map-side partial step would gain nothing.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")
