"""Exact top-k, globally and per group, without a full sort.

* ``top_k`` is ``orderBy(...).limit(k)``, which Spark plans as
  ``TakeOrderedAndProject``: every task keeps its own k best rows and only
  those reach the final merge.
* ``top_k_per_group`` filters ``row_number() <= k``; Spark inserts a partial
  ``WindowGroupLimit`` before the shuffle, so each map task ships at most k
  rows per group and no group is gathered whole into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (which must be total), with a 1-based rank."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """For each ``group``, its first ``k`` rows in ``order``, with a 1-based rank."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
