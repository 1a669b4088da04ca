"""User-defined aggregation built on Spark's partial (map-side) aggregation.

``mergeable_aggregate`` states an aggregate as partial fields -- each a
built-in aggregate such as ``sum`` or ``count`` that Spark merges across
tasks -- plus a finishing expression over those fields.  The result does not
depend on how rows are partitioned, and a hot key is combined on every
executor before anything is shuffled.

``register_partial_mean`` registers a named aggregate for SQL that merges
partial ``(sum, count)`` states.  Python aggregates have no partial step of
their own, so SQL first reduces each group to a bounded number of partial
states with built-in aggregates and the named aggregate finishes them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def mergeable_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    partials: Mapping[str, Column],
    finish: Mapping[str, Callable[[Mapping[str, Column]], Column]],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``df`` by ``keys`` through named partial states and finishing expressions.

    ``partials`` maps a state name to a built-in aggregate; ``finish`` maps an
    output name to a function of the state columns; ``keep`` lists state
    names to return as they are.
    """
    states = df.groupBy(*keys).agg(*[agg.alias(name) for name, agg in partials.items()])
    cols = {name: F.col(name) for name in partials}
    return states.select(
        *keys, *[F.col(k) for k in keep], *[fn(cols).alias(name) for name, fn in finish.items()]
    )


def register_partial_mean(spark: SparkSession, name: str = "mean") -> None:
    """Register ``name(partial_sum, partial_count)`` as an aggregate callable from SQL.

    The merge merges ``(sum, count)`` states into a mean and returns NULL (never
    NaN) when nothing was counted.  States without a sum count nothing, so
    ``name(value, 1)`` is the mean of the values that are not NULL.  It is defined here, not at module level, so
    it ships to executors by value and needs no package installed there.
    """

    def mean_of_partials(total: pd.Series, count: pd.Series) -> float:
        n = count[total.notna()].sum()
        if not n:
            return None
        return float(sum(total.dropna()) / n)

    spark.udf.register(name, F.pandas_udf(mean_of_partials, "double"))
