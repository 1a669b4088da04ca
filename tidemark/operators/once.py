"""Evaluating expensive column expressions exactly once per row.

Catalyst pushes a filter through projections by substituting the projected
expressions into the filter, so a filter on a parsed field re-runs the parse
(and every alias it depends on) before the projection runs it again.
``computed_once`` yields the derived columns from a one-element ``inline``,
a generator: filters on generated columns stay above it, and each expression
runs once per input row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, keep: Sequence[str], derived: Mapping[str, Column]) -> DataFrame:
    """``keep`` columns plus ``derived`` ones, each derived expression evaluated once per row."""
    row = F.struct(*[expr.alias(name) for name, expr in derived.items()])
    return df.select(*keep, F.inline(F.array(row)))
