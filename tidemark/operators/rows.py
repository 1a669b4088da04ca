"""Per-row user code, for logic no column expression states.

Prefer column expressions; these run Python on Arrow batches, one batch of
rows per call, on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to every batch of rows (as pandas) and return rows of ``schema``."""

    def batches(frames):
        for frame in frames:
            yield fn(frame)

    return df.mapInPandas(batches, schema)


def filter_rows(df: DataFrame, predicate: Callable[[pd.DataFrame], pd.Series]) -> DataFrame:
    """Keep rows for which ``predicate`` (over a batch of rows) is true."""
    columns = df.columns

    @F.pandas_udf("boolean")
    def keep(*cols: pd.Series) -> pd.Series:
        return predicate(pd.concat(cols, axis=1, keys=columns)).fillna(False).astype(bool)

    return df.where(keep(*[F.col(c) for c in columns]))


def flat_map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """One row to many: ``fn`` returns any number of output rows per input batch."""
    return map_rows(df, fn, schema)
