"""Writing intermediate tables to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import scratch_path


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written below the shared folder and read back.

    Later reads start from the files, so a lost executor costs at most the tasks that were
    running, and an expensive input is computed once however often it is read.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
