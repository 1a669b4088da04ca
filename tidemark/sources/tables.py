"""Loading the raw input tables.

The raw tables are stored as one Parquet dataset per table below a data folder.
Rows of the line tables can be stored twice (same file and line); the
``one_row_per`` helpers in :mod:`tidemark.operators.dedup` collapse them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_TABLES = ("access_lines", "people_lines", "user_lines", "order_lines", "tweet_lines")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
