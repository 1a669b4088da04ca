"""Data quality of the landing files: how many lines each ingest job set aside, per file.

A line is set aside when it does not parse: users and orders go to their
quarantine, posts that are not JSON objects likewise, and malformed person
lines become the sentinel row.  Empty post lines are skipped, not set aside.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ingest import tagged_lines
from tidemark.plans.commerce import ORDERS, USERS, ingest_orders, ingest_users
from tidemark.plans.population import PEOPLE, people_rejects
from tidemark.plans.posts import is_one_object, load_posts
from tidemark.session import scratch_path
from tidemark.operators.dedup import one_row_per
from tidemark.operators.once import computed_once
from tidemark.sources.tables import load


def _per_file(table: str, flagged: DataFrame, rejected) -> DataFrame:
    """Lines and rejected lines per file, from a table with one row per distinct line."""
    counts = flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(rejected).alias("rejected")
    )
    return counts.select(F.lit(table).alias("table"), "file_name", "lines", "rejected")


def ingest_rejects(people: DataFrame, users: DataFrame, orders: DataFrame, posts: DataFrame) -> DataFrame:
    """Per input table and landing file: distinct lines and lines set aside by ingest (one pass each)."""
    bad = (F.col("value") != "") & ~is_one_object(F.col("value"))
    post_lines = one_row_per(computed_once(posts, ["file_name", "line_no"], {"_bad": bad}))
    parts = [
        _per_file("people_lines", tagged_lines(people, PEOPLE), ~F.col("accepted")),
        _per_file("user_lines", tagged_lines(users, USERS), ~F.col("accepted")),
        _per_file("order_lines", tagged_lines(orders, ORDERS), ~F.col("accepted")),
        _per_file("tweet_lines", post_lines, F.col("_bad")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantined_lines(people: DataFrame, users: DataFrame, orders: DataFrame, posts: DataFrame) -> DataFrame:
    """Every line that an ingest job sets aside, unchanged, with the table it came from."""
    rejects = {
        "people_lines": people_rejects(people),
        "user_lines": ingest_users(users).rejects,
        "order_lines": ingest_orders(orders).rejects,
        "tweet_lines": load_posts(posts).rejects,
    }
    parts = [df.select(F.lit(table).alias("table"), "file_name", "line_no", "value") for table, df in rejects.items()]
    return functools.reduce(DataFrame.unionByName, parts)


def run_quarantined_lines(spark, data_dir):
    """Store the lines set aside from all four inputs and return the stored table."""
    inputs = [load(spark, data_dir, t) for t in ("people_lines", "user_lines", "order_lines", "tweet_lines")]
    path = scratch_path(spark, "quarantine")
    quarantined_lines(*inputs).write.partitionBy("table").parquet(path)
    return spark.read.parquet(path).select("table", "file_name", "line_no", "value")


def run_ingest_rejects(spark, data_dir):
    return ingest_rejects(
        load(spark, data_dir, "people_lines"),
        load(spark, data_dir, "user_lines"),
        load(spark, data_dir, "order_lines"),
        load(spark, data_dir, "tweet_lines"),
    )
