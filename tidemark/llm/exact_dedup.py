"""Exact deduplication against a persistent digest index.

The index is a Parquet table with one row per distinct text, bucketed and sorted by the text's
SHA-256 digest.  A new batch is reduced to one row per distinct digest, sort-merged against the
index with an anti-join that moves no index row, and only the digests not yet known are appended.
Every row names the batch that brought it: a job that stopped half way can add its batch again
under the same name, which appends only what is missing and gives the same decisions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.written import written
from tidemark.session import scratch_path
from tidemark.sources.tables import load


INDEX_COLUMNS = "digest BINARY, keep_id BIGINT, group_size BIGINT, batch STRING"


def text_digest(text: str = "text"):
    """SHA-256 of the UTF-8 text as 32 bytes; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


class DigestIndex:
    """The digests of every text seen so far, stored at ``path``.

    ``buckets`` is fixed when the index is first created; give the same number when opening it
    again.  Each row holds the digest, the ``doc_id`` of the document that stays, how many
    documents of its batch had that text, and the batch.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        self.spark = spark
        self.path = path
        self.table = f"digest_index_{uuid.uuid4().hex[:12]}"
        spark.sql(
            f"CREATE TABLE {self.table} ({INDEX_COLUMNS}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{path}'"
        )

    def close(self) -> None:
        """Forget the session's table name; the files stay."""
        self.spark.sql(f"DROP TABLE {self.table}")

    def add(self, docs: DataFrame, batch: str | None = None) -> DataFrame:
        """Decide for every row of ``docs`` (``doc_id``, ``text``) whether it stays, and remember its text.

        Of equal texts in the batch the row with the largest ``doc_id`` stays (null ids sort
        lowest), unless an earlier batch already brought the text: then all of them go.  Of rows equal in
        both text and ``doc_id`` one stays.  Returns ``doc_id``, ``digest``, ``keep_id``,
        ``group_size`` and ``kept``, one row per input row; an empty input gives no rows.
        """
        batch = batch or uuid.uuid4().hex
        copies = written(
            docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest().alias("digest"))
            .groupBy("digest", "doc_id")
            .agg(F.count("*").alias("rows")),
            "digests",
        )
        groups = copies.groupBy("digest").agg(
            F.max("doc_id").alias("keep_id"), F.sum("rows").alias("group_size"), F.lit(batch).alias("batch")
        )
        known = self.spark.table(self.table).select("digest")
        groups.join(known.hint("merge"), "digest", "left_anti").write.insertInto(self.table)
        # Plain files, not the bucketed table: both sides then go through a shuffle whose hot
        # partitions (one text with very many copies) adaptive execution can split.
        index = self.spark.read.schema(INDEX_COLUMNS).parquet(self.path)
        stays = (F.col("batch") == batch) & F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)
        nth = F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))).alias("nth")
        decided = copies.join(index, "digest").select("doc_id", "digest", "keep_id", "group_size", "batch", nth)
        return decided.select("doc_id", "digest", "keep_id", "group_size", stays.alias("kept"))


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in a fresh folder, with as many buckets as the session has shuffle partitions."""
    return DigestIndex(spark, scratch_path(spark, "digest-index"), int(spark.conf.get("spark.sql.shuffle.partitions")))


def without_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    stays = index.add(docs).where("kept").select(F.col("doc_id").alias("_keep"), F.col("digest").alias("_digest"))
    marked = docs.select(F.struct("*").alias("_row"), text_digest().alias("_text_digest"), F.col("doc_id").cast("long").alias("_id"))
    same = (F.col("_text_digest") == F.col("_digest")) & F.col("_id").eqNullSafe(F.col("_keep"))
    nth = F.row_number().over(Window.partitionBy("_text_digest", "_id").orderBy("_id"))
    return marked.join(stays, same, "left_semi").withColumn("_nth", nth).where("_nth = 1").select("_row.*")


def run_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: which document of its text stays, how many share the text, and the text's digest."""
    decided = new_index(spark).add(load(spark, data_dir, "documents"))
    return decided.select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
