"""Packing documents into training batches with little padding.

Documents in one batch are padded to a common length.  The lengths of the whole corpus are
gathered into a histogram of bounded size, and dynamic programming picks the bucket bounds that
waste the fewest padding tokens.  Inside each bucket, documents are numbered through and cut into
batches that fill the token budget; only the last batch of a bucket can be short.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.written import written
from tidemark.sources.tables import load

BUCKETS = 16
BATCH_TOKENS = 65_536
#: Rows that one task numbers at a time.
SLOT_ROWS = 1024
#: Lengths keep this many leading binary digits in the histogram, so it has at most 128 bars for each doubling.
_DIGITS = 8


def word_count(text: str = "text") -> Column:
    """Words between white space, the default measure of length; a null text has none."""
    trimmed = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).cast("long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """``longest``, ``documents`` and ``tokens`` for every bar of lengths."""
    digits = F.length(F.bin("n_tokens"))
    spare = F.greatest(digits - _DIGITS, F.lit(0))
    bar = F.call_function("shiftright", F.col("n_tokens"), spare)
    return lengths.groupBy(spare.alias("spare"), bar.alias("bar")).agg(
        F.max("n_tokens").alias("longest"), F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    )


def best_bounds(longest: list[int], documents: list[int], tokens: list[int], buckets: int = BUCKETS) -> list[int]:
    """Upper bounds of at most ``buckets`` runs of bars, in order of length, with the least total padding."""
    top = np.array(longest, float)
    count, total = np.cumsum([0, *documents], dtype=float), np.cumsum([0, *tokens], dtype=float)
    bars = len(top)
    least = np.full(bars + 1, np.inf)
    least[0] = 0
    cuts = []
    for _ in range(min(buckets, bars)):
        cut, new = np.zeros(bars + 1, int), np.full(bars + 1, np.inf)
        for end in range(1, bars + 1):
            waste = least[:end] + top[end - 1] * (count[end] - count[:end]) - (total[end] - total[:end])
            cut[end] = np.argmin(waste)
            new[end] = waste[cut[end]]
        cuts.append(cut)
        least = np.minimum(new, least) if np.isinf(new[bars]) else new
    bounds, end = [], bars
    for cut in reversed(cuts):
        if end:
            bounds.append(int(top[end - 1]))
            end = cut[end]
    return bounds[::-1]


def packed(lengths: DataFrame, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """A batch for every row of ``lengths`` (``doc_id``, ``n_tokens``).

    Adds ``bucket_tokens``, the length its batch is padded to, ``batch``, numbered from 0 in each
    bucket, and ``place`` in the batch.  A document longer than the budget gets a batch of its
    own.  An empty table gives no rows; repeated ids are packed like any other rows.
    """
    lengths = written(lengths.select("doc_id", "n_tokens"), "lengths")
    bars = sorted(length_histogram(lengths).select("longest", "documents", "tokens").collect())
    bounds = best_bounds(*zip(*bars), buckets) if bars else [0]
    slots = max(1, sum(b.documents for b in bars) // SLOT_ROWS)

    bound = F.lit(bounds[-1])
    for smaller in reversed(bounds[:-1]):
        bound = F.when(F.col("n_tokens") <= smaller, smaller).otherwise(bound)
    placed = lengths.select("doc_id", "n_tokens", bound.cast("long").alias("bucket_tokens"), F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(slots)).alias("slot"))
    before = F.sum("rows").over(Window.partitionBy("bucket_tokens").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1))
    offsets = placed.groupBy("bucket_tokens", "slot").agg(F.count("*").alias("rows")).select(
        "bucket_tokens", "slot", F.coalesce(before, F.lit(0)).alias("before")
    )
    within = F.row_number().over(Window.partitionBy("bucket_tokens", "slot").orderBy("doc_id", "n_tokens"))
    fits = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.greatest("bucket_tokens", F.lit(1)))).cast("long")
    number = F.col("before") + F.col("within") - 1
    return placed.withColumn("within", within).join(offsets, ["bucket_tokens", "slot"]).select(
        "doc_id", "n_tokens", "bucket_tokens", F.floor(number / fits).alias("batch"), F.pmod(number, fits).alias("place")
    )


def packed_documents(docs: DataFrame) -> DataFrame:
    """Batches for all rows of ``docs``, measured in words."""
    return packed(docs.select(F.col("doc_id").cast("long").alias("doc_id"), word_count().alias("n_tokens")))


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training batch of every document."""
    return packed_documents(load(spark, data_dir, "documents"))
