"""Near-duplicate detection with SimHash fingerprints and pigeonring filtering.

Every text becomes a 64-bit fingerprint; texts whose fingerprints differ in few bits are linked,
and linked texts form groups.  Comparing all pairs is avoided by the pigeonring principle: cut the
fingerprint into ``m`` segments on a ring.  If two fingerprints differ in at most ``t`` bits, then
from some segment on, every chain of ``l`` consecutive segments differs in at most ``l * t / m``
bits.  The chains whose budget is below one bit must be equal, so they serve as the join key; the
budgets of the longer chains prune what the key lets through; the full bit count decides.

A key shared by very many fingerprints would still give all pairs within one group of near
copies.  Such keys are linked through the fingerprints half way between two members instead: at
most 65 members lie within one bit of any value, so the work stays in proportion to the members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.written import written
from tidemark.sources.tables import load

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Segments on the ring.  More segments make longer equal chains, for more rows per fingerprint.
SEGMENTS = 8
#: Keys with more members than this are linked through half-way values.
PAIRED_MEMBERS = 16
_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text: a bit is set when it is set in over half of the shingles' hashes.

    Letters A-Z are lower-cased and words split at ASCII white space; a text with fewer words than
    a shingle is one shingle; a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=-1))
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a + 1 : b], SEED) for a, b in zip(ends, ends[size:])), dtype="<u8", count=len(words) - size + 1
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        part = hashes[at : at + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and signed 64-bit ``fingerprint`` of every row; a null text counts as empty."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            prints = np.fromiter(
                (fingerprint(t or b"", shingle_words) for t in batch["text"].to_pylist()), np.uint64, batch.num_rows
            )
            columns = [batch["doc_id"], batch["text_hash"], pa.array(prints.view(np.int64))]
            yield pa.record_batch(columns, ["doc_id", "text_hash", "fingerprint"])

    rows = docs.select(*_row_key(), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(batches, "doc_id long, text_hash long, fingerprint long")


def _row_key():
    """What tells rows apart: the id, and for null or repeated ids the text."""
    return F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _rotated(col, bits: int):
    return col if bits == 0 else F.shiftrightunsigned(col, bits).bitwiseOR(F.shiftleft(col, 64 - bits))


def links_within(prints: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct values of ``fingerprint`` differing in 1 to ``max_bits`` bits.

    Every link is a true one, and two fingerprints within ``max_bits`` are always connected,
    directly or through others.  ``segments`` must divide 64 and exceed ``max_bits``.
    """
    width = 64 // segments
    budgets = [length * max_bits // segments for length in range(segments + 1)]
    equal = max(length for length, most in enumerate(budgets) if most == 0)
    ring = [_rotated(F.col("fingerprint"), width * at) for at in range(segments)]
    low = (1 << width * equal) - 1
    keyed = prints.select(
        "fingerprint", F.posexplode(F.array(*ring)).alias("start", "turned")
    ).withColumn("chain", F.col("turned").bitwiseAND(F.lit(low).cast("long")))

    crowded = keyed.groupBy("start", "chain").count().where(F.col("count") > PAIRED_MEMBERS).select("start", "chain", F.lit(True).alias("crowded"))
    sized = written(keyed.join(crowded, ["start", "chain"], "left"), "chains")

    few = sized.where("crowded is null").select("start", "chain", "fingerprint", "turned")
    other = few.select("start", "chain", F.col("fingerprint").alias("b"), F.col("turned").alias("turned_b"))
    differ = F.col("turned").bitwiseXOR(F.col("turned_b"))
    within = F.col("fingerprint") < F.col("b")
    for length in range(equal + 1, segments + 1):
        if budgets[length] < budgets[length - 1] + width:
            mask = _signed((1 << width * length) - 1)
            within &= F.bit_count(differ.bitwiseAND(F.lit(mask).cast("long"))) <= budgets[length]
    pairs = few.join(other, ["start", "chain"]).where(within).select(F.col("fingerprint").alias("a"), "b")

    near, far = max_bits // 2, (max_bits + 1) // 2
    flips = [(sum(1 << bit for bit in bits), n) for n in range(far + 1) for bits in combinations(range(64), n)]
    around = F.array(*[F.struct(F.lit(_signed(m)).cast("long").alias("mask"), F.lit(n <= near).alias("near")) for m, n in flips])
    middles = (
        sized.where("crowded").select("fingerprint").distinct()
        .select("fingerprint", F.inline(around))
        .groupBy(F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("middle"))
        .agg(F.min(F.when(F.col("near"), F.col("fingerprint"))).alias("a"), F.collect_list("fingerprint").alias("members"))
        .where("a is not null and size(members) > 1")
        .select("a", F.explode("members").alias("b"))
        .where("a <> b")
    )
    return pairs.union(middles)


def near_copy_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fingerprint``, ``group`` and ``component_id`` of every row of ``docs``.

    ``group`` is the smallest fingerprint reachable over links of at most ``max_bits`` bits,
    ``component_id`` the smallest ``doc_id`` in that group.  Rows without words have fingerprint
    0 and are linked like any others; null ids are passed over when the smallest is taken, and an
    empty table gives no rows.
    """
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    firsts = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    linked = connected_components(links_within(firsts.select("fingerprint"), max_bits))
    placed = firsts.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group")
    )
    lowest = placed.groupBy("group").agg(F.min("first_id").alias("component_id"))
    classes = written(placed.join(lowest, "group").select("fingerprint", "group", "component_id"), "near-copy-classes")
    return prints.join(classes, "fingerprint").select("doc_id", "text_hash", "fingerprint", "group", "component_id")


def without_near_copies(docs: DataFrame) -> DataFrame:
    """The row with the smallest ``doc_id`` of every near-copy group, with all its columns.

    A row without an id stays only where its whole group has none.
    """
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")
    stays = near_copy_groups(docs).groupBy("group").agg(first).select(
        F.col("first.doc_id").alias("_keep"), F.col("first.text_hash").alias("_keep_hash")
    )
    marked = docs.select(F.struct("*").alias("_row"), *_row_key())
    same = F.col("doc_id").eqNullSafe(F.col("_keep")) & (F.col("text_hash") == F.col("_keep_hash"))
    nth = F.row_number().over(Window.partitionBy("doc_id", "text_hash").orderBy("doc_id"))
    return marked.join(stays, same, "left_semi").withColumn("_nth", nth).where("_nth = 1").select("_row.*")


def run_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    groups = near_copy_groups(load(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
