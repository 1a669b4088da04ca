"""Removing long passages that occur more than once anywhere in a corpus.

Every string of ``length`` bytes that starts at two places is removed at both, to the byte.  To
compare only text that can match, each string is filed under the smallest hash among the short
grams inside it: equal strings always land under the same key.  Neighbouring strings mostly share
their key, so a text falls into a few regions.  A region whose whole content occurs elsewhere is
settled by its digest; a key with a single region cannot match anything.  What is left, one copy
of each differing region of a key, is sorted suffix by suffix with external induced sorting, where
strings that occur twice stand side by side with a shared prefix of at least ``length``.

The regions of a short line that very many texts share can outgrow a task.  They are cut anew under
another hash, which mostly finds its smallest gram in the surroundings of the line.  What is
still too much after that, such as a shared passage just short of ``length``, is cut into single strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.suffix_order import SuffixOrder
from tidemark.llm.written import written
from tidemark.sources.tables import load

LENGTH = 400
#: Text sorted in one task, about.
SHARD_BYTES = 4 << 20
#: Differing regions of one key are cut anew beyond this size, so that no task has to hold more.
KEY_BYTES = 8 << 20
#: Hashes tried before regions are cut into single strings.
HASHES = 3
_BATCH_ROWS = 100_000
_ROW = ["_id", "_hash"]


def regions(text: bytes, length: int, variant: int = 0) -> Iterator[tuple[int, int, int, bool]]:
    """Key, start, end, and whether a string might repeat inside, of the regions of ``text``.

    ``length`` is 16 or more; ``variant`` chooses the hash, and from ``HASHES`` on every string is a region.
    Every string of ``length`` bytes lies whole in exactly one region, the one of its key.
    """
    gram = min(32, length // 16 * 8)
    if len(text) < length:
        return
    if variant >= HASHES:
        for start in range(len(text) - length + 1):
            yield xxhash.xxh64_intdigest(text[start : start + length]) - (1 << 63), start, start + length, False
        return
    data = np.frombuffer(text, np.uint8)
    packed = np.zeros(len(data) - 7, np.uint64)
    for byte in range(8):
        packed |= data[byte : len(data) - 7 + byte].astype(np.uint64) << np.uint64(8 * byte)
    count = len(data) - gram + 1
    hashes = np.full(count, variant * 0x5851F42D4C957F2D % 2**64, np.uint64)
    for at in range(0, gram, 8):
        hashes = (hashes ^ packed[at : at + count]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    # Smallest hash of every string: minima from both ends of blocks as long as a string has grams.
    grams, strings = length - gram + 1, len(data) - length + 1
    blocks = np.full(-(-count // grams) * grams, ~np.uint64(0))
    blocks[:count] = hashes
    blocks = blocks.reshape(-1, grams)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    keys = np.minimum(right[:strings], left[grams - 1 : grams - 1 + strings])
    starts = np.append(0, np.flatnonzero(keys[1:] != keys[:-1]) + 1)
    ends = np.append(starts[1:], strings) + length - 1
    for key, start, end in zip(keys[starts].view(np.int64).tolist(), starts.tolist(), ends.tolist()):
        twice = np.count_nonzero(hashes[start : end - gram + 1].view(np.int64) == key) > 1
        yield key, start, end, bool(twice)


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows by id and text hash, which tell rows with null or repeated ids apart; equal rows are equal in result too."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    identity = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), identity.alias("_id"), F.xxhash64(text).alias("_hash"), text.alias("text"))


def _all_regions(texts: DataFrame, length: int, variant: int) -> DataFrame:
    """The regions of all ``texts``, which begin at ``start`` of their row."""
    names = ["key", "digest", "size", "twice", "start", *_ROW]

    def table(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [[]] * len(names)
        return pa.record_batch([pa.array(c, pa.bool_() if n == "twice" else pa.int64()) for n, c in zip(names, columns)], names)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            found: list[tuple] = []
            for text, base, *row in zip(batch["text"].to_pylist(), *(batch[c].to_pylist() for c in ("start", *_ROW))):
                for key, start, end, twice in regions(text, length, variant):
                    digest = xxhash.xxh3_64_intdigest(text[start:end]) - (1 << 63)
                    found.append((key, digest, end - start, twice, base + start, *row))
                    if len(found) == _BATCH_ROWS:
                        yield table(found)
                        found = []
            yield table(found)

    return texts.select("text", "start", *_ROW).mapInArrow(
        batches, "key long, digest long, size long, twice boolean, start long, _id long, _hash long"
    )


def _contents(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` regions with their bytes as ``content``."""
    listed = wanted.groupBy(*_ROW).agg(F.collect_list(F.struct("key", "start", "size", "alone")).alias("parts"))
    part = F.col("part")
    return (
        rows.join(listed, _ROW).select(*_ROW, "text", F.explode("parts").alias("part"))
        .select(*_ROW, "part.*", F.substring("text", (part["start"] + 1).cast("int"), part["size"].cast("int")).alias("content"))
    )


def repeats_within(contents: list[bytes], length: int) -> Iterator[tuple[int, int, int]]:
    """Spans (index of the content, start, end) covered by strings that start at two places in ``contents``."""
    sizes = np.array([len(c) for c in contents])
    ends = np.cumsum(sizes + 1) - 1
    text = np.ones(ends[-1] + 2, np.uint16)  # 1 parts the contents, 0 ends the text
    text[-1] = 0
    inside = np.ones(len(text), bool)
    inside[ends] = inside[-1] = False
    text[inside] = np.frombuffer(b"".join(contents), np.uint8).astype(np.uint16) + 2
    order, shared = SuffixOrder(text, length).sort()
    # No string reaches past its content: only suffixes with enough left before the next 1 count.
    left = np.repeat(ends, sizes + 1) - np.arange(len(text) - 1)
    whole = np.append(left, 0)[order] >= length
    twin = np.append(False, (shared[1:] >= length) & whole[1:] & whole[:-1])
    starts = np.sort(order[twin | np.append(twin[1:], False)])
    if len(starts):
        index = np.searchsorted(ends, starts)
        new = np.append(True, (np.diff(starts) > length) | (np.diff(index) > 0))
        last = np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)
        offset = (ends - sizes)[index]
        yield from zip(index[new].tolist(), (starts - offset)[new].tolist(), ((starts - offset)[last] + length).tolist())


def _sorted_spans(contents: DataFrame, length: int) -> DataFrame:
    """Spans of repeated strings among the contents of each partition."""

    def sort(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in source if b.num_rows]
        if not parts:
            return
        contents = [c for part in parts for c in part["content"].to_pylist()]
        spans = np.array([*repeats_within(contents, length)], np.int64).reshape(-1, 3)
        columns = {name: np.concatenate([part[name].to_numpy() for part in parts])[spans[:, 0]] for name in (*_ROW, "start")}
        base = columns.pop("start")
        found = [*columns.values(), base + spans[:, 1], base + spans[:, 2]]
        yield pa.record_batch([pa.array(c) for c in found], [*_ROW, "begin", "end"])

    return contents.select(*_ROW, "start", "content").mapInArrow(sort, "_id long, _hash long, begin long, end long")


def repeated_spans(rows: DataFrame, length: int) -> DataFrame:
    """``spans`` (start, end) of repeated strings for every keyed row that has any."""
    texts = rows.select(*_ROW, F.lit(0).cast("long").alias("start"), "text")
    spans = []
    for variant in range(HASHES + 1):
        found = written(_all_regions(texts, length, variant), "regions")
        same = found.groupBy("key", "digest", "size").agg(
            F.count("*").alias("copies"), F.max("twice").alias("twice"), F.min(F.struct(*_ROW, "start")).alias("first")
        )
        same = written(same, "distinct-regions")
        copied = same.where("copies > 1").select("key", "digest", "size")
        whole = found.join(copied, ["key", "digest", "size"], "left_semi")
        spans.append(whole.select(*_ROW, F.col("start").alias("begin"), (F.col("start") + F.col("size")).alias("end")))

        large = (F.count("*") > 1) & (F.sum("size") > KEY_BYTES) & F.lit(variant < HASHES)
        open_keys = same.groupBy("key").agg(F.count("*").alias("different"), F.max("twice").alias("any"), large.alias("large"))
        open_keys = open_keys.where("different > 1 or any").select("key", "large")
        wanted = same.join(open_keys, "key").select("key", "size", (F.col("copies") == 1).alias("alone"), "first.*", "large")
        wanted = written(wanted, "open-regions")
        size, left = wanted.agg(F.sum(F.when(~F.col("large"), F.col("size"))), F.max("large")).first()
        if size:
            shards = -(-size // SHARD_BYTES)
            spans.append(_sorted_spans(_contents(rows, wanted.where("not large")).repartition(shards, "key"), length))
        if not left:
            break
        # One copy of each region is enough: all copies of a region that has any are settled above.
        texts = _contents(rows, wanted.where("large")).select(*_ROW, "start", F.col("content").alias("text"))
    listed = F.sort_array(F.collect_set(F.struct("begin", "end"))).alias("spans")
    return reduce(DataFrame.union, spans).groupBy(*_ROW).agg(listed)


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``kept``, ``n_bytes``, ``n_removed`` and ``n_spans`` of every row of ``docs``.

    ``kept`` is the text's UTF-8 bytes without any string of ``length`` bytes that also starts
    elsewhere, in any row or the same one; ``n_spans`` counts the gaps.  Strings are judged on
    the input, never reach across rows, and rows that repeat count as different places.  A null
    text is empty; an empty table gives no rows.
    """

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            kept, removed, gaps = [], [], []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                parts, at, count = [], 0, 0
                for begin, end in ((s["begin"], s["end"]) for s in spans or ()):
                    if begin > at or not count:
                        parts.append(text[at:begin])
                        count += 1
                    at = max(at, end)
                parts.append(text[at:])
                kept.append(b"".join(parts))
                removed.append(len(text) - len(kept[-1]))
                gaps.append(count)
            sizes = pa.array([len(t) for t in batch["text"].to_pylist()], pa.int64())
            columns = [batch["doc_id"], pa.array(kept, pa.binary()), sizes, pa.array(removed, pa.int64()), pa.array(gaps, pa.int64())]
            yield pa.record_batch(columns, ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    rows = _keyed(docs)
    marked = rows.join(repeated_spans(rows, length), _ROW, "left").select("doc_id", "text", "spans")
    return marked.mapInArrow(batches, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def run_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that occur more than once."""
    left = without_repeats(load(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
