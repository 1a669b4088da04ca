"""SentencePiece encoding that knows which bytes of the source every piece covers.

A text is normalised as the model prescribes: at each position the longest entry of the compiled
character map wins, and every byte written remembers the source byte it came from.  The model's
pieces are laid end to end over the normalised bytes and projected back to source spans, so a
piece can be traced to the exact bytes it stands for even where normalisation changed them.
"""

from __future__ import annotations

import hashlib
import os
import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tidemark.sources.tables import load

MODEL_NAME = "piece_bpe_32k.model"
ROUND_TRIP = pa.schema(
    [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string()), ("covered", pa.int64())]
)
_SPACE = "▁"


class CharacterMap:
    """The replacement rules compiled into a model: a byte trie, then the replacement strings."""

    def __init__(self, blob: bytes):
        size = struct.unpack_from("<I", blob)[0]
        self.trie = np.frombuffer(blob, "<u4", size // 4, 4).tolist()
        self.strings = blob[4 + size :]

    def longest(self, source: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest rule that matches ``source`` from ``at`` on."""
        found, trie = None, self.trie
        step = lambda unit: (unit >> 10) << ((unit & 0x200) >> 6)
        node = step(trie[0])
        for end in range(at, len(source)):
            node ^= source[end]
            unit = trie[node]
            if unit & 0x800000FF != source[end]:
                break
            node ^= step(unit)
            if unit & 0x100:
                found = end + 1 - at, trie[node] & 0x7FFFFFFF
        if found is None:
            return None
        length, start = found
        return length, self.strings[start : self.strings.index(b"\0", start)]


class Pieces(NamedTuple):
    """A text's piece ids, and the source bytes at which each piece starts and ends."""

    ids: list[int]
    starts: np.ndarray
    ends: np.ndarray


class PieceEncoder:
    """Encodes with a SentencePiece model given as its file's bytes.

    Gives the library's own ids: no begin or end marks, no sampling.
    """

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models that put the space after a word are not supported")
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.rules = CharacterMap(rules.precompiled_charsmap) if rules.precompiled_charsmap else None
        self.squeeze = rules.remove_extra_whitespaces
        self.lead = b" " if rules.add_dummy_prefix else b""
        self.sizes = np.array([1 if p.type == p.BYTE else len(p.piece.replace(_SPACE, " ").encode()) for p in proto.pieces])
        self.unknown = self.processor.unk_id()

    def alignment(self, text: str) -> np.ndarray:
        """For every byte of the normalised text, with plain spaces, the source byte it came from.

        One entry more than there are bytes, for the end of the last piece.
        """
        source = text.encode()
        if not source:
            return np.zeros(1, np.int64)
        if self.rules is None and not self.squeeze and _SPACE not in text:
            return np.concatenate((np.zeros(len(self.lead), np.int64), np.arange(len(source) + 1)))
        after_space, at = self.squeeze, 0
        origin, last = [0] * len(self.lead), len(self.lead)
        while at < len(source):
            length, new = (self.rules and self.rules.longest(source, at)) or (0, b"")
            if not length:
                length = 1 + (source[at] >= 0xC0) + (source[at] >= 0xE0) + (source[at] >= 0xF0)
                new = source[at : at + length]
            if self.squeeze and after_space:
                new = new.lstrip(b" ")
            origin += [at] * len(new.replace(_SPACE.encode(), b" "))
            at += length
            if new:
                after_space = new.endswith(b" ")
                if not self.squeeze or new.strip(b" "):
                    last, end = len(origin), at
        return np.array([*origin[:last], end] if last > len(self.lead) else [0])

    def encode(self, text: str) -> Pieces:
        """Piece ids and source byte spans of ``text``."""
        ids = self.processor.encode(text)
        sizes = self.sizes[ids] if ids else np.zeros(0, np.int64)
        if self.unknown in ids:
            surfaces = self.processor.encode(text, out_type=str)
            sizes = [len(p.replace(_SPACE, " ").encode()) if i == self.unknown else n for i, n, p in zip(ids, sizes, surfaces)]
        origin, ends = self.alignment(text), np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
        return Pieces(ids, origin[ends[:-1]], origin[ends[1:]])


def model_bytes(folder: str | None = None) -> bytes:
    """The model file in ``folder`` (default: environment variable TOKENIZER_DIR), half a megabyte."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_NAME), "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``ids`` and the source byte spans ``starts``, ``ends`` of every row's text.

    A null text counts as empty and has no pieces.  A space the model adds covers no source byte.
    """

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in source:
            found = [encoder.encode(t or "") for t in batch["text"].to_pylist()]
            columns = [
                pa.array([getattr(p, name) for p in found], pa.list_(kind))
                for name, kind in (("ids", pa.int32()), ("starts", pa.int64()), ("ends", pa.int64()))
            ]
            yield pa.record_batch([batch["doc_id"], *columns], ["doc_id", "ids", "starts", "ends"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(batches, "doc_id long, ids array<int>, starts array<long>, ends array<long>")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and ``text`` of rows of piece ``ids``."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in source:
            texts = [processor.decode(ids or []) for ids in batch["ids"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "ids").mapInArrow(batches, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Token count, digests of every text's ids and of the text decoded from them, and the bytes covered.

    The ids never leave the task, so nothing larger than a digest is moved.  ``covered`` is the
    source byte at which the last piece ends.
    """

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in source:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids, _, ends = encoder.encode(text or "")
                written = str(ids)[1:-1].replace(" ", "")
                rows.append((doc_id, len(ids), digest(written), digest(encoder.processor.decode(ids)), int(ends[-1]) if ids else 0))
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), ROUND_TRIP)] if rows else [[]] * len(ROUND_TRIP)
            yield pa.record_batch(columns, schema=ROUND_TRIP)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(batches, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, covered long")


def run_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again, returning digests of both."""
    return round_trip_digests(load(spark, data_dir, "documents"), model_bytes())
