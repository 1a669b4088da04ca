"""Packing tokenized documents into training sequences of one length, uncut wherever they fit.

Pieces are placed as they come: each goes to the open sequence that it fills best.  Only a fixed
number of sequences is open at a time, and the fullest closes first, so memory does not grow with the
corpus.  A bitset with one bit for each amount of free space finds both in a few operations.  Pieces come
in blocks no larger than the number of open sequences, the longest of a block first; that leaves less
than a thousandth of the space unused on common lengths, where plain arrival order leaves 2 to 4 %.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.written import written
from tidemark.sources.tables import load

TOKENIZER_NAME = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2
OPEN_SEQUENCES = 4096
#: Pieces that one task places.
TASK_PIECES = 50_000
#: Tokenized words that a Python worker keeps for its next texts and tasks, some 200 bytes each.
_KNOWN_WORDS = 750_000
_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
_PACKED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
#: Text whose distinct words are looked up together, about.
_BLOCK_BYTES = 8 << 20
_BEFORE_WORD = re.compile(r"(?<=\S)(?=[ \n])")
_BLANK = r"[\s\x0b\x1c-\x1f\x{85}\pZ]"
#: White space of which several characters can share a token; the "<" may begin a special token, before which they do.
_WIDE_SPACE = rf"\A{_BLANK}|{_BLANK}{{3}}|{_BLANK}{{2}}(?:<|\z)"
#: Letters that words are most often made of; words with others are tokenized whole.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x41, 0x250))))
_LETTERS_AND_ENDING = re.compile(f"(\n?[{_LETTERS}]+)([]!\"#$%&')*+,./:;=?@}}-]{{0,3}})")


def best_fit(lengths: Iterable[int], capacity: int = SEQUENCE_TOKENS, open_bins: int = OPEN_SEQUENCES) -> Iterator[tuple[int, int]]:
    """The bin, numbered from 0, and the offset in it for each of ``lengths``, none above ``capacity``."""
    spaces = 0  # bit s is set while a bin with s free places is open
    bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    made = opened = 0
    for length in lengths:
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            chosen = bins[space].pop()
            if not bins[space]:
                spaces ^= 1 << space
        else:
            space, chosen = capacity, made
            made, opened = made + 1, opened + 1
        yield chosen, capacity - space
        left = space - length
        bins[left].append(chosen)
        spaces |= 1 << left
        if spaces & 1 or opened > open_bins:
            fullest = (spaces & -spaces).bit_length() - 1
            bins[fullest].pop()
            opened -= 1
            if not bins[fullest]:
                spaces ^= 1 << fullest


class WordTokenizer:
    """Token ids of whole texts, each distinct word tokenized once.

    The tokenizer splits texts before a space or line break that follows anything but white space, whatever comes next, so
    the ids of a text are those of its words laid end to end.  It also splits between letters and the punctuation after
    them, so a word is tokenized once for all its endings, and never inside letters, so that they can go straight to its model.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        spelled = self.tokenizer.pre_tokenizer.pre_tokenize_str
        #: How the model's vocabulary writes letters, and the space before a word.
        self.spelling = str.maketrans({letter: spelled(letter)[0][0] for letter in _LETTERS})
        self.space = spelled(" a")[0][0][:-1]
        self.line_break = self._encoded(["\n"])[0]
        #: Ids of words with the white space before them.  Keys that begin with neither space nor line break leave out a space.
        self.known: dict[str, bytes] = {}
        self.endings: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        """The ids as unsigned 32-bit numbers, without special tokens."""
        return next(self.all_ids(pa.array([text], pa.string())))

    def all_ids(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each of ``texts``, none of them null."""
        texts = texts.cast(pa.large_string())
        line_break, nothing = pa.array(["\n", ""], texts.type)
        wide = pc.match_substring_regex(texts, _WIDE_SPACE)
        # The line break put before each text gives its first word white space like the others; its id is cut off again.
        spaced = pc.replace_substring(pc.if_else(wide, nothing, texts), "\n", " \n")
        split = pc.split_pattern(pc.binary_join_element_wise(line_break, spaced, nothing), " ")
        found = split.flatten().dictionary_encode()
        words, places = found.dictionary.to_numpy(zero_copy_only=False).tolist(), found.indices.to_numpy()
        self._learn(word for word in words if word not in self.known)
        ids = [self.known[word] for word in words]
        if len(self.known) > _KNOWN_WORDS:  # keep the words most likely to come again
            self.known = {words[k]: ids[k] for k in np.flatnonzero(np.bincount(places) > 1).tolist()}
        ends = split.offsets.to_numpy().tolist()
        for k, is_wide in enumerate(wide.to_pylist()):
            if is_wide:
                yield self._widely_spaced(texts[k].as_py())
            else:
                yield b"".join([ids[place] for place in places[ends[k] : ends[k + 1]].tolist()])[len(self.line_break) :]

    def _widely_spaced(self, text: str) -> bytes:
        """The ids of a text in which white space of any length stays with the word after it."""
        first, *words = _BEFORE_WORD.split(text)
        words = [word if word[0] == "\n" or word[1:2] in (" ", "\n") else word[1:] for word in words]
        self._learn(set(words).difference(self.known))
        return b"".join([*self._encoded([first]), *[self.known[word] for word in words]])

    def _encoded(self, texts: list[str]) -> list[bytes]:
        return [array("I", encoded.ids).tobytes() for encoded in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: Iterable[str]) -> None:
        """Add the ids of ``words`` to those known."""
        known, endings, tokenize, others = self.known, self.endings, self.tokenizer.model.tokenize, []
        for word in words:
            parts = _LETTERS_AND_ENDING.fullmatch(word)
            if not parts:
                others.append(word)
                continue
            stem, ending = parts.groups()
            ids = known.get(stem)
            if ids is None:
                spelled = stem if stem.isascii() else stem.translate(self.spelling)
                before, letters = (self.line_break, spelled[1:]) if stem[0] == "\n" else (b"", self.space + spelled)
                ids = known[stem] = before + array("I", [token.id for token in tokenize(letters)]).tobytes()
            if ending:
                if ending not in endings:
                    endings[ending] = self._encoded([ending])[0]
                known[word] = ids + endings[ending]
        known.update(zip(others, self._encoded([word if word[:1] in (" ", "\n") else " " + word for word in others])))


@lru_cache(1)
def _worker_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this Python process, which Spark reuses for many tasks."""
    return WordTokenizer(definition)


def tokenizer_definition(folder: str | None = None) -> str:
    """The tokenizer file in ``folder`` (default: environment variable TOKENIZER_DIR), under two megabytes."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME), encoding="utf-8") as file:
        return file.read()


def tokenized_pieces(docs: DataFrame, definition: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's ids, closed by the end id, in pieces of at most ``most``: ``piece``, ``start``, ``length``, ``ids_crc32``.

    Longer documents are cut from the end, so only their first piece can be shorter.  A null text is an empty one.
    """
    end = array("I", [END_ID]).tobytes()

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already gives each core a task
        tokenizer = _worker_tokenizer(definition)
        for batch in source:
            rows = []
            texts = batch["text"].fill_null("")
            blocks = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // _BLOCK_BYTES
            edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(texts)]
            found = (ids for a, b in zip(edges, edges[1:]) for ids in tokenizer.all_ids(texts[a:b]))
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), found):
                ids += end
                count = len(ids) // 4
                cuts = [0, *range((count - 1) % most + 1, count + 1, most)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pa.record_batch([pa.array(column, f.type) for column, f in zip(zip(*rows), _PIECES)] if rows else [[]] * len(_PIECES), schema=_PIECES)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(batches, "doc_id long, piece int, start long, length long, ids_crc32 long")


def packed_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, open_bins: int = OPEN_SEQUENCES, task_pieces: int = TASK_PIECES) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` at which each is placed; sequences have no gaps."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 40

        def longest_first() -> Iterator[pa.RecordBatch]:
            for batch in source:
                for start in range(0, batch.num_rows, open_bins):
                    block = batch.slice(start, open_bins)
                    waiting.append(block.take(pa.array(np.argsort(-block["length"].to_numpy(), kind="stable"))))
                    yield from waiting[-1]["length"].to_pylist()

        waiting: list[pa.RecordBatch] = []
        placed: list[tuple[int, int]] = []
        for place in best_fit(longest_first(), capacity, open_bins):
            placed.append(place)
            if len(placed) == waiting[0].num_rows:
                block = waiting.pop()
                bins, offsets = np.array(placed, np.int64).T
                placed.clear()
                yield pa.record_batch([*block.columns, pa.array(first_id + bins), pa.array(offsets)], [*block.schema.names, "sequence_id", "offset"])

    tasks = -(-pieces.count() // task_pieces) or 1
    dealt = pieces.repartition(tasks, F.xxhash64(*pieces.columns)).sortWithinPartitions(*pieces.columns)  # a repeated task places alike
    return dealt.mapInArrow(batches, _PACKED)


def packed_documents(docs: DataFrame, definition: str) -> DataFrame:
    """Every document's pieces, each with its sequence and its offset there.

    Repeated rows are packed like any other, an empty table gives no rows, and other columns are left out.
    """
    return packed_pieces(written(tokenized_pieces(docs, definition), "pieces"))


def run_sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return packed_documents(load(spark, data_dir, "documents"), tokenizer_definition())
