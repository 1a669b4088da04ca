"""Best-fit packing: whole results, exact ids, and little space left over."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidemark.llm import best_fit_packing as packing


def plain_best_fit(lengths, capacity, open_bins):
    """The same rule on a plain list of open bins."""
    bins, made = [], 0
    for length in lengths:
        fitting = [b for b in bins if b[0] >= length]
        if fitting:
            least = min(b[0] for b in fitting)
            chosen = [b for b in fitting if b[0] == least][-1]
            bins.remove(chosen)
        else:
            chosen, made = [capacity, made], made + 1
        yield chosen[1], capacity - chosen[0]
        bins.append([chosen[0] - length, chosen[1]])
        fullest = min(b[0] for b in bins)
        if fullest == 0 or len(bins) > open_bins:
            bins.remove([b for b in bins if b[0] == fullest][-1])


@pytest.mark.parametrize("open_bins", [1, 2, 7, 1000])
def test_best_fit(open_bins):
    rng = random.Random(open_bins)
    for most in (5, 30):
        lengths = [rng.randint(1, most) for _ in range(800)]
        assert list(packing.best_fit(lengths, 30, open_bins)) == list(plain_best_fit(lengths, 30, open_bins))


def texts():
    rng = random.Random(3)
    bits = ["word", " ", "  ", "\n", "\t", "<|endoftext|>", "'s", "é", "12", "...", "\x1c", "\x85", " ", "\xa0", "語", "The"]
    return [None, "", " ", *["".join(rng.choices(bits, k=rng.randint(0, 3000) if i % 40 == 0 else rng.randint(0, 14))) for i in range(900)]]


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences_without_gaps(spark):
    definition = packing.tokenizer_definition()
    tokenizer = Tokenizer.from_str(definition)
    given = texts()
    given += given[:50]
    docs = spark.createDataFrame([(i // 2, text, 0) for i, text in enumerate(given)], "doc_id long, text string, length int")
    rows = packing.packed_pieces(packing.tokenized_pieces(docs, definition), open_bins=16, task_pieces=300).collect()

    want = []
    for i, text in enumerate(given):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        first = len(ids) % 1024 or 1024
        for piece, end in enumerate(range(first, len(ids) + 1, 1024)):
            start = max(0, end - 1024)
            want.append((i // 2, piece, start, end - start, zlib.crc32(np.array(ids[start:end], "<u4").tobytes())))
    assert sorted(r[:5] for r in rows) == sorted(want)
    assert max(r.piece for r in rows) > 1

    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024


def test_a_word_is_tokenized_once_for_all_its_endings():
    definition = packing.tokenizer_definition()
    plain, words = Tokenizer.from_str(definition), packing.WordTokenizer(definition)
    words.ids("a river, b")
    assert {"river", "river,"} <= words.known.keys()
    draw = random.Random(5)
    bits = [" ", " ", "  ", "\n", "\t", "\xa0", "\x1c", "river", "Straße", "ǅ", "ª", "ŋ", "中", "\u0301", "'s", "1", "_", ".", ",", "?)", "$$$$", "<|endoftext|>"]
    for _ in range(5000):
        text = "".join(draw.choices(bits, k=draw.randrange(12)))
        assert words.ids(text) == np.array(plain.encode(text, add_special_tokens=False).ids, np.uint32).tobytes(), repr(text)


def test_words_after_line_breaks_share_their_letters_and_repeated_words_stay_known(monkeypatch):
    words = packing.WordTokenizer(packing.tokenizer_definition())
    words.ids("a b.\nRiver, c")
    assert {"b", "b.", "\nRiver", "\nRiver,"} <= words.known.keys()
    monkeypatch.setattr(packing, "_KNOWN_WORDS", 3)
    words.ids("one two two three four")
    assert words.known.keys() == {"two"}


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_texts_tokenized_together_keep_their_own_ids(kind):
    definition = packing.tokenizer_definition()
    plain, words = Tokenizer.from_str(definition), packing.WordTokenizer(definition)
    draw = random.Random(6)
    bits = [" ", " ", "\n", "\n", "  ", "\r\n", "\t", "\u3000", "\x1c", "river", "Straße", "ª", "'s", "\"", "1", ".", ",'", "<", "<|endoftext|>"]
    given = ["", *["".join(draw.choices(bits, k=draw.randrange(12))) for _ in range(20_000)]]
    want = [np.array(encoded.ids, np.uint32).tobytes() for encoded in plain.encode_batch(given, add_special_tokens=False)]
    assert [text for text, ids, right in zip(given, words.all_ids(pa.array(given, kind)), want) if ids != right] == []


def test_little_space_is_left_over(spark):
    rng = random.Random(8)
    lengths = [min(1024, int(rng.lognormvariate(5.8, 1)) + 1) for _ in range(30_000)]
    pieces = spark.createDataFrame([(i, 0, 0, n, 0) for i, n in enumerate(lengths)], "doc_id long, piece int, start long, length long, ids_crc32 long")
    sequences = packing.packed_pieces(pieces).select("sequence_id").distinct().count()
    assert sequences <= 1.002 * sum(lengths) / 1024 + 1


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.packed_documents(docs, packing.tokenizer_definition()).count() == 0
