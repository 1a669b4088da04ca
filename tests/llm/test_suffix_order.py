"""Suffix order and shared prefixes against plain sorting."""

import random

import numpy as np
import pytest

from tidemark.llm import suffix_order
from tidemark.llm.suffix_order import SuffixOrder


def texts():
    rng = random.Random(8)
    yield from ([0], [1, 0], [1, 1, 1, 0], [2, 1, 2, 1, 2, 1, 0], [1, 2, 3, 0], [3, 2, 1, 0])
    for _ in range(250):
        part = [rng.randint(1, rng.choice([1, 2, 3, 50])) for _ in range(rng.randint(1, 25))]
        yield [*part * rng.randint(1, 4), *part[: rng.randint(0, 9)], 0]


@pytest.mark.parametrize("direct, memory, together", [(1 << 24, 1 << 26, 1 << 16), (0, 16, 1 << 16), (0, 16, 2)])
@pytest.mark.parametrize("depth, kind", [(6, np.uint16), (1000, np.uint16), (1000, np.int64)])
def test_against_sorting(monkeypatch, direct, memory, together, depth, kind):
    monkeypatch.setattr(suffix_order, "DIRECT_SYMBOLS", direct)  # 0: every level is induced
    monkeypatch.setattr(suffix_order, "MEMORY_BYTES", memory)  # 16: all but the shortest parts go to disk
    monkeypatch.setattr(suffix_order, "READ_TOGETHER", together)
    for text in texts():
        order, shared = SuffixOrder(np.array(text, kind), depth).sort()
        want = sorted(range(len(text)), key=lambda i: text[i:])
        assert sorted(order) == sorted(want)
        cut = [text[i : i + depth] for i in order]
        assert cut == [text[i : i + depth] for i in want]
        for a, b, common in zip(cut, cut[1:], shared[1:]):
            same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
            assert common == min(same, depth), (text, order, shared)


def test_short_parts_of_a_queue_are_read_together(monkeypatch):
    reads = []
    hand_on = SuffixOrder._hand_on
    monkeypatch.setattr(SuffixOrder, "_hand_on", lambda self, *given: (reads.append(1), hand_on(self, *given)))
    text = np.append(np.random.default_rng(3).integers(1, 200, 50_000), 0).astype(np.uint16)
    SuffixOrder(text, 100).sort()
    assert len(reads) < 10 * 200  # not one for each pair of symbols


def test_doubling_sorts_only_what_is_tied_and_tells_what_is_shared(monkeypatch):
    rng = np.random.default_rng(5)
    text = rng.integers(1, 500, 4000)
    text = np.concatenate([text, text[:300], [0]])
    sizes = []
    argsort = np.argsort
    monkeypatch.setattr(np, "argsort", lambda a, **how: (sizes.append(len(a)), argsort(a, **how))[1])
    order, agreed = suffix_order.order_by_doubling(text, 64)
    assert max(sizes[3:]) < 1000
    cut = [text[i : i + 64].tolist() for i in order]
    assert cut == sorted(cut)
    for a, b, known in zip(cut, cut[1:], agreed[1:]):
        same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        assert same // 2 <= known and min(known, 64) <= same
