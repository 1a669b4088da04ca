"""Suffix order of long texts by external induced sorting.

Suffixes that begin a rise after a fall are sorted first; the order of all others follows from
them in two sweeps.  A sweep visits suffixes in order and hands the one starting a symbol earlier
to the queue of that symbol.  Suffixes reach a queue already in order, so a queue is read from
front to back; it is a priority queue whose parts move to disk once they outgrow memory.  Every
entry carries the length of the prefix it shares with the one before it, from which the sweep
derives the shared prefixes it hands on.
"""

from __future__ import annotations

import tempfile

import numpy as np

#: Queue parts and texts above this size are kept in unnamed temporary files, gone with the task.
MEMORY_BYTES = 64 << 20
#: Reduced texts up to this many symbols are sorted in memory instead of by another level.
DIRECT_SYMBOLS = 1 << 24
#: Short queue parts are read together until they hold this many suffixes.
READ_TOGETHER = 1 << 16


def _stored(values: np.ndarray) -> np.ndarray:
    if values.nbytes <= MEMORY_BYTES:
        return values
    with tempfile.TemporaryFile() as file:
        on_disk = np.memmap(file, values.dtype, "w+", shape=values.shape)
    on_disk[:] = values
    return on_disk


class _Queue:
    """Suffixes starting with one symbol, each with the prefix shared with the one before it."""

    def __init__(self):
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.read = 0

    def add(self, places: np.ndarray, shared: np.ndarray) -> None:
        self.parts.append((_stored(places), _stored(shared)))

    def unread(self):
        """The parts that wait, in order; a text has many more short parts than symbols."""
        while self.read < len(self.parts):
            first, size = self.read, 0
            while self.read < len(self.parts) and size < READ_TOGETHER:
                size += len(self.parts[self.read][0])
                self.read += 1
            yield tuple(np.concatenate(column) for column in zip(*self.parts[first : self.read]))

    def all(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.parts:
            return np.zeros(0, np.int32), np.zeros(0, np.int32)
        return tuple(np.concatenate(column) for column in zip(*self.parts))


class SuffixOrder:
    """Sorts the suffixes of ``text``, non-negative integers that end in their only 0.

    Suffixes that agree on their first ``depth`` symbols may come in any order, and shared
    prefixes are not told apart beyond it.
    """

    def __init__(self, text: np.ndarray, depth: int):
        if text.dtype == np.uint16 and np.count_nonzero(used := np.bincount(text)) <= 256:
            text = (np.cumsum(used > 0) - 1).astype(np.uint8)[text]  # same order, half the size
        self.text, self.depth = text, depth
        self.packed, self.width = self._packed()
        steps = np.diff(text.astype(np.int64))
        changes = np.where(steps != 0, np.arange(len(steps)), len(steps))
        self.run_end = np.append(np.minimum.accumulate(changes[::-1])[::-1], len(steps)).astype(np.int32)
        self.rising = np.append(steps, 1)[self.run_end] > 0
        self.seeds = (np.flatnonzero(self.rising[1:] & ~self.rising[:-1]) + 1).astype(np.int32)

    def _packed(self) -> tuple[np.ndarray, int]:
        """For every place the next short symbols as one number, to compare them at once, and how many."""
        size = self.text.dtype.itemsize
        width = 8 // size
        if width == 1 or len(self.text) < width:
            return np.zeros(0, np.uint64), width
        packed = np.zeros(len(self.text) - width + 1, np.uint64)
        for k in range(width):
            packed |= self.text[k : k + len(packed)].astype(np.uint64) << np.uint64(8 * size * k)
        return packed, width

    def shared_prefix(self, a: np.ndarray, b: np.ndarray, most: np.ndarray | int, known: np.ndarray | int = 0) -> np.ndarray:
        """How many symbols, up to ``most``, the suffixes at ``a`` and ``b`` have in common; they share ``known`` at least."""
        most = np.broadcast_to(np.minimum(most, len(self.text) - np.maximum(a, b)), a.shape)
        length = np.full(len(a), known, np.int32)
        for symbols, width in ((self.packed, self.width), (self.text, 1)):
            open_ = np.flatnonzero(most - length >= width) if len(symbols) else []
            while len(open_):
                at = length[open_]
                open_ = open_[symbols[a[open_] + at] == symbols[b[open_] + at]]
                length[open_] += width
                open_ = open_[most[open_] - length[open_] >= width]
        return length

    def _hand_on(self, queues: dict[int, _Queue], pending: np.ndarray, places: np.ndarray, shared: np.ndarray, rising: bool) -> None:
        """Give every suffix one symbol longer, of the kind this sweep sorts, to its symbol's queue."""
        before = places - 1
        fits = (places > 0) & (self.rising[before] == rising)
        at = np.flatnonzero(fits)
        symbols = self.text[before[at]]
        order = np.argsort(symbols, kind="stable")
        names, starts = np.unique(symbols[order], return_index=True)
        if not self.measured:
            for name, chosen in zip(names.tolist(), np.split(at[order], starts[1:])):
                queues.setdefault(name, _Queue()).add(before[chosen], shared[chosen])
            return
        least = shared.min() if len(shared) else self.depth
        left = np.minimum(pending, least)
        for name, chosen in zip(names.tolist(), np.split(at[order], starts[1:])):
            bounds = np.append(0, chosen + 1)
            lows = np.minimum.reduceat(np.append(shared, self.depth), bounds)
            lows[0] = min(lows[0], pending[name])
            left[name] = lows[-1]
            queues.setdefault(name, _Queue()).add(before[chosen], np.minimum(lows[:-1] + 1, self.depth).astype(np.int32))
        pending[:] = left

    def _meeting(self, a: np.ndarray, b: np.ndarray) -> int:
        """Shared prefix of a falling and a rising suffix with the same first symbol: the shorter run."""
        return int(min(self.run_end[p] - p + 1 for p in (a[0], b[0])))

    def induce(self, seeds: np.ndarray, shared: np.ndarray, measured: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """All suffixes in order with their shared prefixes, from the sorted ``seeds`` and theirs.

        Without ``measured`` only the order is worked out.
        """
        self.measured = measured
        top = int(self.text.max()) + 1
        first = self.text[seeds]
        cuts = np.searchsorted(first, np.arange(top + 1))
        falling: dict[int, _Queue] = {}
        pending = np.zeros(top, np.int32)
        for symbol in np.union1d(np.unique(self.text), first).tolist():
            last = None
            pending[:] = 0
            queue = falling.setdefault(symbol, _Queue())
            for places, common in queue.unread():
                common[0] = 0 if last is None else common[0]
                self._hand_on(falling, pending, places, common, False)
                last = places[-1:]
            own = slice(cuts[symbol], cuts[symbol + 1])
            if own.stop > own.start:
                common = shared[own].copy()
                common[0] = 0 if last is None else self._meeting(last, seeds[own])
                self._hand_on(falling, pending, seeds[own], common, False)
        rising: dict[int, _Queue] = {}
        parts = []
        for symbol in sorted(falling, reverse=True):
            last = None
            pending[:] = 0
            queue = rising.setdefault(symbol, _Queue())
            if symbol == 0:
                queue.add(np.array([len(self.text) - 1], np.int32), np.zeros(1, np.int32))
            for places, common in queue.unread():
                common[0] = 0 if last is None else common[0]
                self._hand_on(rising, pending, places, common, True)
                last = places[-1:]
            up, up_shared = queue.all()
            down, down_shared = falling.pop(symbol).all()
            between = self._meeting(down[-1:], up[-1:]) if len(up) and len(down) else 0
            if len(down):
                down_shared[0] = 0
                self._hand_on(rising, pending, down[::-1], np.append(between, down_shared[:0:-1]), True)
            if len(up):
                up_shared = np.append(min(between, self.depth), up_shared[:0:-1])
            parts += [(up[::-1], up_shared), (down, down_shared)]
        return tuple(np.concatenate(column) for column in zip(*parts[::-1]))

    def _names(self) -> tuple[np.ndarray, int]:
        """Ranks of the stretches from seed to seed, in text order, and how many ranks there are."""
        by_symbol = self.seeds[np.argsort(self.text[self.seeds], kind="stable")]
        order = self.induce(by_symbol, np.zeros(len(by_symbol), np.int32), False)[0]
        place = np.full(len(self.text), -1, np.int32)
        place[self.seeds] = np.arange(len(self.seeds))
        order = order[place[order] >= 0]
        length = np.append(np.diff(self.seeds), 0)[place[order]] + 1
        same = length[1:] == length[:-1]
        same[same] = self.shared_prefix(order[1:][same], order[:-1][same], length[1:][same]) == length[1:][same]
        names = np.empty(len(self.seeds), np.int64)
        names[place[order]] = np.append(0, np.cumsum(~same))
        return names, int(names.max()) + 1

    def _sorted_seeds(self) -> tuple[np.ndarray, np.ndarray]:
        """The seeds in order, and the prefix each shares with the one before it."""
        names, different = self._names() if len(self.seeds) > 1 else (np.zeros(len(self.seeds), np.int64), len(self.seeds))
        depth = -(-self.depth // 2)  # a name stands for two symbols or more
        if different == len(names):
            order, agreed = np.argsort(names), np.zeros(len(names), np.int32)
        elif len(names) <= DIRECT_SYMBOLS:
            order, agreed = order_by_doubling(names, depth)
        else:
            order, agreed = SuffixOrder(names, depth).sort()
        seeds = self.seeds[order]
        known = np.minimum(self.seeds[order + agreed] - seeds, self.depth)
        shared = np.append(0, self.shared_prefix(seeds[1:], seeds[:-1], self.depth, known[1:]))[: len(seeds)]
        return seeds, shared.astype(np.int32)

    def sort(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of all suffixes in order, and the prefix each shares with the one before it."""
        return self.induce(*self._sorted_seeds())


def order_by_doubling(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all suffixes by their first ``depth`` symbols, comparing twice as many each round.

    Only suffixes that are still tied take part in a round.  Also gives how many symbols each is known
    to share with the one before it, at least half of what they do share up to ``depth``.
    """
    size = len(text)
    order = np.argsort(text, kind="stable").astype(np.int32)
    rank, agreed = np.zeros(size + 1, np.int32), np.zeros(size, np.int32)  # the last rank is that of no suffix
    tied, keys, known = np.arange(size, dtype=np.int32), text[order], 1
    while True:
        first = np.append(True, keys[1:] != keys[:-1])
        keys = None
        group = tied[first][np.cumsum(first, dtype=np.int32) - 1]
        rank[order[tied]] = group + 1
        agreed[tied[~first]] = known
        open_ = ~(first & np.append(first[1:], True))
        tied, group = tied[open_], group[open_]
        if known >= depth or not len(tied):
            return order, agreed
        places = order[tied]
        keys = group.astype(np.int64) * (size + 1)
        keys += rank[np.minimum(places + known, size)]
        by = np.argsort(keys, kind="stable")
        order[tied], keys = places[by], keys[by]
        known *= 2
