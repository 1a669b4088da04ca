"""Stretches of text that repeat themselves word by word, found through their Lyndon roots.

A run is a longest stretch of words with one period, such as a sentence that a faulty scraper
wrote out eight times.  Grouping suffixes by the longest Lyndon word they start with, the first
phase of a linear-time suffix sorter, gives that word's length at every place without sorting the
suffixes themselves.  Every run starts, within its first period, such a word of one period under
some order of the words or under its reverse; the roots of both orders, followed to the left and
right for as long as the words agree, are therefore all the runs there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has this many words and this many periods at least.
LEAST_WORDS = 6
LEAST_PERIODS = 4
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
_FOUND = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place.

    Places are kept in groups with a common word, all groups in order.  The greatest group's word
    is final: it joins on to the word of the nearest earlier place in a lesser group, as often as
    it follows there, which moves that place to a new group right above its old one.
    """
    values = sorted(set(symbols))
    group_of_value = {value: group for group, value in enumerate(values)}
    members: list[list[int]] = [[] for _ in values]
    group_of = [-1]
    for place, symbol in enumerate(symbols, 1):
        group = group_of_value[symbol]
        group_of.append(group)
        members[group].append(place)
    length = [1] * len(values)
    below, above = list(range(-1, len(values) - 1)), [*range(1, len(values)), -1]
    earlier, later = list(range(-1, len(symbols) + 1)), list(range(1, len(symbols) + 3))  # places without a final word
    final = [0] * (len(symbols) + 1)

    group = len(values) - 1
    while group >= 0:
        size, follows = length[group], {}
        for place in members[group]:
            if group_of[place] == group:
                final[place] = size
                before, after = earlier[place], later[place]
                later[before], earlier[after] = after, before
                if before:
                    follows[before] = follows.get(before, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for place, times in follows.items():
            moved.setdefault((times, group_of[place]), []).append(place)
        for (times, old), places in sorted(moved.items(), reverse=True) if len(moved) > 1 else moved.items():
            new, upper = len(members), above[old]
            members.append(places)
            length.append(length[old] + times * size)
            below.append(old)
            above.append(upper)
            above[old] = below[upper] = new
            for place in places:
                group_of[place] = new
        members[group] = []
        group = below[group]
    return final[1:]


def _agreement(symbols: np.ndarray, a: int, b: int) -> int:
    """How many symbols from ``a`` on equal those from the later place ``b`` on."""
    same, size = 0, 32
    while b + same < len(symbols):
        ahead = symbols[b + same : b + same + size]
        differ = symbols[a + same : a + same + len(ahead)] != ahead
        first = int(differ.argmax())
        if differ[first]:
            return same + first
        same, size = same + len(ahead), 2 * size
    return same


def _runs_within(symbols: np.ndarray, least_words: int, least_periods: int) -> set[tuple[int, int, int]]:
    """Start, length and period of every run, from the Lyndon roots of both orders."""
    count, backwards = len(symbols), symbols[::-1]
    found = set()
    for ordered in (symbols, -symbols):
        period = np.array(lyndon_lengths(ordered.tolist()), np.int64)
        roots = np.flatnonzero(np.arange(count) + period < count)
        roots = roots[symbols[roots] == symbols[roots + period[roots]]]
        reached: dict[int, int] = {}
        for root, size in zip(roots.tolist(), period[roots].tolist()):
            if root + size < reached.get(size, 0):
                continue  # inside the stretch last followed with this period
            end = reached[size] = root + size + _agreement(symbols, root, root + size)
            start = root - _agreement(backwards, count - root - size, count - root)
            if end - start >= max(least_words, least_periods * size):
                found.add((start, end - start, size))
    return found


def find_runs(words: list, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of ``words``, in order; two periods are the least there can be.

    Two neighbours in a run of k periods stand side by side at least k - 1 times, so the text is cut where
    neighbours do so more rarely: no run reaches across, and most prose leaves only short pieces.
    """
    numbers: dict = {}
    symbols = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    _, pair, times = np.unique(symbols[:-1] * len(numbers) + symbols[1:], return_inverse=True, return_counts=True)
    cuts = np.flatnonzero(times[pair] < least_periods - 1) + 1
    starts, ends = np.append(0, cuts), np.append(cuts, len(symbols))
    long = ends - starts >= max(least_words, least_periods)
    found = [
        (start + at, length, period)
        for start, end in zip(starts[long].tolist(), ends[long].tolist())
        for at, length, period in _runs_within(symbols[start:end], least_words, least_periods)
    ]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed_words(words: list, runs: list[tuple[int, int, int]]) -> list:
    """``words`` without those that any run holds after its first period."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return words if kept.all() else [words[place] for place in np.flatnonzero(kept)]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, all ``runs`` (word number of the start, length and period in words) and ``collapsed``.

    ``collapsed`` is the text with every run cut down to its first period, its words joined by single
    spaces.  A null or blank text has no runs and collapses to an empty one; repeated rows are treated
    alike, an empty table gives no rows, and other columns are left out.  Texts are worked on whole, one
    at a time, in time and memory proportional to their words.
    """

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            runs, collapsed = [], []
            for text in batch["text"]:
                words = _WORD.findall(text.as_py() or "")
                runs.append(find_runs(words))
                collapsed.append(" ".join(collapsed_words(words, runs[-1])))
            named = [[dict(zip(("start", "length", "period"), run)) for run in row] for row in runs]
            yield pa.record_batch([batch["doc_id"], pa.array(named, _RUNS), pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(batches, _FOUND)


def run_digests(found: DataFrame) -> DataFrame:
    """Per document the number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the shorter period; without runs its columns are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.floor(F.lit(1000) * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
