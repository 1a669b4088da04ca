"""Removal of repeated strings against a brute-force version on invented texts."""

import random
from collections import Counter

import pytest
from pyspark.accumulators import AccumulatorParam

from tidemark.llm import repeats

LENGTH = 24


class Largest(AccumulatorParam):
    def zero(self, value):
        return 0

    def addInPlace(self, one, other):
        return max(one, other)


def brute(texts, length):
    places = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if places[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((bytes(c for c, g in zip(t, gone) if not g), len(t), sum(gone), runs))
    return out


def texts(seed):
    rng = random.Random(seed)
    fresh = lambda n: "".join(rng.choices("abcé \0\1", k=n))
    passages = [fresh(rng.randint(20, 90)) for _ in range(6)]
    made = ["".join(rng.choice([fresh(rng.randint(0, 60)), rng.choice(passages)]) for _ in range(rng.randint(0, 7))) for _ in range(60)]
    return [*made, None, "", "", made[3], made[3][:-1], "ab" * 400, "x" * LENGTH, "x" * (LENGTH - 1), fresh(30) * 3]


@pytest.mark.parametrize("seed", [1, 2])
def test_against_brute_force(spark, seed, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 1000)
    given = texts(seed)
    ids = [None if i % 20 == 7 else i // 2 for i in range(len(given))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, given)], "doc_id long, text string, key string")
    rows = [(str(r.doc_id), bytes(r.kept), *r[2:]) for r in repeats.without_repeats(docs, LENGTH).collect()]
    want = [(str(i), *w) for i, w in zip(ids, brute([(t or "").encode() for t in given], LENGTH))]
    assert sorted(rows) == sorted(want)


def test_no_rows(spark):
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_no_task_holds_all_surroundings_of_a_common_line(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 1000)
    monkeypatch.setattr(repeats, "KEY_BYTES", 2000)
    sizes = spark.sparkContext.accumulator(0, Largest())
    sort = repeats.repeats_within

    def measured(contents, length):
        sizes.add(sum(map(len, contents)))
        return sort(contents, length)

    monkeypatch.setattr(repeats, "repeats_within", measured)
    rng = random.Random(5)
    fresh = lambda n: "".join(rng.choices("abcdefgh", k=n))
    short, long, twice = fresh(12), fresh(LENGTH - 1), fresh(LENGTH + 5)
    given = [fresh(40) + rng.choice([short, long]) + fresh(40) for _ in range(1500)]
    given += [fresh(9) + twice + short, short + twice, given[0][20:70]]
    docs = spark.createDataFrame([*enumerate(given)], "doc_id long, text string")
    rows = [tuple(r) for r in repeats.without_repeats(docs, LENGTH).orderBy("doc_id").collect()]
    assert [(bytes(r[1]), *r[2:]) for r in rows] == brute([t.encode() for t in given], LENGTH)
    assert 0 < sizes.value < 10_000
