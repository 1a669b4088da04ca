"""Bucket bounds against every possible choice, and batches against the budget."""

import random
from collections import defaultdict
from itertools import combinations

from tidemark.llm import packing


def padding(lengths, bounds):
    return sum(min(b for b in bounds if b >= n) - n for n in lengths)


def test_bounds_are_the_best_of_all():
    rng = random.Random(2)
    for _ in range(40):
        lengths = [rng.choice([1, 2, 3, 7, 8, 20, 50, 51]) for _ in range(rng.randint(1, 30))]
        sizes = sorted(set(lengths))
        bars = [(n, lengths.count(n), n * lengths.count(n)) for n in sizes]
        for buckets in (1, 2, 3, 9):
            got = packing.best_bounds(*zip(*bars), buckets)
            most = min(buckets, len(sizes))
            want = min(padding(lengths, (*c, sizes[-1])) for k in range(most) for c in combinations(sizes[:-1], k))
            assert len(got) <= buckets and padding(lengths, got) == want


def test_batches_fill_the_budget(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice([3, 10, 11, 300, 5000, 70_000])) for i in range(6000)] + [(None, 3), (5, 3), (5, 3)]
    out = packing.packed(spark.createDataFrame(rows, "doc_id long, n_tokens long"), buckets=4, batch_tokens=6000).collect()
    assert sorted((r.doc_id or -1, r.n_tokens) for r in out) == sorted((i or -1, n) for i, n in rows)
    batches = defaultdict(list)
    for r in out:
        assert r.n_tokens <= r.bucket_tokens
        batches[r.bucket_tokens, r.batch].append(r.place)
    last = {b: max(k for c, k in batches if c == b) for b, _ in batches}
    for (bound, batch), places in batches.items():
        fits = max(1, 6000 // bound)
        assert sorted(places) == list(range(len(places)))
        assert len(places) == fits or batch == last[bound] and len(places) < fits


def test_odd_documents(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, " a\tb\n", 1), (3, "w " * 200_000, 1)], "doc_id long, text string, batch int")
    assert sorted(r.n_tokens for r in packing.packed_documents(docs).collect()) == [0, 0, 2, 200_000]
    assert packing.packed_documents(docs.limit(0)).count() == 0
