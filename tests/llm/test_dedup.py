"""Exact and near-copy removal, against brute-force versions on small invented texts."""

import hashlib
import random
from collections import defaultdict

import xxhash

from tidemark.llm import exact_dedup, simhash
from tidemark.llm.components import connected_components

SCHEMA = "doc_id long, text string, digest string, component long"
# Invented rows: a null text, an empty one, white space only, repeated rows, a null id, and two
# extra columns whose names the operators use themselves.
ODD = [
    (1, "same text", "x", 9), (2, "same text", None, 9), (2, "same text", None, 9), (3, None, "x", 9), (4, "", "x", None),
    (5, " \t\n", "x", 9), (None, "no id here", "x", 9), (None, "no id here at all, other text", "x", 9), (6, "word " * 50_000, "x", 9),
]


def brute_groups(prints, max_bits):
    label = dict(enumerate(range(len(prints))))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= max_bits and label[i] != label[j]:
                old, new = label[i], label[j]
                label = {k: new if v == old else v for k, v in label.items()}
    return label


def test_digest_index_keeps_largest_id_and_remembers(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    index = exact_dedup.new_index(spark)
    rows = index.add(docs, "first").collect()
    assert len(rows) == len(ODD)
    by_text = defaultdict(list)
    for doc_id, text, *_ in ODD:
        by_text[hashlib.sha256((text or "").encode()).digest()].append(doc_id)
    for r in rows:
        ids = by_text[bytes(r.digest)]
        assert r.group_size == len(ids)
        assert r.keep_id == max((i for i in ids if i is not None), default=None)
    assert sum(r.kept for r in rows) == len(by_text)
    assert sorted(map(str, index.add(docs, "first").collect())) == sorted(map(str, rows))
    again = index.add(docs.union(spark.createDataFrame([(7, "new text", "", 0)], SCHEMA))).where("kept").collect()
    assert [r.doc_id for r in again] == [7]
    assert spark.read.parquet(index.path).count() == len(by_text) + 1
    index.close()


def test_without_copies_keeps_rows_whole(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    kept = exact_dedup.without_copies(docs, exact_dedup.new_index(spark))
    assert kept.schema == docs.schema
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "4", "5", "6", "None", "None"]
    assert exact_dedup.without_copies(docs.limit(0), exact_dedup.new_index(spark)).count() == 0


def test_fingerprint_by_definition():
    text = "The quick  Brown\tfox jumps ÄB over\x0bthe lazy dog"
    low = "".join(c.lower() if c.isascii() else c for c in text)
    words = [w for w in low.translate({i: " " for i in range(9, 14)}).split(" ") if w]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) == want
    assert simhash.fingerprint(b" \n") == 0
    assert simhash.fingerprint(b"One two") == xxhash.xxh64_intdigest("one two", 42)


def test_links_connect_the_same_groups_as_all_pairs(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for centre in list(prints)[:4]:  # two crowded groups, and two sparse ones
        for _ in range(150 if len(prints) < 450 else 10):
            prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    for bits in (1, 2):
        frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
        links = simhash.links_within(frame, bits)
        assert all(0 < ((a ^ b) & (1 << 64) - 1).bit_count() <= bits for a, b in links.collect())
        got = {r.node: r.component for r in connected_components(links).collect()}
        want = brute_groups([p & (1 << 64) - 1 for p in signed], bits)
        lowest = {}
        for i, p in enumerate(signed):
            lowest.setdefault(want[i], p)
        assert all(got.get(p, p) == lowest[want[i]] for i, p in enumerate(signed))


def test_near_copy_groups_on_odd_rows(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    groups = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_copy_groups(docs).collect()}
    assert groups[3, 0] == groups[4, 0] == groups[5, 0] == 3
    kept = simhash.without_near_copies(docs)
    assert kept.schema == docs.schema
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "6", "None", "None"]
    assert simhash.without_near_copies(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(300).selectExpr("id as a", "id + 1 as b")
    assert {r.component for r in connected_components(links).collect()} == {0}
