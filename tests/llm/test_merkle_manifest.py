"""The hash tree against a plain recomputation of every path."""

import hashlib
import random

import pytest

from tidemark.llm import merkle_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, received string, digest string, place int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row[0], row[3], row[2], row[4], text]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """The top digest, and for every node the (left, right) siblings of each level."""
    paths, owner, level = [[] for _ in nodes], [[i] for i in range(len(nodes))], list(nodes)
    while len(level) > 1:
        for start in range(0, len(level), 8):
            run = level[start : start + 8]
            for k, members in enumerate(owner[start : start + 8]):
                for member in members:
                    paths[member].append((run[:k], run[k + 1 :]))
        owner = [sum(owner[s : s + 8], []) for s in range(0, len(level), 8)]
        level = [digest(*level[s : s + 8]) for s in range(0, len(level), 8)]
    return level[0], paths


def recomputed(rows):
    langs = {}
    for row in rows:
        langs.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf(row, row[1]), leaf(row, row[5]), row[0]))
    names = sorted(langs, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: tree([r[2] for r in sorted(langs[name])]) for name in names}
    root, upper = tree([trees[name][0] for name in names])
    for name, above in zip(names, upper):
        for (_, _, own, given, doc_id), path in zip(sorted(langs[name]), trees[name][1]):
            folded = given
            for left, right in path + above:
                folded = digest(*left, folded, *right)
            proof = digest(*[s for left, right in path + above for s in left + right])
            yield doc_id, own, trees[name][0], root, proof, folded, folded == root


def documents(seed, count, langs):
    rng = random.Random(seed)
    for i in range(count):
        text = rng.choice([None, "", "Ab é", "x" * rng.randint(0, 90), f"Text {i}"])
        received = rng.choice([text, text, None, (text or "").lower()])
        lang = rng.choice(langs)
        yield (i if i % 17 else None, text, lang, rng.choice([None, "", "web"]), rng.choice([None, i]), received, "x", 1)


@pytest.mark.parametrize(
    ("count", "langs"),
    [(700, ["en", "en", "en", "de", None, ""]), (1, [None]), (9, ["en"]), (90, [f"l{i}" for i in range(70)])],
)
def test_against_recomputed_paths(spark, count, langs):
    rows = list(documents(count, count, langs))
    rows += rows[: count // 9]
    got = merkle_manifest.checked_documents(spark.createDataFrame(rows, SCHEMA), "received").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, recomputed(rows)))


def test_no_documents(spark):
    assert merkle_manifest.checked_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_more_leaves_than_a_recursive_query_may_return_by_default(spark):
    docs = spark.createDataFrame([*documents(3, 300, ["en"])], SCHEMA)
    before = spark.conf.get("spark.sql.cteRecursionRowLimit")
    spark.conf.set("spark.sql.cteRecursionRowLimit", 20)
    try:
        assert merkle_manifest.checked_documents(docs).where("verified").count() == 300
        assert spark.conf.get("spark.sql.cteRecursionRowLimit") == "20"
    finally:
        spark.conf.set("spark.sql.cteRecursionRowLimit", before)
