"""Language-model scores: base scores by brute force, probabilities that add up, held-out gain."""

import math
import random
import zlib
from collections import Counter

import numpy as np

from tidemark.llm import language_model as lm


def corpus():
    rng = random.Random(6)
    languages = [[f"{a}{b}{end}" for a in "bcdfg" for b in "aeiou"] for end in ("n", "s", "t")]
    texts = [" ".join(rng.choices(languages[i % 3], weights=range(25, 0, -1), k=40)) for i in range(300)]
    return [(i, t, i) for i, t in enumerate([*texts, None, "", " Ban\tÄban bán ", "new" * 40 + " words " * 3])]


def test_scores(spark):
    docs = spark.createDataFrame(corpus(), "doc_id long, text string, score int")
    split = [(i, t, zlib.crc32(str(i).encode()) % 10 == 0) for i, t, _ in corpus()]
    tokens = lambda t: [*(t or "").encode().lower().split(), lm.END]
    seen = Counter(w for _, t, out in split if not out for w in tokens(t))
    total, size = sum(seen.values()), len(seen)
    known = [i for i, _, out in split if not out]
    model = lm.fit(docs.where(docs.doc_id.isin(known)))
    rows = {r.doc_id: r for r in model.score(docs, ["doc_id"]).collect()}
    assert len(rows) == len(split) and (model.tokens, model.words) == (total, size)
    for i, text, _ in split:
        words = tokens(text)
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (size + 1))) for w in words)
        assert (rows[i].n_tokens, rows[i].n_known) == (len(words), sum(seen[w] > 0 for w in words))
        assert math.isclose(rows[i].base_score, base, rel_tol=1e-9)
    held = [rows[i] for i, t, out in split if out and t]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.1 * sum(r.n_tokens for r in held)
    assert np.allclose((10.0**model.log_classes).sum(axis=1), 1, atol=1e-4)

    # After one context, the words of the vocabulary and the unseen words of every class add up to one.
    words = [w for w in seen if w != lm.END]
    unseen = {}
    for n in range(100_000):
        word = f"{n}{chr(97 + n % 26)}{chr(97 + n // 26 % 26)}".encode()
        if word not in seen:
            unseen.setdefault(lm._class_of_rare(word), word)
    one = spark.createDataFrame([(w.decode(),) for w in [*words, *unseen.values()]], "text string")
    end_after = {r.text: r for r in model.score(one, ["text"]).collect()}
    common, end = model.common, model.common.read(b"")[1][-1]
    mass = 10 ** model.score(one.limit(1).selectExpr("'' as text"), ["text"]).first().score
    for word, row in end_after.items():
        classes = common.read(word.encode())[1]
        mass += 10 ** (row.score - model.log_classes[end * lm.CLASSES + classes[0], end])
    assert len(unseen) == lm.ENDING_CLASSES and math.isclose(mass, 1, abs_tol=1e-3)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    row = lm.fit(docs.limit(0)).score(docs, ["doc_id"]).first()
    assert (row.n_tokens, row.n_known) == (3, 0) and row.score < 0
    assert lm.fit(docs).score(docs.limit(0), ["doc_id"]).count() == 0
