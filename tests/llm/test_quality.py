"""Quality counts against a brute-force version, and verdicts on invented good and bad text."""

import random
import re
from collections import Counter

from tidemark.llm import quality_rules as quality


def brute(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\f\r")]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def texts():
    rng = random.Random(3)
    vocabulary = ["tide", "mark", "sea", "é", "日本", "#a", "|", "the", "of"]
    out = [None, "", " \n\t ", "one", "a b c d e", "a b c d e a b c d e", "x\n\nx\n \nx y\nx y\n\x0b", "a b  c", "\x1ca \x85b", "same words here now ok " * 4000]
    return out + [rng.choice("\n ").join(rng.choices(vocabulary[: rng.randint(1, 9)], k=rng.randint(0, 90))) for _ in range(150)]


def test_counts(spark):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts())], "doc_id long, text string, grams int")
    labels = spark.createDataFrame([(1, 1), (None, 1)], "doc_id long, quality int")
    measures = quality.measured(docs, ["doc_id"])
    rows = quality.judged(measures, quality.gram_ratios(docs, quality.trusted_ids(labels))).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (*r[1:6], r.base_failed) == brute(texts()[r.doc_id]), texts()[r.doc_id]


def test_symbol_noise_goes_and_clean_text_stays(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 9)))
    clean = [" ".join(word() + rng.choice(["", "", "", ",", "."]) for _ in range(60)) for _ in range(60)]
    noisy = [" ".join(word() + rng.choice(["###", "|", "$$$"]) for _ in range(60)) for _ in range(20)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(clean + noisy)], "doc_id long, text string, kept string")
    labels = spark.createDataFrame([(i, 1) for i in range(30)], "doc_id long, quality int")
    good = quality.good_documents(docs, labels)
    assert good.schema == docs.schema
    assert sorted(r.doc_id for r in good.collect()) == list(range(60))
    assert quality.good_documents(docs, labels.limit(0)).count() == 80
    assert quality.good_documents(docs.limit(0), labels).count() == 0


def test_spam_in_ordinary_punctuation_goes_and_unknown_words_stay(spark):
    """All texts are made up; the spam has sentences like any other text, only its words differ."""
    rng = random.Random(2)
    plain = "river garden letter morning walked quietly library bridge music window history answer evening small green".split()
    sold = "cheap pills casino bonus replica watches discount winner viagra loan credit jackpot".split()
    foreign = ["".join(rng.choices("дзйклмнопрст", k=6)) for _ in range(400)]
    story = lambda words: " ".join(" ".join(rng.choices(words, k=9)).capitalize() + "." for _ in range(12))
    texts = [story(plain) for _ in range(150)] + [story(sold) for _ in range(40)] + [story(foreign)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(60)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.good_documents(docs, labels).collect()}
    assert kept == {*range(150), 190}


def test_plan_has_no_python(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    plan = quality.measured(docs, ["doc_id"])._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
