"""Scoring text with a log-bilinear language model trained on the corpus itself.

Words fall into classes: each of the most frequent words is one, and all others share classes by
their ending, so a word never seen before has a class too.  The model predicts a word's class from
the two before it: position matrices turn their vectors into a predicted vector, whose product with
a class's vector, plus a bias, is that class's score.  It is trained with noise-contrastive
estimation, on class counts gathered from every training document.  One batched matrix product over
all contexts then gives normalised log-probabilities.  Within its class a word has its share of the
class's tokens, less a discount that is left to unseen words, so all probabilities add up to one.

The vocabulary grows with the corpus and stays distributed: a bounded set of common words goes to
every task, and the rare rest is looked up by a join.
"""

from __future__ import annotations

import secrets
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.written import written
from tidemark.sources.tables import load

#: The token after the last word.  Words hold no white space, so it is no word.
END = b"\n"
FREQUENT_CLASSES = 48
ENDING_CLASSES = 48
CLASSES = FREQUENT_CLASSES + ENDING_CLASSES
VECTOR = 24
#: Words sent to every task: this many at most, of this many bytes at most.
COMMON_WORDS = 200_000
COMMON_WORD_BYTES = 32
ADDED = 0.1
NOISE = 8
STEPS = 250
_HELD_WORDS = 500_000


def _class_of_rare(word: bytes) -> int:
    return FREQUENT_CLASSES + zlib.crc32(word.rstrip(b".,!?;:")[-2:]) % ENDING_CLASSES


class CommonWords:
    """The frequent part of the vocabulary, with every word's class."""

    def __init__(self, words: list[bytes], counts: list[int]):
        self.place = {word: i for i, word in enumerate(words)}
        self.counts = np.array(counts, float)
        self.classes = np.array([i if i < FREQUENT_CLASSES else _class_of_rare(w) for i, w in enumerate(words)], np.int64)

    def read(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Places (-1: not common) and classes of a text's tokens, and those that are not common."""
        words = (text or b"").lower().split()
        words.append(END)
        places = np.fromiter(map(self.place.get, words, repeat(-1)), np.int64, len(words))
        classes = self.classes[places] if len(self.classes) else np.zeros(len(words), np.int64)
        other = np.flatnonzero(places < 0)
        rare = [words[i] for i in other]
        classes[other] = [_class_of_rare(w) for w in rare]
        return places, classes, rare


def _contexts(classes: np.ndarray, end: int) -> np.ndarray:
    """The index of the two classes before each token; a text begins after two end tokens."""
    before = np.concatenate(([end, end], classes))
    return before[:-2] * CLASSES + before[1:-1]


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``count`` of every token in ``docs``."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        full = lambda: pa.record_batch([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], ["word", "count"])
        for batch in source:
            for text in batch["text"].to_pylist():
                held.update((text or b"").lower().split())
                held[END] += 1
                if len(held) > _HELD_WORDS:
                    yield full()
                    held.clear()
        yield full()

    rows = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(batches, "word binary, count long")
    return rows.groupBy("word").agg(F.sum("count").alias("count"))


def class_counts(docs: DataFrame, common: CommonWords) -> DataFrame:
    """``cell`` (two classes and the next one, as one number) and ``count`` over all of ``docs``."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CLASSES**3, np.int64)
        end = common.read(b"")[1][-1]
        for batch in source:
            for text in batch["text"].to_pylist():
                classes = common.read(text)[1]
                cells, times = np.unique(_contexts(classes, end) * CLASSES + classes, return_counts=True)
                counts[cells] += times
        cells = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(cells), pa.array(counts[cells])], ["cell", "count"])

    rows = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(batches, "cell long, count long")
    return rows.groupBy("cell").agg(F.sum("count").alias("count"))


def train(counts: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Log10-probabilities of every class (columns) after every pair of classes (rows).

    ``counts`` has the same shape.  The noise is the classes' overall frequency.  As the counts
    cover every pair of context and class, the noise-contrastive gradient is taken in
    expectation over the noise, which is what drawing ever more samples tends to.
    """
    rng = np.random.default_rng(1)
    total = max(counts.sum(), 1)
    noise = (counts.sum(axis=0) + 1.0) / (counts.sum() + CLASSES)
    seen = np.flatnonzero(counts.sum(axis=1))
    first, second = seen // CLASSES, seen % CLASSES
    data = (counts[seen] / total).astype(np.float32)
    false = (NOISE * data.sum(axis=1, keepdims=True) * noise).astype(np.float32)
    shift = np.log(NOISE * noise).astype(np.float32)
    parts = [
        rng.normal(0, 0.1, (CLASSES, VECTOR)), np.eye(VECTOR) * 0.5, np.eye(VECTOR), np.log(noise),
    ]
    parts = [p.astype(np.float32) for p in parts]
    speed, spread = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    add_rows = lambda places, rows: np.stack([np.bincount(places, rows[:, k], CLASSES) for k in range(VECTOR)], axis=1)
    for step in range(1, steps + 1):
        vectors, far, near, bias = parts
        guess = vectors[first] @ far + vectors[second] @ near
        true = 1 / (1 + np.exp(shift - (guess @ vectors.T + bias)))
        slope = data - (data + false) * true
        back = slope @ vectors
        changes = [
            slope.T @ guess + add_rows(first, back @ far.T) + add_rows(second, back @ near.T),
            vectors[first].T @ back, vectors[second].T @ back, slope.sum(axis=0),
        ]
        for i, change in enumerate(changes):
            speed[i] = 0.9 * speed[i] + 0.1 * change
            spread[i] = 0.99 * spread[i] + 0.01 * change**2
            rate = 0.03 * min(1, 2 - 2 * step / steps)
            parts[i] = parts[i] + np.float32(rate) * (speed[i] / (1 - 0.9**step)) / (np.sqrt(spread[i] / (1 - 0.99**step)) + np.float32(1e-9))
    vectors, far, near, bias = parts
    guess = (vectors @ far)[:, None, :] + (vectors @ near)[None, :, :]
    scores = (guess.reshape(-1, VECTOR) @ vectors.T + bias).astype(np.float64)
    scores -= scores.max(axis=1, keepdims=True)
    return (scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / np.log(10)


class LanguageModel:
    """A trained model.  Make one with :func:`fit`."""

    def __init__(self, vocabulary: DataFrame, common: CommonWords, log_classes: np.ndarray):
        self.vocabulary = vocabulary
        self.common = common
        self.log_classes = log_classes.astype(np.float32)
        once = F.when(F.col("count") == 1, 1)
        twice = F.when(F.col("count") == 2, 1)
        sizes = vocabulary.agg(F.sum("count"), F.count("*"), F.count(once), F.count(twice)).first()
        self.tokens, self.words = sizes[0] or 0, sizes[1]
        self.discount = (sizes[2] + 1) / (sizes[2] + 2 * sizes[3] + 2)
        self.class_tokens, self.class_words = self._class_sizes()

    def _class_sizes(self) -> tuple[np.ndarray, np.ndarray]:
        def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((2, CLASSES), np.int64)
            for batch in source:
                classes = [_class_of_rare(w) for w in batch["word"].to_pylist()]
                np.add.at(sums[0], classes, batch["count"].to_numpy())
                np.add.at(sums[1], classes, 1)
            yield pa.record_batch([pa.array(range(CLASSES)), *map(pa.array, sums)], ["class", "tokens", "words"])

        rows = self.vocabulary.mapInArrow(batches, "class long, tokens long, words long")
        sums = np.zeros((2, CLASSES))
        for place, tokens, words in rows.groupBy("class").agg(F.sum("tokens"), F.sum("words")).collect():
            sums[:, place] = tokens, words
        alone = min(FREQUENT_CLASSES, len(self.common.counts))  # these left the classes of their endings
        np.subtract.at(sums[0], [_class_of_rare(w) for w in list(self.common.place)[:alone]], self.common.counts[:alone])
        np.subtract.at(sums[1], [_class_of_rare(w) for w in list(self.common.place)[:alone]], 1)
        return sums[0], sums[1]

    def score(self, docs: DataFrame, keep: list[str]) -> DataFrame:
        """The ``keep`` columns of every row, with its token counts and log10-probabilities.

        ``n_tokens``, ``n_known`` (seen in training), ``base_score`` (smoothed word frequencies)
        and ``score`` (this model).  A null or empty text is the end token alone.
        """
        common, log_classes = self.common, self.log_classes
        with np.errstate(divide="ignore"):
            log_tokens = np.log10(np.maximum(self.class_tokens, 1))
            unseen = np.where(self.class_words > 0, np.log10(self.discount * np.maximum(self.class_words, 1)), 0.0)
        alone = np.arange(len(common.counts)) < FREQUENT_CLASSES
        log_share = np.where(alone, 0, np.log10(common.counts - self.discount) - log_tokens[common.classes]) if len(alone) else np.zeros(0)
        log_base = np.log10(common.counts + ADDED)
        rare_type = pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64()), ("unseen", pa.float64())]))

        def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            end = common.read(b"")[1][-1]
            for batch in source:
                rows = []
                for text in batch["_text"].to_pylist():
                    places, classes, rare = common.read(text)
                    known = places[places >= 0]
                    score = log_classes[_contexts(classes, end), classes].sum(dtype=float) + log_share[known].sum()
                    score -= log_tokens[classes[places < 0]].sum()
                    times = [{"word": w, "times": n, "unseen": unseen[_class_of_rare(w)]} for w, n in Counter(rare).items()]
                    rows.append((len(places), len(known), log_base[known].sum(), score, times))
                columns = list(zip(*rows)) or [[]] * 5
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), rare_type]
                keys = np.arange(batch.num_rows) + secrets.randbits(62)
                names = ["n_tokens", "n_common", "common_base", "common_score", "rare", "_row"]
                arrays = [*(pa.array(c, k) for c, k in zip(columns, kinds)), pa.array(keys)]
                yield pa.record_batch([*(batch[name] for name in keep), *arrays], [*keep, *names])

        rows = docs.select(*keep, F.col("text").cast("binary").alias("_text"))
        kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
        # Written once, so that a row's key stays the same wherever the table is read.
        read = written(
            rows.mapInArrow(
                batches,
                f"{kept}, n_tokens long, n_common long, common_base double, common_score double, "
                "rare array<struct<word binary, times long, unseen double>>, _row long",
            ),
            "scored-common-words",
        )
        rare = read.select("_row", F.inline("rare")).join(self.vocabulary, "word", "left")
        times = F.col("times")
        sums = rare.groupBy("_row").agg(
            F.sum(F.when(F.col("count").isNotNull(), times).otherwise(0)).alias("rare_known"),
            F.sum(times * F.log10(F.coalesce("count", F.lit(0)) + ADDED)).alias("rare_base"),
            F.sum(times * F.coalesce(F.log10(F.col("count") - self.discount), "unseen")).alias("rare_score"),
        )
        share = float(np.log10(self.tokens + ADDED * (self.words + 1)))
        return read.join(sums, "_row", "left").na.fill(0, ["rare_known", "rare_base", "rare_score"]).select(
            *keep,
            "n_tokens",
            (F.col("n_common") + F.col("rare_known")).alias("n_known"),
            (F.col("common_base") + F.col("rare_base") - F.col("n_tokens") * share).alias("base_score"),
            (F.col("common_score") + F.col("rare_score")).alias("score"),
        )


def fit(docs: DataFrame) -> LanguageModel:
    """A model of the ``text`` of all rows of ``docs``."""
    vocabulary = written(word_counts(docs), "vocabulary")
    short = vocabulary.where(F.octet_length("word") <= COMMON_WORD_BYTES)
    top = short.orderBy(F.desc("count"), "word").limit(COMMON_WORDS).toArrow()
    common = CommonWords(top["word"].to_pylist(), top["count"].to_pylist())
    counts = np.zeros(CLASSES**3)
    cells = class_counts(docs, common).toArrow()  # at most CLASSES ** 3 rows
    counts[cells["cell"].to_numpy()] = cells["count"].to_numpy()
    return LanguageModel(vocabulary, common, train(counts.reshape(-1, CLASSES)))


def run_language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document by a model of nine tenths of them, told apart by a checksum of the id."""
    docs = load(spark, data_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False)).alias("held_out")
    )
    model = fit(docs.where("not held_out"))
    scores = model.score(docs, ["doc_id", "held_out"])
    return scores.withColumn("train_tokens", F.lit(model.tokens).cast("long")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
