"""Quality rules: heuristic counts, and a likelihood ratio against documents known to be good.

Each text gives two series: its lower-cased words, where a repeat of the word before is marked as
such, and the gaps of punctuation and blanks between them.  Words, pairs of neighbouring words and
gaps are hashed into buckets.  Bucket frequencies in
trusted documents and in the whole corpus form two multinomials, and a document's score is the
mean log ratio of the two over its n-grams: near zero or above for text like the trusted
documents, far below for symbol noise, lists, repetitions and the vocabulary of spam.  A bucket
too rare to be expected in the trusted documents counts for nothing either way, so text in words
they never used is judged by its gaps.

Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.written import written
from tidemark.operators.once import computed_once
from tidemark.sources.tables import load

BUCKETS = 20480
#: A document is rejected below this mean log ratio, in nats for each n-gram.
LEAST_RATIO = -0.25
#: Labelled good documents (those with the lowest ids) that make up the trusted multinomial.
TRUSTED_DOCUMENTS = 50_000
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW = 5

_GAP = r"[\x20\x09-\x0D]+"
_WORD_CHARACTER = r"\p{L}\p{M}\p{N}"
_BLANKS = " \t\n\x0b\f\r"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _let(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(_BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _GAP))


def _duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_BLANKS)) != "")
    return _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def _repeated_words(words: Column) -> Column:
    """Words inside a window of ``WINDOW`` words that occurs twice or more; each word counts once."""

    def hashed_windows(hashes: Column) -> Column:
        # One slice for all windows: a slice of its own for each would copy the whole array each time.
        others = lambda at: [F.get(hashes, at + n) for n in range(WINDOW - 1)]
        return F.transform(F.slice(hashes, WINDOW, F.size(hashes)), lambda last, at: F.xxhash64(*others(at), last))

    windows = _let(F.transform(words, lambda word: F.xxhash64(word)), hashed_windows)

    def covered(found: Column) -> Column:
        # Equal windows stand side by side once sorted.  Their places, in order, cover up to
        # WINDOW words each, less what the place before covers already.
        placed = F.sort_array(F.transform(found, lambda window, at: F.struct(window.alias("window"), at.alias("at"))))
        same = lambda row, other: F.coalesce(row["window"] == other["window"], F.lit(False))
        twice = lambda rows: F.filter(rows, lambda row, n: same(row, F.get(rows, n - 1)) | same(row, F.get(rows, n + 1)))
        places = F.sort_array(F.transform(_let(placed, twice), lambda row: row["at"]))
        start = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last"))
        step = lambda sofar, at: F.struct(
            (sofar["words"] + F.least(F.lit(WINDOW), at - sofar["last"])).alias("words"), at.alias("last")
        )
        return F.aggregate(places, start, step, lambda sofar: sofar["words"])

    repeated = _let(windows, lambda found: F.when(F.size(F.array_distinct(found)) < F.size(found), covered(found)).otherwise(0))
    return F.when(F.size(words) > WINDOW, repeated).otherwise(0)


def _grams(text: Column) -> Column:
    """Buckets of lower-cased words, gaps and pairs of words.  An empty word stands for an edge next to a gap."""
    bucket = lambda *parts: F.pmod(F.xxhash64(*parts), F.lit(BUCKETS)).cast("int")
    marked = lambda words: F.transform(words, lambda word, at: F.when(word == F.get(words, at - 1), "=").otherwise(word))
    words = _let(F.split(F.lower(text), f"[^{_WORD_CHARACTER}]+"), marked)
    gaps = F.split(text, f"[{_WORD_CHARACTER}]+")
    return _let(
        words,
        lambda found: F.concat(
            F.transform(F.concat(found, gaps), lambda one: bucket(one)),
            F.transform(F.slice(found, 2, F.greatest(F.size(found), F.lit(1))), lambda two, at: bucket(F.get(found, at), two)),
        ),
    )


def measured(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``docs``, the heuristic counts, and ``grams``.  A null text has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    read = computed_once(docs, keep, {"_text": text, "_words": _words(text)})
    words = F.col("_words")
    counts = {
        "n_words": F.size(words),
        "word_chars": F.char_length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(F.col("_text"), F.lit("[#*$%&|<>]")),
        "n_dup_lines": _duplicate_lines(F.col("_text")),
        "n_repeat_words": _repeated_words(words),
    }
    counts = {name: count.cast("long") for name, count in counts.items()}
    return computed_once(read, keep, {**counts, "grams": _grams(F.col("_text"))})


def trusted_ids(labels: DataFrame, most: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """``doc_id`` of up to ``most`` documents labelled as good."""
    good = labels.where((F.col("quality") == 1) & F.col("doc_id").isNotNull())
    return good.select(F.col("doc_id").cast("long").alias("doc_id")).distinct().orderBy("doc_id").limit(most)


def gram_ratios(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row with ``ratios``: by bucket, the log of its count in trusted documents over the count expected.

    ``docs`` is the whole corpus (``doc_id``, ``text``).  Expected is what the trusted documents
    would hold if they were like the corpus; one is added to both counts, so buckets without
    evidence come out near 0, and with no trusted document all do.  ``trusted`` is broadcast, so
    bound it as :func:`trusted_ids` does.
    """
    known = F.broadcast(trusted.withColumn("trusted", F.lit(1)))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    counts = (
        texts.join(known, "doc_id", "left").select("trusted", F.explode(_grams(F.col("text"))).alias("bucket"))
        .groupBy("bucket").agg(F.count("*").alias("all"), F.count("trusted").alias("good"))
    )
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    rows = every.join(counts, "bucket", "left").na.fill(0).select(F.struct("bucket", "good", "all").alias("row"))
    listed = rows.agg(F.sort_array(F.collect_list("row")).alias("rows"), F.sum("row.good").alias("good"), F.sum("row.all").alias("all"))
    expected = lambda row: row["all"] * F.col("good") / F.greatest(F.col("all"), F.lit(1))
    return listed.select(F.transform("rows", lambda row: F.log((row["good"] + 1) / (expected(row) + 1))).alias("ratios"))


def judged(measures: DataFrame, ratios: DataFrame) -> DataFrame:
    """``measures`` with ``base_failed``, ``score`` and ``kept`` in place of ``grams``."""
    total = F.aggregate("grams", F.lit(0.0), lambda sofar, bucket: sofar + F.get(F.col("_ratios"), bucket))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    scored = measures.withColumn("_ratios", ratios.scalar()).withColumn("score", F.try_divide(total, F.size("grams")))
    return (
        scored.withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= LEAST_RATIO))
        .drop("grams", "_ratios")
    )


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the heuristics and score like trusted text, with all their columns.

    Null and empty texts go, as they have too few words; repeated rows are judged alike, and an
    empty table stays empty.
    """
    ratios = written(gram_ratios(docs, trusted_ids(labels)), "gram-ratios")
    rows = docs.select(F.struct("*").alias("_row"), "text")
    return judged(measured(rows, ["_row"]), ratios).where("kept").select("_row.*")


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heuristic counts and verdict for every document; labelled documents are the trusted ones."""
    docs = load(spark, data_dir, "documents")
    ratios = written(gram_ratios(docs, trusted_ids(load(spark, data_dir, "labels"))), "gram-ratios")
    return judged(measured(docs, ["doc_id"]), ratios).select("doc_id", *_COUNTS, "base_failed", "kept", "score")
