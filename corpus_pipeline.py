"""From raw documents to training batches, one written stage after another.

Documents of low quality go, then exact copies, then near copies; secrets are masked in what is
left, and the rest is packed into batches.  Each stage reads what the one before it wrote, so a
run that lost executors repeats part of one stage, not the pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import exact_dedup, packing, quality_rules, secrets, simhash
from tidemark.llm.written import written
from tidemark.sources.tables import load


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with the labelled documents of ``sf_dir`` as the trusted ones."""
    return quality_rules.good_documents(docs, load(spark, sf_dir, "labels"))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every exact text."""
    return exact_dedup.without_copies(docs, exact_dedup.new_index(spark))


def distinct_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every near-copy group."""
    return simhash.without_near_copies(docs)


def masked_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secret values masked."""
    return secrets.without_secrets(docs)


def training_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training batch of every document."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality rules", good_quality),
    ("exact dedup", distinct_texts),
    ("near dedup", distinct_content),
    ("secret masking", masked_secrets),
    ("packing", training_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir`` and return the batches."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
