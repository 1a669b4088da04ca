"""All stages in a row, on documents with odd rows."""

import random

import pytest

import corpus_pipeline

WORDS = "committee tuesday library reading room garden music history river bridge open old new small quiet they we she asked wrote walked about near after before the a of and".split()


def story(seed, words=300):
    rng = random.Random(seed)
    sentences = [" ".join(rng.choices(WORDS, k=10)).capitalize() + "." for _ in range(words // 10)]
    return " ".join(sentences)


def made_documents():
    """Documents and secrets made up for the test."""
    texts = {
        1: story(1), 2: story(1), 3: story(3) + " Their password = q7Zp93kdLm2x was changed.", 4: None, 5: "", 6: "!! ## $$ buy buy buy",
        7: story(7, 3000), 8: story(7, 3000).replace("Committee", "Council", 1), 9: story(9, 20_000),
    }
    rows = [(i, text, None if i == 7 else "en", None if i == 8 else "web", None if text is None else len(text)) for i, text in texts.items()]
    return [*rows, (None, story(10), "en", "web", 1)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(made_documents(), "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i != 6), 0) for i in range(1, 10)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_every_stage_works_on_what_the_one_before_kept(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, folder)
        kept.write.parquet(f"{tmp_path}/{len(ids)}")
        docs = spark.read.parquet(f"{tmp_path}/{len(ids)}")
        ids[name] = sorted((r.doc_id for r in docs.collect()), key=str)
        if len(ids) < len(corpus_pipeline.STAGES):
            assert docs.columns == columns
        if len(ids) == 4:
            assert not any("q7Zp93kdLm2x" in r.text for r in docs.collect())
    good, exact, near, masked, packed = ids.values()
    assert not {4, 5, 6} & {*good} and {1, 2, 3, 7, 8, 9} <= {*good}
    assert len({1, 2} & {*exact}) == 1 and {*exact} < {*good}
    assert {3, 9} <= {*near} <= {*exact}
    assert near == masked == packed


def test_no_documents(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
