"""Each stage on odd rows: nulls, repeated rows and clashing columns. All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, dropped_id long, counts string, row string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    made = [" ".join(rng.choices(words, k=80)) for _ in range(60)]
    made[10] = made[9]
    made[11] = made[9] + " more"
    rows = [(i, text, "en" if i % 5 else None, f"s{i % 2}", len(text), i, "x", "y") for i, text in enumerate(made)]
    odd = [(100, None, "en", "s0", None, 1, "x", "y"), (101, "", None, None, 0, 1, "x", "y"), rows[0], rows[9]]
    return spark.createDataFrame(rows + odd, SCHEMA)


def test_quality_keeps_clean_documents(spark, docs):
    kept = corpus_pipeline.quality_rules(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(60))


def test_one_document_of_each_group_stays(spark, docs):
    kept = corpus_pipeline.near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    ids = sorted(r.doc_id for r in kept.collect() if r.doc_id < 100)
    assert ids == [i for i in range(60) if i not in (10, 11)]


@pytest.mark.parametrize("stage", [corpus_pipeline.secrets, corpus_pipeline.mixing])
def test_later_stages_keep_columns_and_texts(spark, docs, stage):
    kept = stage(spark, docs, "")
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert kept.columns == docs.columns
    assert all(texts[r.doc_id] == r.text for r in kept.collect())


def test_packing_takes_every_row_once(spark, docs):
    pieces = corpus_pipeline.packing(spark, docs, "").collect()
    assert sum(piece.start == 0 for piece in pieces) == docs.count()
