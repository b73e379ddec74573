"""Languages of texts that the model has not seen."""

from __future__ import annotations

import numpy as np
import pytest

from skyframe.llm.language_id import identify_languages, train_language_model


@pytest.fixture(scope="module")
def labelled(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")


def test_held_out_accuracy(labelled):
    model = train_language_model(labelled.filter("doc_id % 3 != 0"))
    found = identify_languages(labelled.filter("doc_id % 3 = 0"), model).filter("lang_pred != 'und'")
    right, total = found.selectExpr("count_if(lang = lang_pred)", "count(*)").first()
    assert total > 200 and right / total > 0.97


def test_small_samples_still_learn(labelled):
    model = train_language_model(labelled, texts_per_language=30)
    right, total = identify_languages(labelled, model).selectExpr("count_if(lang = lang_pred)", "count(*)").first()
    assert right / total > 0.93


def test_copies_count_once(spark, labelled):
    copied = labelled.filter("lang = 'en'").orderBy("doc_id").limit(3).crossJoin(spark.range(500)).select(*labelled.columns)
    alone, among_copies = (train_language_model(t, texts_per_language=30) for t in (labelled, labelled.unionByName(copied)))
    assert alone.languages == among_copies.languages
    for ours, theirs in zip(alone.grams + alone.bits, among_copies.grams + among_copies.bits):
        assert np.array_equal(ours, theirs)


def test_awkward_rows(awkward, no_documents, labelled):
    model = train_language_model(awkward)
    found = identify_languages(awkward, model)
    assert set(found.columns) == {*awkward.columns, "lang_pred", "bits_per_byte"}
    for row in found.collect():
        assert 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (not any(c.isalpha() for c in row.text or ""))
    assert identify_languages(no_documents, model).count() == 0
    with pytest.raises(ValueError):
        train_language_model(no_documents)
