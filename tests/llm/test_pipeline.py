"""Tests that each pipeline stage is applied and clean documents are retained."""

from collections import Counter

import pytest

import corpus_pipeline
from tastemill.sources.scratch import materialize
from tests.llm.conftest import CONFLICTING_COLUMNS
from tests.llm.corpus import documents, edited, generate_text, write_corpus
from tests.support import tuples

STAGES = dict(corpus_pipeline.STAGES)


def ids(docs):
    return sorted(doc_id for (doc_id,) in tuples(docs.select("doc_id")))


def test_pipeline_applies_stages_in_order(spark, tmp_path):
    languages, sources = ["en", "de"] * 30, "abccc"
    clean = [
        (n, generate_text(n, 200, lang), lang, sources[n % 5])
        for n, lang in enumerate(languages)
    ]
    # The low-quality documents are deliberately corrupted for this test.
    low_quality = [
        (100 + n, generate_text(-n).upper().replace(" ", "!! "), "en", "a")
        for n in range(30)
    ]
    duplicates = [
        (200, clean[0][1], "en", "a"),
        (201, edited(clean[1][1], 2, 0), "de", "b"),
    ]
    labels = [*((n, 1) for n in range(40)), *((100 + n, 0) for n in range(20))]
    data_dir = write_corpus(tmp_path, clean + low_quality + duplicates, labels)

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    ids_by_stage = {}
    for name, stage in STAGES.items():
        docs = materialize(stage(spark, docs, data_dir))
        ids_by_stage[name] = ids(docs)
    assert (
        ids_by_stage["quality_classifier"]
        == ids_by_stage["language_id"]
        == [*range(60), 200, 201]
    )
    assert ids_by_stage["jaccard_join"] == list(range(60))
    assert Counter(sources[n % 5] for n in ids_by_stage["source_mixing"]) == {
        "a": 24,
        "b": 24,
        "c": 42,
    }
    assert ids(docs.where("start = 0")) == ids_by_stage["source_mixing"]
    assert sorted(tuples(corpus_pipeline.run(spark, data_dir))) == sorted(tuples(docs))


def test_filters_out_unknown_languages(spark):
    labelled = [(n, generate_text(n), "en") for n in range(20)]
    unlabelled = [
        (20, generate_text(20)),
        (21, "Это совсем другой язык"),
        (22, "12345"),
        (23, None),
    ]
    assert ids(
        STAGES["language_id"](spark, documents(spark, labelled + unlabelled), "")
    ) == [*range(21)]
    assert ids(STAGES["language_id"](spark, documents(spark, unlabelled), "")) == [
        20,
        21,
        22,
        23,
    ]


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_stage_returns_subset_of_input(spark, unruly_corpus, name):
    docs = spark.read.parquet(f"{unruly_corpus}/documents.parquet")
    result = STAGES[name](spark, docs, unruly_corpus)
    assert result.dtypes == docs.dtypes and set(CONFLICTING_COLUMNS) < set(
        result.columns
    )
    assert set() < set(tuples(result)) <= set(tuples(docs))


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
