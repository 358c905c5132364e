"""Tests that all jobs and operators handle edge cases, empty input and column name collisions."""

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tastemill.llm import language_id, quality_classifier, queries
from tastemill.llm.quality_rules import apply_rules
from tastemill.llm.sharding import shuffle_into_shards
from tastemill.llm.spans import tokenizer_path
from tastemill.llm.spot_signatures import with_fingerprints
from tastemill.llm.token_counts import count_tokens
from tests.llm.corpus import documents, odd_rows, unruly_rows, write_corpus
from tests.support import assert_same_rows, sql_definition, tuples

EXPECTED_LEADING_COLUMNS = {
    queries.judge_by_rules: "n_words bigint, word_chars bigint, n_symbols bigint",
    queries.pack_documents: "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint",
    queries.fingerprint_documents: "n_chars bigint, edited_sha256 string, fingerprint string",
    queries.count_document_tokens: "n_bytes bigint, n_tokens bigint, over_limit boolean",
    queries.identify_document_languages: "held_out boolean, lang_pred string, score double",
    queries.mix_documents: "size bigint, source_size bigint, target double, taken bigint",
    queries.score_document_quality: "held_out boolean, score double, predicted int",
    queries.shard_documents: "size bigint, text_crc32 bigint, law string, shard int, slot bigint",
    queries.group_near_duplicates: "n_shingles bigint, component_id bigint",
}


@pytest.mark.parametrize("job", queries.JOBS)
def test_every_id_gets_a_result_without_nulls(spark, unruly_corpus, job):
    result = job(spark, unruly_corpus)
    schema_ddl = ", ".join(map(" ".join, result.dtypes))
    assert schema_ddl.startswith(f"doc_id bigint, {EXPECTED_LEADING_COLUMNS[job]}")
    rows = tuples(result.drop("grown_shard"))
    assert {row[0] for row in rows} == {row[0] for row in unruly_rows()}
    assert all(None not in row for row in rows if row[0] is not None)


@pytest.mark.parametrize("job", queries.JOBS)
def test_empty_corpus_returns_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("job", list(filter(sql_definition, queries.JOBS)))
def test_matches_reference_sql(spark, tmp_path, medium_dir, job):
    for data_dir in (medium_dir, write_corpus(tmp_path, odd_rows())):
        connection = duckdb.connect()
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        actual = job(spark, data_dir).toArrow()
        expected = pa.table(connection.sql(sql_definition(job)))
        assert actual.schema.names == expected.schema.names
        assert actual.schema.types == expected.schema.types
        assert_same_rows(actual, expected)


def test_operators_overwrite_conflicting_columns_and_preserve_others(spark):
    base_df = documents(spark, [(1, "some words", "en", "web")]).withColumn(
        "quality", lit(1)
    )
    profiles = language_id.learn_profiles(base_df)
    model = quality_classifier.fit_classifier(base_df, base_df)
    operators = {
        "kept": apply_rules,
        "fingerprint": with_fingerprints,
        "n_tokens": lambda docs: count_tokens(
            docs, tokenizer_path(queries.COUNTING_TOKENIZER)
        ),
        "lang_pred": lambda docs: language_id.identify_languages(docs, profiles),
        "copies": queries.planned_mix,
        "score": lambda docs: quality_classifier.score_quality(docs, model),
        "slot": lambda docs: shuffle_into_shards(docs, 2),
    }
    passthrough_columns = ["row", "added", "draw", "name", "count", "_salt", "a.b c"]
    for output_column, operator in operators.items():
        extra_columns = (
            lit("mine").alias(name)
            for name in [*passthrough_columns, output_column.upper()]
        )
        result = operator(base_df.select("*", *extra_columns))
        row = result.first().asDict()
        assert len({name.lower() for name in row}) == len(result.columns)
        assert row[output_column] != "mine" and all(
            row[name] == "mine" for name in passthrough_columns
        )
