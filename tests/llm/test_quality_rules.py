"""Tests that text statistics are exact and each quality rule flags the defect it targets."""

import pytest

from tastemill.llm import queries
from tastemill.llm.quality_rules import Rule, apply_rules
from tests.llm.corpus import (
    assert_built_ins_only,
    documents,
    generate_text,
    split_words,
)
from tests.support import get_physical_plan, tuples


def test_counts_match_expected_values(spark):
    texts = ["a b c a b c d", "x x x x", "é #|\n\né #|\n é #|", "a b", None]
    counts_df = apply_rules(documents(spark, enumerate(texts))).orderBy("doc_id")
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assert tuples(counts_df.select(count_columns)) == [
        (7, 7, 0, 0, 6),
        (4, 4, 0, 0, 4),
        (6, 9, 6, 1, 6),
        (2, 2, 0, 0, 0),
        (0, 0, 0, 0, 0),
    ]


def test_each_rule_flags_its_violation(spark):
    clean = generate_text(1, 200)
    words = split_words(clean)
    lines = [" ".join(words[start : start + 10]) for start in range(0, 200, 10)]
    invalid_text_by_rule = {
        "too_short": generate_text(1, 49),
        "odd_word_length": clean + " " + "x" * 3000,
        "many_symbols": clean + " " + "#" * 21,
        "mostly_capitals": clean.upper(),
        "few_stop_words": " ".join(word + "x" for word in words),
        "repeated_words": " ".join(words * 2),
        "repeated_lines": "\n".join([*lines, *["Menu"] * 23]),
        "mostly_bullets": "\n".join(f"- {line}" for line in lines),
        "many_ellipses": "\n".join(f"{line}..." for line in lines),
    }
    docs = documents(
        spark, enumerate([clean, generate_text(1, 50), *invalid_text_by_rule.values()])
    )
    actual = tuples(apply_rules(docs).orderBy("doc_id").select("broken_rules", "kept"))
    assert actual == [
        ([], True),
        ([], True),
        *(([name], False) for name in invalid_text_by_rule),
    ]


def test_custom_rules(spark):
    docs = documents(spark, enumerate(["one two", "one two three", ""]))
    rules = [
        Rule("long", "n_words", most=2),
        Rule("plain", "n_symbols", "n_words", most=0),
    ]
    assert tuples(apply_rules(docs, rules).where("kept").select("doc_id")) == [
        (0,),
        (2,),
    ]
    assert apply_rules(docs, []).where("kept").count() == 3
    with pytest.raises(ValueError, match="n_vowels"):
        Rule("vowels", "n_vowels")


def test_plan_has_no_udfs_shuffles_or_explodes(spark, small_dir):
    result = apply_rules(spark.read.parquet(f"{small_dir}/documents.parquet"))
    assert_built_ins_only(result)
    assert "Exchange" not in get_physical_plan(
        result
    ) and "Generate" not in get_physical_plan(result)


def test_rules_agree_with_quality_labels(spark, medium_dir):
    result = queries.judge_by_rules(spark, medium_dir).where("n_words >= 50")
    labelled = result.join(queries.read_labels(spark, medium_dir), "doc_id").collect()
    assert (
        sum(row.kept == bool(row.quality) for row in labelled)
        >= 0.99 * len(labelled)
        > 300
    )
