"""Test per-source budget allocation and that histogram thresholds match a sort-based reference."""

from itertools import accumulate

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from tastemill.llm import mixing
from tastemill.llm.mixing import cycled_weights, plan_mix, apply_mix_plan
from tests.llm.corpus import documents, unruly_rows, split_words
from tests.support import assert_same_rows, get_physical_plan, tuples


def weights(spark, **weights_by_source):
    return spark.createDataFrame(
        list(weights_by_source.items()), "source STRING, weight INT"
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed corpus in which half of the documents come from one source."""
    return documents(
        spark, [(n, "w " * (n % 23), None, "aabc"[n % 4]) for n in range(2000)]
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["Z", "a", "é", "\uffff", "😀", None]
    docs = documents(spark, [(0, "", None, source) for source in reversed(sources * 2)])
    assert_same_rows(cycled_weights(docs, (5, 2, 1)), zip(sources, [5.0, 2.0, 1.0] * 2))


def test_redistributes_excess_until_no_source_exceeds_epoch_cap(spark):
    sizes = {"a": 10, "b": 50, None: 100, "c": 0}
    docs = documents(
        spark, [(0, "w " * size, None, source) for source, size in sizes.items()]
    )
    weights = spark.createDataFrame(
        list(zip(sizes, (5, 2, 1, 9))), "source STRING, weight INT"
    )
    mix_plan = plan_mix(docs, weights, budget_share=1.5, most_epochs=2)
    assert_same_rows(
        mix_plan.select("source", "source_size", "target", "copies"),
        [
            ("a", 10, 20.0, 2),
            ("b", 50, 100.0, 2),
            (None, 100, 120.0, 1),
            ("c", 0, 0.0, 0),
        ],
    )


@pytest.mark.usefixtures("either_join")
def test_selection_matches_optimal_sorted_prefix(spark, skewed, monkeypatch):
    monkeypatch.setattr(mixing, "BITS_PER_HISTOGRAM", 4)
    mix_plan = plan_mix(
        skewed, weights(spark, a=1, b=2, c=2), budget_share=0.8, most_epochs=2
    )
    sampling_hash = shiftrightunsigned(xxhash64(lit(0), "doc_id", "text"), 4)
    rows = mix_plan.orderBy(sampling_hash).collect()
    for source in "abc":
        source_rows = [row for row in rows if row.source == source and row.size]
        epochs, remainder = divmod(source_rows[0].target, source_rows[0].source_size)
        prefix_sums = list(accumulate((row.size for row in source_rows), initial=0))
        best_count = min(
            range(len(prefix_sums)),
            key=lambda count: (abs(prefix_sums[count] - round(remainder)), -count),
        )
        assert [row.copies for row in source_rows] == [
            epochs + (i < best_count) for i in range(len(source_rows))
        ]


def test_larger_budget_selects_superset_without_sorting(spark, skewed):
    plans = [
        plan_mix(skewed, weights(spark, a=1, b=1), budget_share=share)
        for share in (0.1, 0.3)
    ]
    small_sample, large_sample = (
        set(tuples(apply_mix_plan(plan).select("doc_id", "source"))) for plan in plans
    )
    assert small_sample < large_sample and {source for _, source in large_sample} == {
        "a",
        "b",
    }
    assert "Sort" not in get_physical_plan(plans[0])


def test_dirty_rows_with_budget_exceeding_all_epoch_caps(spark):
    docs = documents(spark, unruly_rows())
    mix_plan = plan_mix(docs, cycled_weights(docs, [1]), budget_share=5, most_epochs=2)
    expected = [(*row, len(split_words(row[1]))) for row in unruly_rows()] * 2
    assert_same_rows(apply_mix_plan(mix_plan).select(*docs.columns, "size"), expected)
