"""Tests that movie co-occurrence counts are accumulated one batch of users at a time."""

import pyarrow as pa

from tastemill.operators import audiences
from tastemill.plans.model_free import co_liked_recommendations
from tastemill.session import session_settings
from tests.support import assert_matches_sql, assert_same_rows


def test_releases_processed_batches_and_counts_movies_first_seen_later():
    memory_ratios = []
    baseline_bytes = pa.total_allocated_bytes()

    def generate_batches():
        for movies in [[5, 9]] * 20 + [[7, 5, 1]] * 10:
            movie_lists = pa.array([movies] * 5000)
            memory_ratios.append(
                (pa.total_allocated_bytes() - baseline_bytes) / movie_lists.nbytes
            )
            yield pa.record_batch({"left": movie_lists, "right": movie_lists})

    counts = pa.Table.from_batches(
        audiences._count_tile_cooccurrence((0, 0, 0), generate_batches())
    )
    late_pair_counts = [
        (*pair, 50_000) for pair in [(1, 1), (1, 5), (1, 7), (5, 7), (7, 7)]
    ]
    assert_same_rows(
        counts, [(5, 5, 150_000), (5, 9, 100_000), (9, 9, 100_000), *late_pair_counts]
    )
    assert max(memory_ratios) < 5


def test_co_like_counts_are_exact_across_batches_and_blocks(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(audiences, "MOVIES_PER_BLOCK", 40)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        result = co_liked_recommendations(spark, odd_dir)
    assert_matches_sql(result, co_liked_recommendations, odd_dir)
