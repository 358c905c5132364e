"""Training and ranking over many movies limit shuffle volume without changing the results."""

import numpy as np
import pytest
from pyspark.sql.functions import length, lit

from tastemill.operators import factorization, top_scores
from tastemill.operators.rating_tiles import RatingTiles
from tastemill.session import session_settings
from tastemill.settings import ModelSettings
from tastemill.sources import key_filter
from tests.support import assert_same_rows, tuples


def vectors(spark, num_rows, id_col):
    return spark.range(num_rows).selectExpr(
        f"id {id_col}", "array(float(id + 1)) factors"
    )


@pytest.mark.usefixtures("either_join")
def test_large_partial_sums_are_downcast_unless_ratings_are_extreme(spark, monkeypatch):
    typical_ratings = spark.range(600).selectExpr(
        "id DIV 6 user_id", "id % 7 movie_id", "id % 5 + 1D rating"
    )
    ratings = typical_ratings.union(
        spark.createDataFrame([(-1, -1, 1e12)], typical_ratings.schema)
    )

    def compute_sizes_and_factors(tiles):
        solver = factorization.Factorization(tiles, ModelSettings(rank=4))
        sizes = dict(tuples(solver.tile_sums().select("id", length("sums"))))
        return sizes, [
            row[2] for row in sorted(tuples(solver.iterate_until(2).movies()))
        ]

    with RatingTiles(ratings) as tiles:
        full_sizes, expected = compute_sizes_and_factors(tiles)
        monkeypatch.setattr(factorization, "MOST_UNROUNDED_BYTES", 0)
        sizes, actual = compute_sizes_and_factors(tiles)
    assert sizes == {
        movie_id: size if movie_id < 0 else size / 2
        for movie_id, size in full_sizes.items()
    }
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-6)


def test_target_replication_does_not_grow_with_shuffle_partitions(spark, monkeypatch):
    replicas = []

    def capture_replicas(*args, original=top_scores.shelf_copies):
        replicas.append(original(*args))
        return replicas[-1]

    monkeypatch.setattr(top_scores, "shelf_copies", capture_replicas)
    monkeypatch.setattr(top_scores, "QUERIES_PER_PART", 2)
    targets = vectors(spark, 500, "target_id").withColumn("priority", lit(0))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "100"}):
        ranked = top_scores.top_scores(
            vectors(spark, 800, "query_id"), targets, None, 1
        )
    assert replicas[0].count() <= 500 * spark.sparkContext.defaultParallelism
    assert_same_rows(
        ranked,
        [(query_id, "top", 1, 499, 500.0 * (query_id + 1)) for query_id in range(800)],
    )


def test_exclusions_for_unknown_queries_are_filtered_before_shuffle(spark, monkeypatch):
    exclusion_counts = []

    def capture_exclusion_count(
        queries, targets, excluded, *args, original=top_scores._rank_tiles, **kwargs
    ):
        exclusion_counts.append(excluded.count())
        return original(queries, targets, excluded, *args, **kwargs)

    monkeypatch.setattr(top_scores, "_rank_tiles", capture_exclusion_count)
    monkeypatch.setattr(key_filter, "LEAST_FILTERED_BYTES", 0)
    targets = vectors(spark, 3, "target_id").withColumn("priority", lit(0))
    excluded = spark.range(10_000).selectExpr("id query_id", "2L target_id")
    ranked = top_scores.top_scores(
        vectors(spark, 100, "query_id"), targets, excluded, 1
    )
    assert_same_rows(
        ranked,
        [(query_id, "top", 1, 1, 2.0 * (query_id + 1)) for query_id in range(100)],
    )
    assert exclusion_counts[0] < 500
