"""Shuffle volume per iteration scales with the number of cores, not the number of ratings."""

import pytest

from tastemill.operators import factorization, rating_tiles
from tastemill.plans.recommendation import recommend_for_all_raters
from tastemill.settings import ModelSettings
from tests.support import assert_same_rows, write_tables

SETTINGS = ModelSettings(rank=2, iterations=1)


@pytest.fixture
def cores(spark):
    return spark.sparkContext.defaultParallelism


@pytest.fixture
def rows_sent(monkeypatch):
    """Force many small tiles and record the number of partial-sum rows shuffled per iteration."""
    counts = []

    def capture_row_count(movies, sums, num_tasks, original=factorization._with_totals):
        counts.append(sums.count())
        return original(movies, sums, num_tasks)

    monkeypatch.setattr(rating_tiles, "MOST_LINKS_PER_TILE", 30)
    monkeypatch.setattr(factorization, "_with_totals", capture_row_count)
    return counts


@pytest.mark.usefixtures("either_join")
def test_fit_shuffles_at_most_one_row_per_movie_per_core(spark, cores, rows_sent):
    ratings = spark.range(90 * cores).selectExpr(
        "id DIV 3 user_id", "id % 3 movie_id", "4D rating"
    )
    movies = factorization.fit_movies(ratings, SETTINGS)
    assert_same_rows(
        movies.drop("factors"), [(movie_id, 30 * cores) for movie_id in range(3)]
    )
    assert max(rows_sent) <= 3 * cores


def test_recommends_for_all_raters_with_bounded_shuffle(
    spark, tmp_path, cores, rows_sent
):
    user_ids = range(45 * cores)
    ratings = [
        (user_id, (user_id + offset) % 3, 4.0)
        for user_id in user_ids
        for offset in (1, 2)
    ]
    data_dir = write_tables(tmp_path, ratings=ratings)
    recommendations = recommend_for_all_raters(
        spark, data_dir, active_over=1, settings=SETTINGS
    )
    assert_same_rows(
        recommendations.drop("score"),
        [(user_id, 1, user_id % 3) for user_id in user_ids],
    )
    assert max(rows_sent) <= 3 * cores
