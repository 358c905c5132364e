"""Tests that the fast paths for few or popular movies match the reference formulas."""

import tracemalloc

import numpy as np
import pytest

from tastemill.functions import least_squares
from tastemill.functions.least_squares import Tile, movie_sums, solve_users


@pytest.mark.parametrize(("few_movies", "popular_share"), [(0, 2), (99, 0.5), (99, 0)])
def test_all_code_paths_give_the_same_factors_and_sums(
    monkeypatch, few_movies, popular_share
):
    monkeypatch.setattr(least_squares, "FEW_MOVIES", few_movies)
    monkeypatch.setattr(least_squares, "POPULAR_SHARE", popular_share)
    rng = np.random.default_rng(0)
    weights = rng.integers(1, 4, (2500, 30)) * (
        rng.random((2500, 30)) < np.linspace(0.02, 1, 30)
    )
    ratings = rng.uniform(0.5, 5, weights.shape)
    movies = rng.normal(size=(30, 16))
    indices = np.nonzero(weights)
    tile = Tile(
        np.arange(2500), np.arange(30), *indices, ratings[indices], weights[indices]
    )

    users = solve_users(tile, movies, 0.1)
    errors = ratings - users @ movies.T
    ridge = 0.1 * weights.sum(axis=1, keepdims=True)
    np.testing.assert_allclose((weights * errors) @ movies, ridge * users, atol=1e-9)

    sums_of_squares = weights.T @ np.vecdot(users, users), (weights * errors**2).sum(
        axis=0
    )
    expected = (
        (weights * errors).T @ users,
        weights.T @ users,
        *sums_of_squares,
        weights.sum(axis=0),
    )
    np.testing.assert_allclose(
        movie_sums(tile, users, movies), np.column_stack(expected)
    )


def test_popular_movie_does_not_copy_user_factors_per_rating():
    users = np.ones((20_000, 100))
    ids = np.arange(20_000)
    ones = np.ones(20_000, np.int64)
    tile = Tile(ids, np.arange(1), ids, 0 * ones, 4.0 * ones, ones)
    tracemalloc.start()
    try:
        movie_sums(tile, users, np.ones((1, 100)))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < users.nbytes / 4
