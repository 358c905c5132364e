"""Tests that the solver minimizes its loss and fits the same model under any partitioning."""

import re
from collections import Counter
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tastemill.operators import factorization, rating_tiles
from tastemill.operators.examples import rated_rows
from tastemill.operators.factorization import Factorization, fit, fold_in
from tastemill.operators.model import RatingModel, error_metrics
from tastemill.plans.training_data import load_train_test_split
from tastemill.session import session_settings
from tastemill.settings import ModelSettings, SplitSettings
from tastemill.sources.scratch import new_scratch_path, scratch_scope
from tastemill.sources.store import TableStore
from tastemill.sources.tables import read_table
from tests.support import assert_same_rows, get_physical_plan, tuples

SETTINGS = ModelSettings(rank=12, iterations=3)


@pytest.fixture(scope="module")
def ratings(spark, odd_dir):
    return rated_rows(read_table(spark, odd_dir, "ratings"))


@pytest.fixture(scope="module")
def model(ratings):
    return fit(ratings, SETTINGS)


def vectors(factors_df):
    return {row[0]: np.array(row[2]) for row in tuples(factors_df)}


def loss(rows, users, movies):
    terms = ((users[user], movies[movie], rating) for user, movie, rating in rows)
    return np.mean(
        [(rating - u @ v) ** 2 + 0.1 * (u @ u + v @ v) for u, v, rating in terms]
    )


def best_vectors(rows, fixed_factors):
    """Solve the regularized normal equations separately for each ID in the first column."""
    factors = {}
    for entity_id in {row[0] for row in rows}:
        x = np.array([fixed_factors[row[1]] for row in rows if row[0] == entity_id])
        y = np.array([row[2] for row in rows if row[0] == entity_id])
        factors[entity_id] = np.linalg.solve(
            x.T @ x + 0.1 * len(x) * np.eye(x.shape[1]), x.T @ y
        )
    return factors


def assert_close(actual, expected, tolerance=1e-3):
    assert actual.keys() == expected.keys()
    for key, vector in expected.items():
        np.testing.assert_allclose(actual[key], vector, atol=tolerance)


def test_user_factors_are_optimal_given_movie_factors(ratings, model):
    rows = tuples(ratings)
    assert_close(vectors(model.users), best_vectors(rows, vectors(model.movies)))
    counts = Counter(key for row in rows for key in zip(("user", "movie"), row))
    assert_same_rows(
        model.factors().drop("factors"), [(*key, n) for key, n in counts.items()]
    )


def test_loss_converges_to_exact_als_loss(ratings):
    rows = tuples(ratings)
    solver = Factorization(rating_tiles.RatingTiles(ratings), SETTINGS)
    models = [
        solver.iterate_until(iteration).model() for iteration in (1, 2, 3, 10, 30)
    ]
    losses = [
        loss(rows, vectors(model.users), vectors(model.movies)) for model in models
    ]
    assert losses == sorted(losses, reverse=True)

    movies = vectors(models[0].movies)
    for _ in range(30):
        users = best_vectors(rows, movies)
        movies = best_vectors([(m, u, rating) for u, m, rating in rows], users)
    assert losses[-1] < 1.005 * loss(rows, users, movies)


def test_held_out_rmse_is_comparable_to_mllib(spark, medium_dir):
    train, test = load_train_test_split(spark, medium_dir, SplitSettings())
    scores = fit(train, ModelSettings(rank=10, iterations=15)).score(test)
    int32_ids = {"user": F.hash("user_id"), "item": F.hash("movie_id")}
    als = ALS(rank=10, maxIter=15, regParam=0.1, seed=1, coldStartStrategy="drop")
    mllib_scores = als.fit(train.withColumns(int32_ids)).transform(
        test.withColumns(int32_ids)
    )
    mllib_rmse = mllib_scores.agg(*error_metrics(col("prediction"))).first().rmse
    assert scores.agg(*error_metrics()).first().rmse < 1.01 * mllib_rmse


@pytest.mark.usefixtures("either_join")
def test_many_tiles_and_shuffled_sums_give_the_same_model(
    spark, ratings, model, monkeypatch
):
    monkeypatch.setattr(rating_tiles, "MOST_LINKS_PER_TILE", 130)
    monkeypatch.setattr(factorization, "MOST_COLLECTED_BYTES", 0)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        tiled_model = fit(ratings, SETTINGS)
    assert_close(vectors(tiled_model.movies), vectors(model.movies))
    assert_close(vectors(tiled_model.users), vectors(model.users))


def test_warm_start_resumes_training(ratings, model):
    resumed_model = fit(ratings, replace(SETTINGS, iterations=2), start=model)
    reference_model = fit(ratings, replace(SETTINGS, iterations=5))
    assert_close(vectors(resumed_model.movies), vectors(reference_model.movies))


def test_hot_user_is_sharded_and_gets_optimal_factors(spark, monkeypatch):
    monkeypatch.setattr(rating_tiles, "MOST_LINKS_PER_TILE", 2000)
    monkeypatch.setattr(rating_tiles, "LINKS_PER_USER_SHARD", 1000)
    rng = np.random.default_rng(0)
    movies = dict(enumerate(rng.normal(size=(6000, 5))))
    rows = [(1, m, float(v.sum() + rng.normal())) for m, v in movies.items()] + [
        (2, 0, 3.0)
    ]
    rows += [(1, 7, 5.0)] * 3000
    ratings = spark.createDataFrame(
        rows, "user_id BIGINT, movie_id BIGINT, rating DOUBLE"
    )
    movie_factors_df = spark.createDataFrame(
        [(m, v.tolist()) for m, v in movies.items()],
        "movie_id BIGINT, factors ARRAY<FLOAT>",
    )
    assert tuples(rating_tiles.RatingTiles(ratings).sharded_users) == [(1, 6000)]
    users = fold_in(ratings, movie_factors_df, 0.1)
    assert_same_rows(users.drop("factors"), [(1, 9000), (2, 1)])
    np.testing.assert_allclose(
        vectors(users)[1], best_vectors(rows, movies)[1], atol=1e-6
    )


@pytest.mark.usefixtures("either_join")
def test_small_shards_give_the_same_model(spark, ratings, monkeypatch):
    skewed_df = ratings.union(
        spark.createDataFrame([(9, 4, 5.0)] * 500, ratings.schema)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        unsharded = fit(skewed_df, SETTINGS)
    monkeypatch.setattr(rating_tiles, "LINKS_PER_USER_SHARD", 5)
    sharded = fit(skewed_df, SETTINGS)
    assert_close(vectors(sharded.movies), vectors(unsharded.movies), 1e-5)
    assert_close(vectors(sharded.users), vectors(unsharded.users), 1e-5)
    assert_same_rows(sharded.users.drop("factors"), unsharded.users.drop("factors"))


@pytest.mark.usefixtures("no_broadcast")
def test_iterations_do_not_shuffle_ratings_or_leak_scratch_tables(spark, ratings):
    with scratch_scope(spark), rating_tiles.RatingTiles(ratings) as tiles:
        scratch_dir = Path(urlparse(new_scratch_path(spark)).path).parent
        solver = Factorization(tiles, SETTINGS).iterate_until(1)
        table_count = len(list(scratch_dir.iterdir()))
        sums_df = solver.iterate_until(4).tile_sums()
        assert len(list(scratch_dir.iterdir())) == table_count

        # Both the cogroup and the join read their left input from the cache without a shuffle.
        plan_tree = get_physical_plan(sums_df).split("\n\n")[0]
        for operator in ("FlatMapCoGroupsInArrow", "SortMergeJoin"):
            assert (
                "Exchange"
                not in re.search(f"(?s){operator}.*?InMemoryTableScan", plan_tree)[0]
            )


def test_extreme_ratings_are_fitted_unclipped_or_rejected(spark, ratings):
    def fit_with_outliers(value):
        outliers = [(9, 4, value), (-5, -5, -value), (-6, -6, 0.0)]
        df = ratings.union(spark.createDataFrame(outliers, ratings.schema))
        return fit(df, ModelSettings(iterations=8))

    model = fit_with_outliers(1e12)
    assert np.isfinite([row.factors for row in model.factors().collect()]).all()
    assert vectors(model.users)[-5] @ vectors(model.movies)[-5] == pytest.approx(
        -1e12, rel=1e-5
    )
    with pytest.raises(Exception, match="too large to be fitted"):
        fit_with_outliers(1e300)


def test_reloaded_model_scores_by_dot_product(spark, model, output_dir):
    model.save(TableStore(spark, output_dir))
    pairs = spark.createDataFrame(
        [(9, 4), (9, -77), (-77, 4), (-77, -77)], ["user_id", "movie_id"]
    )
    assert_same_rows(
        RatingModel.load(TableStore(spark, output_dir)).score(pairs),
        [
            (9, 4, "scored", vectors(model.users)[9] @ vectors(model.movies)[4]),
            (9, -77, "unknown_movie", None),
            (-77, 4, "unknown_user", None),
            (-77, -77, "unknown_user", None),
        ],
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        (
            [(1.0, 1.0), (2.0, 2.0), (3.0, 5.0), (9.0, None)],
            (3, 1, 2 / 3, (4 / 3) ** 0.5, -1.0),
        ),
        ([(3.0, 2.0), (3.0, 4.0)], (2, 0, 0.0, 1.0, None)),
        ([(3.0, None)], (0, 1, None, None, None)),
    ],
)
def test_error_metrics(spark, rows, expected):
    scored_df = spark.createDataFrame(rows, "rating DOUBLE, score DOUBLE")
    assert_same_rows(scored_df.agg(*error_metrics()), [expected])
