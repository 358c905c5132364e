"""With default settings, the model jobs outperform naive baselines."""

import pytest
from pyspark.sql.functions import avg, col, explode, stddev_pop

from tastemill.operators.examples import broad_examples
from tastemill.plans import model, recommendation
from tastemill.plans.training_data import baseline_metrics, load_train_test_split
from tastemill.settings import (
    ACTIVE_USER_THRESHOLD,
    POPULAR_MOVIE_THRESHOLD,
    SplitSettings,
)
from tastemill.sources.tables import read_table


@pytest.fixture(scope="module")
def train_and_test(spark, medium_dir):
    return load_train_test_split(spark, medium_dir, SplitSettings())


def mean(df, column="rating"):
    return df.agg(avg(column)).first()[0]


def movie_means(ratings):
    return ratings.groupBy("movie_id").agg(avg("rating").alias("mean"))


def test_every_tuning_trial_beats_movie_mean_baseline(
    spark, medium_dir, train_and_test
):
    train_stddev = train_and_test[0].agg(stddev_pop("rating")).first()[0]
    baseline = (
        baseline_metrics(spark, medium_dir).where("predictor = 'movie_mean'").first()
    )
    trials = model.tune_rating_model(spark, medium_dir).collect()
    assert len(trials) == 4
    assert all(
        row.train_rmse < train_stddev and row.test_rmse < baseline.rmse
        for row in trials
    )


def test_recommended_movies_get_higher_test_ratings(spark, medium_dir, train_and_test):
    recommendations = model.ranking_quality(spark, medium_dir)
    test_df = train_and_test[1]
    pairs = recommendations.select("user_id", explode("recommended").alias("movie_id"))
    assert mean(test_df.join(pairs, pairs.columns)) > mean(test_df)


def test_nearest_neighbor_ratings_correlate_more_than_all_pairs(
    spark, medium_dir, train_and_test
):
    examples = train_and_test[0].union(train_and_test[1])
    deviations = examples.join(movie_means(examples), "movie_id").select(
        "user_id", "movie_id", (col("rating") - col("mean")).alias("x")
    )
    pairs = deviations.join(deviations.toDF("user_id", "other", "y"), "user_id")
    pairs = pairs.where("movie_id != other")
    similar = model.similar_movies_by_factors(spark, medium_dir)
    nearest = similar.select("movie_id", col("neighbor_ids")[0].alias("other"))
    assert (
        pairs.join(nearest, nearest.columns).corr("x", "y") > pairs.corr("x", "y") + 0.1
    )


def test_recommend_for_all_raters_returns_above_average_movies(spark, medium_dir):
    examples = broad_examples(
        read_table(spark, medium_dir, "ratings"),
        POPULAR_MOVIE_THRESHOLD,
        ACTIVE_USER_THRESHOLD,
    )
    recommendations = recommendation.recommend_for_all_raters(spark, medium_dir)
    assert mean(recommendations.join(movie_means(examples), "movie_id"), "mean") > mean(
        examples
    )


def test_curated_top_recommendations_are_rated_higher_than_bottom(spark, medium_dir):
    recommendations = recommendation.curate_and_recommend(spark, medium_dir)
    means = dict(recommendations.groupBy("side").avg("ratings_avg").collect())
    assert means["top"] > means["bottom"]
    assert (
        recommendations.where("side = 'top' AND place = 1")
        .select("movie_id")
        .distinct()
        .count()
        > 10
    )
