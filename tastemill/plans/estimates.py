"""Jobs that use fixed-size sketches to approximate results that would need a large shuffle."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
)

from tastemill.functions.ratings import both_sides
from tastemill.operators.sketches import frequent_values
from tastemill.sources.tables import read_table, read_tables


def approx_distinct_raters(
    spark: SparkSession, data_dir: str, *, sketch_bits: int = 12
) -> DataFrame:
    """Estimate distinct raters per movie with HyperLogLog, to show where duplicates inflate counts.

    The standard error is about `1.04 / sqrt(2 ** sketch_bits)`, which is 1.6% by default. Estimates
    are nearly exact at low cardinality.
    """
    raters_estimate = hll_sketch_estimate(hll_sketch_agg("user_id", sketch_bits))
    ratings_by_movie = read_table(spark, data_dir, "ratings").groupBy("movie_id")
    return ratings_by_movie.agg(
        count("*").alias("ratings_count"), raters_estimate.alias("raters_estimate")
    )


def approx_most_rated_movies(
    spark: SparkSession, data_dir: str, *, support: float = 0.001
) -> DataFrame:
    """Find movies whose fraction of all ratings exceeds `support`, without counting every movie.

    There are no false negatives. Counts are overestimated by less than `0.35 * support` times the
    total number of ratings.
    """
    movies, ratings = read_tables(spark, data_dir, "movies", "ratings")
    # Counts can be overestimated, so more than 1 / support movies can pass the threshold.
    heavy_hitters = frequent_values(ratings, col("movie_id"), math.ceil(2 / support))
    return (
        heavy_hitters.toDF("movie_id", "count_estimate", "total")
        .where(col("count_estimate") > col("total") * support)
        .join(movies, "movie_id", "left")
        .select("movie_id", "title", "count_estimate")
    )


def approx_activity_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percentiles: tuple[int, ...] = (25, 50, 75, 90, 95, 99),
) -> DataFrame:
    """Estimate percentiles of the rating count per user and per movie, within 0.01% rank error."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("count", probabilities, accuracy=10_000)
    percentile_pairs = arrays_zip(lit(list(percentiles)), "estimates")
    return (
        read_table(spark, data_dir, "ratings")
        .select(both_sides())
        .groupBy("side", "id")
        .count()
        .groupBy("side")
        .agg(count("*").alias("ids_count"), estimates.alias("estimates"))
        .select(
            "side", inline(percentile_pairs).alias("pct", "count_estimate"), "ids_count"
        )
        .select("side", "pct", "ids_count", "count_estimate")
    )
