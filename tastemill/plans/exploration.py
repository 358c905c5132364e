"""Jobs that profile the raw data to help choose curation thresholds.

Ratings are aggregated to one row per movie or user before joining, so skewed keys add no extra
cost. Row counts include duplicates and null ratings; means ignore null ratings.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    struct,
    when,
)

from tastemill.functions.genres import genre_labels, passes_genre_rule
from tastemill.functions.ratings import (
    additive_totals,
    mean_of_totals,
    most_rated_first,
    sum_or_zero,
    summed_totals,
)
from tastemill.operators.curation import (
    frequent_ids,
    rating_stats,
    filter_released_after,
    with_release_year,
)
from tastemill.operators.ranking import number_rows, top_n_per_group
from tastemill.settings import (
    ACTION_GENRE_RULE,
    DEFAULT_TOP_K,
    RECENT_YEAR_CUTOFF,
    GenreRule,
)
from tastemill.sources.tables import read_table, read_tables


def dataset_overview(
    spark: SparkSession,
    data_dir: str,
    *,
    genres: GenreRule = ACTION_GENRE_RULE,
    after_year: int = RECENT_YEAR_CUTOFF,
) -> DataFrame:
    """Count ratings, action ratings, action movies and recent movies; find the maximum user id."""
    movies, ratings = read_tables(spark, data_dir, "movies", "ratings")
    movie_stats = ratings.groupBy("movie_id").agg(
        count("*").alias("rows"), F.max("user_id").alias("max_user_id")
    )
    is_action = passes_genre_rule(col("genres"), genres)
    return movie_stats.join(with_release_year(movies), "movie_id", "full").agg(
        sum_or_zero("rows").alias("ratings_count"),
        sum_or_zero(when(is_action, col("rows"))).alias("action_ratings_count"),
        count_if(is_action).alias("action_movies_count"),
        count_if(col("movie_year") > after_year).alias("recent_movies_count"),
        F.max("max_user_id").alias("max_user_id"),
    )


def action_movies(
    spark: SparkSession, data_dir: str, *, genres: GenreRule = ACTION_GENRE_RULE
) -> DataFrame:
    """Return the movies matching `genres` (by default action, excluding comedy and animation)."""
    return read_table(spark, data_dir, "movies").where(
        passes_genre_rule(col("genres"), genres)
    )


def action_leaderboard(
    spark: SparkSession,
    data_dir: str,
    *,
    genres: GenreRule = ACTION_GENRE_RULE,
    ratings_over: int = 1000,
) -> DataFrame:
    """Rank the action movies that have more than `ratings_over` ratings, most rated first."""
    popular_movies = _filter_popular_movies(
        spark, data_dir, action_movies(spark, data_dir, genres=genres), ratings_over
    )
    leaderboard = popular_movies.select("movie_id", "title", "ratings_count")
    ranked = number_rows(leaderboard, most_rated_first(), "place")
    return ranked.withColumn("place", col("place").cast("int"))


def action_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    genres: GenreRule = ACTION_GENRE_RULE,
    thresholds: tuple[int, ...] = (0, 10, 100, 1000),
) -> DataFrame:
    """Count the action movies above each rating-count threshold, and their total ratings."""
    rated_movies = _filter_popular_movies(
        spark, data_dir, action_movies(spark, data_dir, genres=genres), 0
    )
    ratings_count = col("ratings_count")
    volume_aggs = [
        struct(
            lit(threshold).alias("threshold"),
            *_build_volume_aggregates(when(ratings_count > threshold, ratings_count)),
        )
        for threshold in thresholds
    ]
    return rated_movies.agg(array(*volume_aggs).alias("volumes")).select(
        inline("volumes")
    )


def limited_action_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    genres: GenreRule = ACTION_GENRE_RULE,
    ratings_over: int = 1000,
    movie_limit: int = 100,
) -> DataFrame:
    """Return movie and rating counts for the first `movie_limit` popular action movies by id."""
    popular_movies = _filter_popular_movies(
        spark, data_dir, action_movies(spark, data_dir, genres=genres), ratings_over
    )
    return (
        popular_movies.orderBy("movie_id")
        .limit(movie_limit)
        .agg(*_build_volume_aggregates(col("ratings_count")))
    )


def recent_popular_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    after_year: int = RECENT_YEAR_CUTOFF,
    ratings_over: int = 100,
) -> DataFrame:
    """Return movie and rating counts for recent movies with more than `ratings_over` ratings."""
    recent_movies = filter_released_after(
        read_table(spark, data_dir, "movies"), after_year
    )
    return _filter_popular_movies(spark, data_dir, recent_movies, ratings_over).agg(
        *_build_volume_aggregates(col("ratings_count"))
    )


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, non-null rating count and mean for each rated movie in `movies`."""
    movies, ratings = read_tables(spark, data_dir, "movies", "ratings")
    movie_totals = ratings.groupBy("movie_id").agg(*additive_totals())
    return movies.join(movie_totals, "movie_id").select(
        "movie_id", "title", "genres", "ratings_count", "rated_count", mean_of_totals()
    )


def user_activity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by rating count and include their mean rating."""
    stats = rating_stats(read_table(spark, data_dir, "ratings"), "user_id")
    return number_rows(stats, most_rated_first("user_id"), "place")


def leaderboards_by_genre(
    spark: SparkSession, data_dir: str, *, list_length: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the most-rated movies per genre, matching whole genre labels, not substrings."""
    movies, ratings = read_tables(spark, data_dir, "movies", "ratings")
    rated_movies = movies.join(rating_stats(ratings, "movie_id"), "movie_id")
    movie_genres = rated_movies.withColumn(
        "genre", explode(genre_labels(col("genres")))
    )
    return top_n_per_group(
        movie_genres, ["genre"], most_rated_first(), list_length
    ).select("genre", "place", "movie_id", "title", "ratings_count", "ratings_avg")


def ratings_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate movies and ratings by release year, with the rating count of all later years."""
    movies, ratings = read_tables(spark, data_dir, "movies", "ratings")
    yearly_stats = (
        with_release_year(movies)
        .where(col("movie_year").isNotNull())
        .join(ratings.groupBy("movie_id").agg(*additive_totals()), "movie_id", "left")
        .groupBy(col("movie_year").alias("release_year"))
        .agg(count("*").alias("movies_count"), *summed_totals())
    )
    # An unpartitioned window is safe here because there is only one row per year.
    cumulative_count = F.sum("ratings_count").over(Window.orderBy(desc("release_year")))
    return yearly_stats.select(
        "release_year",
        "movies_count",
        "ratings_count",
        mean_of_totals(),
        (cumulative_count - col("ratings_count")).alias("later_ratings_count"),
    )


def _filter_popular_movies(
    spark: SparkSession, data_dir: str, movies: DataFrame, threshold: int
) -> DataFrame:
    ratings = read_table(spark, data_dir, "ratings")
    return movies.join(frequent_ids(ratings, "movie_id", threshold), "movie_id")


def _build_volume_aggregates(ratings_count: Column) -> list[Column]:
    return [
        count(ratings_count).alias("movies_count"),
        sum_or_zero(ratings_count).alias("ratings_count"),
    ]
