"""Jobs that filter the raw ratings to a dense dataset and refresh its statistics.

*Top movies* are the most-rated movies that pass the year and genre rules. *Top users* have more
than `active_over` ratings of those movies, and those rows are the *curated ratings*. The filters
are applied once, in that order. All row counts include duplicates and null ratings.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc_nulls_last,
    explode,
    lit,
    struct,
    when,
)

from tastemill.functions.genres import passes_genre_rule
from tastemill.functions.ratings import most_rated_first, sum_or_zero
from tastemill.functions.times import timestamp_ntz_literal
from tastemill.operators.curation import (
    curated_ratings,
    frequent_ids,
    pick_top_movies,
    rating_stats,
    refresh_stats,
    filter_released_after,
    with_release_year,
)
from tastemill.operators.joins import semi_join, lookup_join
from tastemill.operators.ranking import global_top_n
from tastemill.settings import ACTIVE_USER_THRESHOLD, CurationRules
from tastemill.sources import csv_files
from tastemill.sources.scratch import materialize
from tastemill.sources.store import TableStore
from tastemill.sources.tables import read_table, read_tables

# Each curation stage keeps a subset of the previous stage's rows.
_STAGES = ("all", "recent", "eligible", "top_movies", "curated")
_ALL, _RECENT, _ELIGIBLE, _TOP_MOVIES, _CURATED = range(len(_STAGES))


def curate_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: CurationRules = CurationRules(),
) -> DataFrame:
    """Run the full curation pipeline and return the top movies with refreshed statistics.

    Atomically publishes the tables `movies` (with derived years), `top_movies`, `top_users`,
    `top_ratings` and `questionnaire`, and the exports `movies_csv` and `ratings_csv`.
    """
    movies, ratings = read_tables(spark, data_dir, "movies", "ratings")
    return publish_curation(TableStore(spark, output_dir), movies, ratings, rules)


def publish_curation(
    store: TableStore, movies: DataFrame, ratings: DataFrame, rules: CurationRules
) -> DataFrame:
    """Run the `curate_dataset` pipeline against `store`, as part of any open transaction."""
    with store.transaction():
        movies = store.replace("movies", with_release_year(movies, rules.exempt_ids))
        top_movies_df = materialize(
            pick_top_movies(movies, rating_stats(ratings, "movie_id"), rules)
        )
        top_movie_ratings = semi_join(ratings, top_movies_df, "movie_id")
        users = materialize(
            frequent_ids(top_movie_ratings, "user_id", rules.active_over)
        )
        user_counts = users.withColumnRenamed("ratings_count", "count")
        curated = semi_join(top_movie_ratings, users, "user_id", counts=user_counts)
        curated = store.replace("top_ratings", curated)

        store.replace(
            "top_users", refresh_stats(users, curated, "user_id").drop("refreshed")
        )
        catalog = store.replace(
            "top_movies",
            _rank_by_refreshed_stats(top_movies_df, curated, rules.catalog_size),
        )
        store.replace(
            "questionnaire", catalog.where(col("place") <= rules.questionnaire_size)
        )

        with store.export("movies_csv") as export_dir:
            csv_files.write_movies(catalog, export_dir)
        with store.export("ratings_csv") as export_dir:
            csv_files.write_ratings(curated, export_dir)
    return catalog


def backfill_movie_year(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    exempt_ids: tuple[int, ...] = (),
) -> DataFrame:
    """Parse each movie's release year from its title and write the result to `movies`.

    Titles without '(' and movies in `exempt_ids` keep their existing year.
    """
    movies = with_release_year(read_table(spark, data_dir, "movies"), exempt_ids)
    return TableStore(spark, output_dir).replace("movies", movies)


def top_movies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: CurationRules = CurationRules(),
    name: str = "top_movies",
) -> DataFrame:
    """Write the top movies, ranked by rating count and by mean rating, to the table `name`."""
    avg_rating_order = [desc_nulls_last("ratings_avg"), "movie_id"]
    top_movies_df = _top_movies(spark, data_dir, rules)
    ranked_by_count = global_top_n(
        top_movies_df, most_rated_first(), rules.catalog_size, "count_place"
    )
    ranked_movies = global_top_n(
        ranked_by_count, avg_rating_order, rules.catalog_size, "avg_place"
    )
    return TableStore(spark, output_dir).replace(name, ranked_movies)


def top_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: CurationRules = CurationRules(),
    name: str = "top_users",
) -> DataFrame:
    """Write the top users, with the count and mean of their curated ratings, to `name`."""
    ratings = read_table(spark, data_dir, "ratings")
    top_movie_ratings = semi_join(
        ratings, _top_movies(spark, data_dir, rules), "movie_id"
    )
    users = frequent_ids(top_movie_ratings, "user_id", rules.active_over)
    return TableStore(spark, output_dir).replace(name, users)


def top_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: CurationRules = CurationRules(),
    name: str = "top_ratings",
) -> DataFrame:
    """Filter the rating history to the curated ratings and write them to the table `name`."""
    top_movie_ids = materialize(_top_movies(spark, data_dir, rules).select("movie_id"))
    curated = curated_ratings(
        read_table(spark, data_dir, "ratings"), top_movie_ids, rules.active_over
    )
    return TableStore(spark, output_dir).replace(name, curated)


def questionnaire_titles(
    spark: SparkSession, data_dir: str, *, rules: CurationRules = CurationRules()
) -> DataFrame:
    """Return the titles most rated by the top users, for the new-user questionnaire."""
    top_movies_df = materialize(_top_movies(spark, data_dir, rules))
    curated = curated_ratings(
        read_table(spark, data_dir, "ratings"), top_movies_df, rules.active_over
    )
    titles = _rank_by_refreshed_stats(top_movies_df, curated, rules.questionnaire_size)
    return titles.select("place", *top_movies_df.columns)


def refresh_movie_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    active_over: int = ACTIVE_USER_THRESHOLD,
) -> DataFrame:
    """Recompute the catalog's rating counts and means from its active users' ratings.

    Movies with no such ratings keep their existing statistics. Updates the stored table
    `movie_catalog`, which is initialized as a copy of the published catalog.
    """
    ratings, published_catalog = read_tables(
        spark, data_dir, "ratings", "movie_catalog"
    )
    store = TableStore(spark, output_dir)
    catalog = store.read_or_create("movie_catalog", lambda: published_catalog)
    curated = curated_ratings(ratings, catalog, active_over)
    return store.replace("movie_catalog", refresh_stats(catalog, curated, "movie_id"))


def refresh_user_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    since: datetime = datetime(2023, 1, 1),
    active_over: int = ACTIVE_USER_THRESHOLD,
) -> DataFrame:
    """Recompute active users' counts and means from their catalog ratings on or after `since`.

    Users with no such ratings keep their existing statistics. Updates the stored table
    `user_stats`, which is initialized from the full rating history.
    """
    ratings, catalog = read_tables(spark, data_dir, "ratings", "movie_catalog")
    catalog_ratings = semi_join(ratings, catalog, "movie_id")
    store = TableStore(spark, output_dir)
    users = store.read_or_create(
        "user_stats", lambda: frequent_ids(catalog_ratings, "user_id", active_over)
    )
    recent_ratings = catalog_ratings.where(
        col("rated_at") >= timestamp_ntz_literal(since)
    )
    return store.replace("user_stats", refresh_stats(users, recent_ratings, "user_id"))


def catalog_changes(
    spark: SparkSession, data_dir: str, *, rules: CurationRules = CurationRules()
) -> DataFrame:
    """Report which movies would enter, stay in or leave the catalog if it were rebuilt."""
    movies, ratings, catalog = read_tables(
        spark, data_dir, "movies", "ratings", "movie_catalog"
    )
    stats = materialize(rating_stats(ratings, "movie_id"))
    old_catalog = catalog.select(
        "movie_id", struct("title", "ratings_count").alias("old")
    )
    new_catalog = pick_top_movies(movies, stats, rules).select(
        "movie_id", struct("title").alias("new")
    )
    is_removed = col("new").isNull()
    is_added = col("old").isNull()
    status = when(is_removed, "left").when(is_added, "entered").otherwise("stayed")
    return (
        old_catalog.join(new_catalog, "movie_id", "full")
        .join(stats, "movie_id", "left")
        .select(
            "movie_id",
            when(is_removed, col("old.title"))
            .otherwise(col("new.title"))
            .alias("title"),
            status.alias("status"),
            col("old.ratings_count").alias("old_count"),
            coalesce("ratings_count", lit(0)).alias("new_count"),
        )
    )


def curation_funnel(
    spark: SparkSession, data_dir: str, *, rules: CurationRules = CurationRules()
) -> DataFrame:
    """Count the ratings, movies and users remaining after each curation stage.

    The stages are nested subsets, so only the last stage each movie and user reaches is needed.
    """
    movies, ratings = read_tables(spark, data_dir, "movies", "ratings")
    movie_stages = materialize(_movie_stages(movies, ratings, rules))
    last_stage = col("reached")
    user_stages = materialize(
        lookup_join(ratings, movie_stages.select("movie_id", "reached"), "movie_id")
        .groupBy("user_id")
        .agg(
            when(count_if(last_stage == _TOP_MOVIES) > rules.active_over, _CURATED)
            .otherwise(F.max(last_stage))
            .alias("reached")
        )
    )
    top_movie_ratings = semi_join(
        ratings, movie_stages.where(last_stage == _TOP_MOVIES), "movie_id"
    )
    curated = semi_join(
        top_movie_ratings, user_stages.where(last_stage == _CURATED), "user_id"
    )

    def explode_stage_counts(
        df: DataFrame, stages: Column, **counts: Column | int
    ) -> DataFrame:
        count_cols = (lit(count).alias(name) for name, count in counts.items())
        return df.select(explode(stages).alias("stage"), *count_cols)

    all_stages = lit(list(_STAGES))
    ratings_count = col("ratings_count")
    passed_stages = F.slice(all_stages, 1, last_stage + 1)
    stage_counts = explode_stage_counts(spark.range(1), all_stages)
    for partial_counts in (
        explode_stage_counts(
            movie_stages, passed_stages, ratings=ratings_count, movies=1
        ),
        explode_stage_counts(
            rating_stats(curated, "movie_id"),
            lit(["curated"]),
            ratings=ratings_count,
            movies=1,
        ),
        explode_stage_counts(user_stages, passed_stages, users=1),
    ):
        stage_counts = stage_counts.unionByName(
            partial_counts, allowMissingColumns=True
        )
    totals = (
        sum_or_zero(name).alias(f"{name}_count")
        for name in ("ratings", "movies", "users")
    )
    return stage_counts.groupBy("stage").agg(*totals)


def _top_movies(spark: SparkSession, data_dir: str, rules: CurationRules) -> DataFrame:
    movies, ratings = read_tables(spark, data_dir, "movies", "ratings")
    return pick_top_movies(movies, rating_stats(ratings, "movie_id"), rules)


def _rank_by_refreshed_stats(
    movies: DataFrame, curated: DataFrame, limit: int
) -> DataFrame:
    refreshed = refresh_stats(movies, curated, "movie_id").drop("refreshed")
    return global_top_n(refreshed, most_rated_first(), limit)


def _movie_stages(
    movies: DataFrame, ratings: DataFrame, rules: CurationRules
) -> DataFrame:
    """Return each rated movie's row count and the last stage that retains all of its rows."""
    stats = materialize(rating_stats(ratings, "movie_id"))
    is_eligible = passes_genre_rule(col("genres"), rules)
    recent_movie_stages = filter_released_after(
        movies, rules.after_year, rules.exempt_ids
    ).select(
        "movie_id", when(is_eligible, _ELIGIBLE).otherwise(_RECENT).alias("as_recent")
    )
    top_movies_df = pick_top_movies(movies, stats, rules)
    top_movie_stages = top_movies_df.select(
        "movie_id", lit(_TOP_MOVIES).alias("as_top")
    )
    last_stage = coalesce("as_top", "as_recent", lit(_ALL))
    joined = stats.join(recent_movie_stages, "movie_id", "left").join(
        top_movie_stages, "movie_id", "left"
    )
    return joined.select("movie_id", "ratings_count", last_stage.alias("reached"))
