"""Data quality jobs that detect title and rating issues that would silently distort curation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, count, lit, sort_array, when

from tastemill.functions.ratings import is_off_step, out_of_range
from tastemill.functions.titles import (
    extract_second_bracket,
    title_year,
    year_parse_error,
)
from tastemill.operators.curation import rating_stats
from tastemill.operators.joins import lookup_join
from tastemill.settings import RatingScale
from tastemill.sources.store import TableStore
from tastemill.sources.tables import read_table, read_tables


def title_second_bracket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each title's second note in square brackets: "dub" from "A [cut] [dub] (2019)"."""
    note = extract_second_bracket(col("title"))
    return read_table(spark, data_dir, "movies").select(
        "movie_id", "title", note.alias("note")
    )


def title_year_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the year backfill for each title that contains '('.

    `change` is 'none', 'filled', 'replaced' or 'cleared'. The last two overwrite a stored year, so
    those rows are candidates for the backfill's `exempt_ids`.
    """
    stored_year = col("movie_year")
    parsed_year = title_year(col("title"))
    change = (
        when(stored_year.eqNullSafe(parsed_year), "none")
        .when(stored_year.isNull(), "filled")
        .when(parsed_year.isNull(), "cleared")
        .otherwise("replaced")
    )
    affected = read_table(spark, data_dir, "movies").where(col("title").contains("("))
    return affected.select(
        "movie_id",
        "title",
        "movie_year",
        parsed_year.alias("title_year"),
        change.alias("change"),
    )


def title_year_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List titles with no parsable year, and how many ratings a year filter could drop for each."""
    movies, ratings = read_tables(spark, data_dir, "movies", "ratings")
    return (
        movies.select(
            "movie_id", "title", year_parse_error(col("title")).alias("reason")
        )
        .where(col("reason").isNotNull())
        .join(rating_stats(ratings, "movie_id").drop("ratings_avg"), "movie_id", "left")
        .fillna({"ratings_count": 0})
    )


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate movie titles, which make lookups by title ambiguous.

    The full movie table and the catalog are checked separately, using exact string matching.
    """
    movies, catalog = (
        read_table(spark, data_dir, name).withColumn("table_name", lit(name))
        for name in ("movies", "movie_catalog")
    )
    return (
        movies.unionByName(catalog, allowMissingColumns=True)
        .where(col("title").isNotNull())
        .groupBy("table_name", "title")
        .agg(
            count("*").alias("movies_count"),
            sort_array(collect_list("movie_id")).alias("movie_ids"),
        )
        .where(col("movies_count") > 1)
    )


def quarantine_bad_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    scale: RatingScale = RatingScale(),
) -> DataFrame:
    """Quarantine ratings that are invalid for training, and return them with rejection reasons.

    Every input row is written to exactly one of the tables `good_ratings` and `bad_ratings`.
    """
    movies, ratings = read_tables(spark, data_dir, "movies", "ratings")
    known_movies = movies.select("movie_id", lit(True).alias("is_known"))
    reason = (
        when(col("rating").isNull(), "unrated")
        .when(out_of_range(scale), "out_of_range")
        .when(is_off_step(scale), "bad_step")
        .when(col("is_known").isNull(), "unknown_movie")
    )
    joined = lookup_join(ratings, known_movies, "movie_id", "left")
    valid = joined.where(reason.isNull()).select(*ratings.columns)
    invalid = joined.where(reason.isNotNull()).select(
        *ratings.columns, reason.alias("reason")
    )
    store = TableStore(spark, output_dir)
    with store.transaction():
        store.replace("good_ratings", valid)
        return store.replace("bad_ratings", invalid)
