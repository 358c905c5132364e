"""Readers and writers for sorted, headerless UTF-8 CSV files that round-trip losslessly."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tastemill.functions.ratings import most_rated_first
from tastemill.partitioning import sort_with_salt
from tastemill.sources.tables import SCHEMAS

_CSV_OPTIONS = {
    "header": False,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_movies(catalog: DataFrame, path: str) -> None:
    """Write ID, title, genres, rating count and mean to a new directory, most rated first."""
    output_df = catalog.select(
        "movie_id", "title", "genres", "ratings_count", "ratings_avg"
    )
    output_df.orderBy(*most_rated_first()).write.options(**_CSV_OPTIONS).csv(path)


def write_ratings(ratings: DataFrame, path: str) -> None:
    """Write user, movie, rating and time to a new folder, oldest first and with nulls first."""
    sorted_df = sort_with_salt(ratings, "rated_at", "user_id", "movie_id", "rating")
    # Cast to string to preserve microseconds, which the default CSV timestamp format would drop.
    output_df = sorted_df.select(
        "user_id", "movie_id", "rating", col("rated_at").cast("string")
    )
    output_df.write.options(**_CSV_OPTIONS).csv(path)


def read_movies(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_movies`, failing on malformed records."""
    # With a null marker that never occurs, an empty field reads as null and "" as an empty string.
    options = _CSV_OPTIONS | {"multiLine": True, "nullValue": uuid4().hex}
    return spark.read.options(**options).csv(
        path, SCHEMAS["movie_catalog"], mode="FAILFAST"
    )


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_ratings`, failing on malformed records."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, SCHEMAS["ratings"], mode="FAILFAST"
    )
