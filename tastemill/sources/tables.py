"""Input table schemas and readers. Each table is a file or directory at `<data_dir>/<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "movies": "movie_id BIGINT, title STRING, genres STRING, movie_year INT",
    "ratings": "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at TIMESTAMP_NTZ",
    "rating_updates": (
        "update_id BIGINT, user_id BIGINT, movie_id BIGINT, rating DOUBLE, "
        "rated_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
    ),
    "movie_updates": (
        "update_id BIGINT, movie_id BIGINT, title STRING, genres STRING, updated_at TIMESTAMP_NTZ"
    ),
    "movie_catalog": (
        "movie_id BIGINT, title STRING, genres STRING, ratings_count BIGINT, ratings_avg DOUBLE"
    ),
    "preferences": "user_id BIGINT, title STRING, rating DOUBLE",
    "movie_lines": "file_name STRING, line_no BIGINT, line STRING",
    "rating_lines": "file_name STRING, line_no BIGINT, line STRING",
    "score_requests": (
        "request_id BIGINT, user_id BIGINT, movie_id BIGINT, requested_at TIMESTAMP_NTZ"
    ),
    "page_captures": "page_id BIGINT, url STRING, captured_at TIMESTAMP_NTZ, html STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its predefined schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream, oldest files first."""
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    path_glob = f"{data_dir}/{{{name}.parquet}}"
    # By default, Spark would ignore a file that arrives with a timestamp more than a week old.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(path_glob)
