"""Jobs that ingest CSV deliveries and export data as CSV or as clustered tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from tastemill.functions.ratings import sum_or_zero
from tastemill.operators import deliveries
from tastemill.operators.curation import curated_ratings
from tastemill.operators.deliveries import load_and_validate_delivery
from tastemill.operators.ranking import number_in_file_order, with_file_position
from tastemill.settings import ACTIVE_USER_THRESHOLD
from tastemill.sources import csv_files, files
from tastemill.sources.clustered import read_clustered, write_clustered
from tastemill.sources.scratch import materialize_if_large
from tastemill.sources.store import TableStore
from tastemill.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)


def load_movies_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load catalog CSV files into a typed table, rejecting any file that has an invalid line.

    Reads from `csv_dir` if given, otherwise from the table `movie_lines`. Appends to
    `delivered_movies` and records each file's status in `delivered_movies_files`. Later runs skip
    loaded files and retry rejected ones. Files are identified by their path relative to the first
    directory loaded into `output_dir`, or by their full path if outside it.
    """
    store = TableStore(spark, output_dir)
    return _load_new_files(store, "delivered_movies", data_dir, "movie_lines", csv_dir)


def load_ratings_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load rating CSV files into a typed table, rejecting any file that has an invalid line.

    Reads from `csv_dir` if given, otherwise from the table `rating_lines`. Appends to
    `delivered_ratings` and records each file's status in `delivered_ratings_files`. Later runs skip
    loaded files and retry rejected ones. Files are identified by their path relative to the first
    directory loaded into `output_dir`, or by their full path if outside it.
    """
    store = TableStore(spark, output_dir)
    return _load_new_files(
        store, "delivered_ratings", data_dir, "rating_lines", csv_dir
    )


def bad_movie_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None,
) -> DataFrame:
    """Return invalid catalog file lines with rejection reasons, so the sender can fix them.

    Writes the quarantine table `bad_movie_lines`.
    """
    invalid_lines = deliveries.bad_lines(
        load_and_validate_delivery(spark, data_dir, "movie_lines", csv_dir)
    )
    return TableStore(spark, output_dir).replace("bad_movie_lines", invalid_lines)


def bad_rating_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None,
) -> DataFrame:
    """Return invalid rating file lines with rejection reasons, so the sender can fix them.

    Writes the quarantine table `bad_rating_lines`.
    """
    invalid_lines = deliveries.bad_lines(
        load_and_validate_delivery(spark, data_dir, "rating_lines", csv_dir)
    )
    return TableStore(spark, output_dir).replace("bad_rating_lines", invalid_lines)


def export_movies_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the catalog as `movies_csv`, most rated first, and return the rows read back."""
    store = TableStore(spark, output_dir)
    with store.export("movies_csv") as export_dir:
        csv_files.write_movies(read_table(spark, data_dir, "movie_catalog"), export_dir)
    return _with_row_number(csv_files.read_movies(spark, *store.folders("movies_csv")))


def export_ratings_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    active_over: int = ACTIVE_USER_THRESHOLD,
) -> DataFrame:
    """Export the active users' ratings of catalog movies as `ratings_csv`, oldest first.

    Returns the rows read back from the export.
    """
    ratings, catalog = read_tables(spark, data_dir, "ratings", "movie_catalog")
    # The sort scans its input twice, because range partitioning first samples it for boundaries.
    curated = materialize_if_large(curated_ratings(ratings, catalog, active_over))
    store = TableStore(spark, output_dir)
    with store.export("ratings_csv") as export_dir:
        csv_files.write_ratings(curated, export_dir)
    return _with_row_number(
        csv_files.read_ratings(spark, *store.folders("ratings_csv"))
    )


def cluster_ratings_by_user(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    key: str = "user_id",
) -> DataFrame:
    """Cluster the rating history by `key` for efficient lookups by user or movie.

    Writes `ratings_by_<key>`. Query it with `sources.clustered.read_clustered`.
    """
    store = TableStore(spark, output_dir)
    table_name = f"ratings_by_{key}"
    write_clustered(store, table_name, read_table(spark, data_dir, "ratings"), key)
    return read_clustered(store, table_name)


def _load_new_files(
    store: TableStore,
    target_table: str,
    data_dir: str,
    source_table: str,
    csv_dir: str | None,
) -> DataFrame:
    report_table = f"{target_table}_files"
    base_dir_key = f"{target_table}.home"
    is_loaded = col("bad_count") == 0
    loaded_files = (
        store.read(report_table).where(is_loaded) if report_table in store else None
    )
    base_dir = store.notes.get(base_dir_key) or (
        csv_dir and files.qualify_path(store.spark, csv_dir)
    )
    validated_lines = load_and_validate_delivery(
        store.spark, data_dir, source_table, csv_dir, base_dir, loaded_files
    )
    with store.transaction():
        store.notes[base_dir_key] = base_dir
        file_stats = deliveries.file_tallies(validated_lines).withColumn(
            "is_loaded", is_loaded
        )
        file_stats = store.upsert(report_table, file_stats, ["file_name"])
        store.append(
            target_table, deliveries.accepted_rows(validated_lines, file_stats)
        )

    loaded_row_count = sum_or_zero(when(is_loaded, col("good_count")))
    totals = file_stats.agg(loaded_row_count, count_if(~is_loaded)).first()
    log.info("%s: loaded %d rows and refused %d files", target_table, *totals)
    return store.read(target_table)


def _with_row_number(df: DataFrame) -> DataFrame:
    numbered = number_in_file_order(with_file_position(df), "place")
    return numbered.select("place", *df.columns)
