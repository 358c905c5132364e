"""Parse and validate deliveries of headerless CSV files."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    get,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    min_by,
    size,
    struct,
    substr,
    when,
)

from tastemill.functions.csv_fields import (
    decimal_field,
    integer_field,
    split_fields,
    text_field,
)
from tastemill.operators.joins import anti_join, semi_join
from tastemill.operators.ranking import number_in_file_order, with_file_position
from tastemill.partitioning import fits_broadcast, repartition_if_small
from tastemill.sources import files
from tastemill.sources.scratch import materialize
from tastemill.sources.tables import read_table

# Maps the names of a line's leading fields, in order, to their parsers. Extra fields are ignored.
Layout = dict[str, Callable[[Column], Column]]

MOVIE_LAYOUT: Layout = {
    "movie_id": integer_field,
    "title": text_field,
    "genres": text_field,
    "ratings_count": integer_field,
    "ratings_avg": decimal_field,
}
RATING_LAYOUT: Layout = {
    "user_id": integer_field,
    "movie_id": integer_field,
    "rating": decimal_field,
}
LAYOUTS = {"movie_lines": MOVIE_LAYOUT, "rating_lines": RATING_LAYOUT}


def load_and_validate_delivery(
    spark: SparkSession,
    data_dir: str,
    table: str,
    csv_dir: str | None,
    base_dir: str | None = None,
    excluded_files: DataFrame | None = None,
) -> DataFrame:
    """Run `check_lines` once on a delivery and materialize the result.

    Reads the files in `csv_dir` if given, otherwise the lines in `table`. `file_name` is relative
    to `base_dir` (default `csv_dir`), or the full path for files outside it. Files listed in
    `excluded_files` are skipped. Spark cannot read files or directories whose names start with _ or
    a dot; each is reported as an invalid line 0 with the reason 'hidden_name'.
    """
    layout = LAYOUTS[table]
    if csv_dir is None:
        lines = repartition_if_small(
            read_table(spark, data_dir, table), "file_name", "line_no"
        )
        lines = (
            lines
            if excluded_files is None
            else anti_join(lines, excluded_files, "file_name")
        )
        return materialize(check_lines(lines, layout))

    prefix = files.qualify_path(spark, base_dir or csv_dir) + "/"
    path = col("file")
    file_name = when(
        path.startswith(prefix), substr(path, lit(len(prefix) + 1))
    ).otherwise(path)
    lines = with_file_position(spark.read.text(csv_dir, recursiveFileLookup=True))
    lines = lines.select(file_name.alias("file"), "split", col("value").alias("line"))
    if excluded_files is not None and fits_broadcast(
        excluded_names := excluded_files.select("file_name")
    ):
        # A broadcast join preserves line order, so excluded files can be dropped before parsing.
        lines = lines.join(
            broadcast(excluded_names), path == col("file_name"), "left_anti"
        )
    parsed = number_in_file_order(check_lines(lines, layout), "line_no", per_file=True)

    if hidden_paths := files.hidden_paths(spark, csv_dir):
        hidden_files = spark.createDataFrame(zip(hidden_paths), "file STRING").select(
            file_name.alias("file")
        )
        error_cols = {"line_no": lit(0), "line": lit(""), "reason": lit("hidden_name")}
        parsed = parsed.unionByName(
            hidden_files.withColumns(error_cols), allowMissingColumns=True
        )
    parsed = parsed.select(
        path.alias("file_name"), "line_no", "line", *layout, "reason"
    )
    return (
        parsed
        if excluded_files is None
        else anti_join(parsed, excluded_files, "file_name")
    )


def check_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Add the typed columns and a rejection `reason`, which is null for valid and empty lines.

    The reason is the first match among 'bad_encoding' (not UTF-8), 'bad_quotes', 'too_few_fields'
    and 'bad_<field>'. The raw text of a valid line is no longer needed and is set to null.
    """
    line, fields = col("line"), col("_fields")
    reason = (
        when(line == "", None)
        .when(~is_valid_utf8(line), "bad_encoding")
        .when(fields.isNull(), "bad_quotes")
        .when(size(fields) < len(layout), "too_few_fields")
    )
    for name in layout:
        reason = reason.when(col(name).isNull(), f"bad_{name}")
    typed_cols = {
        name: parse(get(fields, index))
        for index, (name, parse) in enumerate(layout.items())
    }
    # The explode blocks predicate pushdown, so filters reuse the split rather than redo it per field.
    with_fields = lines.withColumn("_fields", explode(array(split_fields(line))))
    parsed = (
        with_fields.withColumns(typed_cols).withColumn("reason", reason).drop("_fields")
    )
    keep_raw_line = col("reason").isNotNull() | (line == "")
    return parsed.withColumn("line", when(keep_raw_line, make_valid_utf8(line)))


def good_lines(parsed: DataFrame) -> DataFrame:
    """Return the typed rows for lines that passed validation."""
    return parsed.where(_is_valid_line()).drop("line", "reason")


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw invalid lines with their rejection reasons."""
    invalid = parsed.where(col("reason").isNotNull())
    return invalid.select("file_name", "line_no", "line", "reason")


def file_tallies(parsed: DataFrame, *sum_cols: str) -> DataFrame:
    """Count valid, invalid and empty lines per file, and sum `sum_cols` over the valid lines."""
    invalid_line_no = when(col("reason").isNotNull(), col("line_no"))
    return parsed.groupBy("file_name").agg(
        count_if(_is_valid_line()).alias("good_count"),
        count("reason").alias("bad_count"),
        count_if(~_is_valid_line() & col("reason").isNull()).alias("empty_count"),
        F.min(invalid_line_no).alias("first_bad_line_no"),
        *(
            F.sum(when(_is_valid_line(), col(name))).alias(f"{name}_sum")
            for name in sum_cols
        ),
    )


def accepted_rows(parsed: DataFrame, file_stats: DataFrame) -> DataFrame:
    """Return the typed rows from files with no invalid lines."""
    accepted = file_stats.where(col("bad_count") == 0).withColumnRenamed(
        "good_count", "count"
    )
    return semi_join(good_lines(parsed), accepted, "file_name", counts=accepted)


def deduplicate_movies(movies: DataFrame) -> DataFrame:
    """Deduplicate movies by `movie_id`, keeping the first row by file name and line number."""
    record = struct(*MOVIE_LAYOUT)
    first_record = min_by(record, struct("file_name", "line_no"))
    return movies.groupBy("movie_id").agg(first_record.alias("first")).select("first.*")


def _is_valid_line() -> Column:
    return col("line").isNull()
