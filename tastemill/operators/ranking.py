"""Ranking and row numbering without shuffling a whole table or a skewed group into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    spark_partition_id,
    url_decode,
)

from tastemill.operators.joins import lookup_join
from tastemill.sources.scratch import materialize

Order = Sequence[Column | str]


def global_top_n(
    df: DataFrame, order_by: Order, limit: int, col_name: str = "place"
) -> DataFrame:
    """Return the top `limit` rows, numbered from 1."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.withColumn(col_name, F.row_number().over(Window.orderBy(*order_by)))


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return each group's top `limit` rows, numbered from 1 as `place`.

    Spark applies the limit in every input partition before the shuffle, which mitigates skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= limit)


def number_rows(
    df: DataFrame, order_by: Order, col_name: str, per: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based row numbers using a distributed sort, restarting for each value of `per`."""
    sorted_df = df.orderBy(*per, *order_by).withColumn("_range", spark_partition_id())
    return _number_runs(sorted_df, ["_range"], col_name, per).drop("_range")


def with_file_position(records: DataFrame) -> DataFrame:
    """Add the full `file` path and the `split` offset to freshly read text or CSV records."""
    # Spark percent-encodes the path but leaves '+' unescaped, which would be decoded as a space.
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    file = regexp_replace(path, r"^(\w+):///", "$1:/").alias("file")
    return records.select("*", file, col("_metadata.file_block_start").alias("split"))


def number_in_file_order(
    records: DataFrame, col_name: str, per_file: bool = False
) -> DataFrame:
    """Add 1-based row numbers to `with_file_position` output, which must not have been shuffled.

    Files are ordered by path. With `per_file`, numbering restarts in each file.
    """
    run_cols, per = (["split"], ["file"]) if per_file else (["file", "split"], [])
    return _number_runs(records, run_cols, col_name, per).drop("split")


def _number_runs(
    df: DataFrame, run_cols: Sequence[str], col_name: str, per: Sequence[str]
) -> DataFrame:
    """Add 1-based row numbers in the current row order, restarting for each value of `per`.

    A run is a contiguous block of rows in one partition, such as a sorted range or a file split.
    The columns in `per` and `run_cols` identify and order the runs. Each run's offset is derived
    from a running total over one summary row per run.
    """
    key = [*per, *run_cols]
    indexed = materialize(df.withColumn("_stamp", monotonically_increasing_id()))
    runs = indexed.groupBy(*key).agg(
        F.max("_stamp").alias("_last"), count("*").alias("count")
    )
    running_total = F.sum("count").over(Window.partitionBy(*per).orderBy(*run_cols))
    runs = materialize(runs.withColumn("_shift", col("_last") - running_total))
    with_offsets = lookup_join(indexed, runs.select(*key, "_shift"), key, counts=runs)
    return with_offsets.select(
        *df.columns, (col("_stamp") - col("_shift")).alias(col_name)
    )
