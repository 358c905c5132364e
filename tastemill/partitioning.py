"""Utilities for DataFrame size estimation and balanced partitioning."""

import math

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    lit,
    octet_length,
    spark_partition_id,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    FloatType,
    IntegerType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tastemill.sources.files import parquet_rows

_SMALL_BYTES_PER_CORE = 4 << 20

# Every field takes one slot in Spark's UnsafeRow format. Fixed-width types need no extra space.
_SLOT_BYTES = 8
_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)

# Plan nodes that output no more rows than their input (or one row, for a global aggregate).
_NON_EXPANDING_PLAN_NODES = (
    "Project",
    "Filter",
    "Aggregate",
    "Sort",
    "Window",
    "RepartitionByExpression",
)
_MAX_FOOTERS_READ = 32


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on the input file sizes."""
    return int(_get_optimized_plan(df).stats().sizeInBytes())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's `spark.sql.autoBroadcastJoinThreshold` in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the session's `spark.sql.files.maxPartitionBytes` in bytes."""
    return spark._jconf.filesMaxPartitionBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the uncompressed size of `df` is within the session's broadcast threshold.

    Files can be hundreds of times smaller than their uncompressed rows, so Spark's estimate only
    rules out large inputs. Other inputs are measured, unless the schema and an upper bound on the
    row count already show that they fit.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    if estimated_bytes(df) > threshold:
        return False
    if all(isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in df.schema):
        max_rows = _most_rows(df.sparkSession, _get_optimized_plan(df))
        if max_rows * _SLOT_BYTES * len(df.schema) <= threshold:
            return True
    return measured_bytes(df) <= threshold


def measured_bytes(df: DataFrame) -> int:
    """Sum the actual row sizes in a single task. Intended for inputs estimated to be small."""
    renamed = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    row_bytes = sum(_width(col(field.name), field.dataType) for field in renamed.schema)
    return renamed.coalesce(1).agg(F.sum(row_bytes)).collect()[0][0] or 0


def is_table_scan(df: DataFrame) -> bool:
    """Return whether `df` only filters and projects a stored table, making it cheap to rescan."""
    plan = _get_optimized_plan(df)
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.nodeName() in ("LogicalRelation", "LocalRelation")


def is_small(df: DataFrame) -> bool:
    """Return whether `df` is too small for Spark to split it across all cores automatically."""
    return estimated_bytes(df) < _cores(df.sparkSession) * _SMALL_BYTES_PER_CORE


def get_partition_count(
    spark: SparkSession, row_count: int, min_rows: int, max_rows: int
) -> int:
    """Return the number of partitions to use for `row_count` rows.

    Partitions average at most `max_rows` rows. Idle cores are used while each gets `min_rows` rows.
    """
    active_cores = min(_cores(spark), math.ceil(row_count / min_rows))
    return max(math.ceil(row_count / max_rows), active_cores, 1)


def get_balanced_partition_count(
    spark: SparkSession, row_count: int, min_rows: int, max_rows: int
) -> int:
    """Like `get_partition_count`, but rounded up to a multiple of the number of active cores."""
    num_partitions = get_partition_count(spark, row_count, min_rows, max_rows)
    active_cores = min(num_partitions, spark.sparkContext.defaultParallelism)
    return active_cores * math.ceil(num_partitions / active_cores)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's `spark.sql.shuffle.partitions`."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_key(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition by `key_cols` before an expensive operation on a small input.

    AQE coalesces small shuffle partitions by size unless the partition count is explicit.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *key_cols)


def repartition_if_small(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition a small input across all cores before costly per-row work; no-op if large."""
    return df.repartition(_cores(df.sparkSession), *key_cols) if is_small(df) else df


def sort_with_salt(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Sort like `orderBy`, but add a salt so skewed keys can span multiple tasks and files."""
    # The source partition id is the salt. An explicit partition count stops AQE from coalescing
    # the ranges again, which it would do because duplicate rows compress to almost nothing.
    salted = df.withColumn("_source", spark_partition_id())
    partitioned = salted.repartitionByRange(
        shuffle_partitions(df.sparkSession), *sort_cols, "_source"
    )
    return partitioned.drop("_source").sortWithinPartitions(*sort_cols)


def _most_rows(spark: SparkSession, plan: JavaObject) -> float:
    """Return an upper bound on a plan's row count, using its limits and Parquet footers."""
    if (max_rows := plan.maxRows()).isDefined():
        return max_rows.get()
    node_name = plan.nodeName()
    if node_name in _NON_EXPANDING_PLAN_NODES:
        return _most_rows(spark, plan.child())
    if node_name == "Join" and plan.joinType().toString() in ("LeftSemi", "LeftAnti"):
        return _most_rows(spark, plan.left())
    if node_name == "LogicalRelation" and plan.relation().toString() == "parquet":
        paths = plan.relation().inputFiles()
        if len(paths) <= _MAX_FOOTERS_READ:
            return parquet_rows(spark, paths)
    return math.inf


def _width(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, _FIXED_WIDTH_TYPES):
        return lit(_SLOT_BYTES)
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, _FIXED_WIDTH_TYPES
    ):
        is_32_bit = isinstance(data_type.elementType, (FloatType, IntegerType))
        payload_bytes = array_size(column).cast("bigint") * (4 if is_32_bit else 8)
    else:
        payload_bytes = octet_length(column.cast("string")).cast("bigint")
    return _SLOT_BYTES + coalesce(payload_bytes, lit(0))


def _get_optimized_plan(df: DataFrame) -> JavaObject:
    return df._jdf.queryExecution().optimizedPlan()


def _cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism
