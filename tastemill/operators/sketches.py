"""Find frequent values (heavy hitters) in bounded memory, regardless of the row count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    count,
    desc,
    inline,
    lit,
    spark_partition_id,
)

# Per-partition sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256

# Spark rejects sketches that track more items than this.
_MOST_TRACKED_VALUES = 1_000_000


def frequent_values(df: DataFrame, value: Column, limit: int) -> DataFrame:
    """Return `value`, `count` and the `total` row count for the `limit` most frequent values.

    Counts are never underestimated, and are overestimated by less than `0.35 * total / limit`.
    Falls back to exact counts if that error bound would need a larger sketch than Spark allows.
    """
    if 10 * limit > _MOST_TRACKED_VALUES:
        counts = df.groupBy(value.alias("value")).count()
        return (
            counts.orderBy(desc("count"))
            .limit(limit)
            .withColumn("total", lit(df.count()))
        )

    max_items_tracked = lit(10 * limit)
    sketch = call_function("approx_top_k_accumulate", value, max_items_tracked)
    merged_sketch = call_function("approx_top_k_combine", "sketch", max_items_tracked)
    estimates = call_function("approx_top_k_estimate", "sketch", lit(limit))
    return (
        df.groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(sketch.alias("sketch"), count("*").alias("total"))
        # Group by a constant: on empty input, a global aggregate would merge zero sketches and fail.
        .groupBy(lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("total").alias("total"))
        .select(inline(estimates).alias("value", "count"), "total")
    )
