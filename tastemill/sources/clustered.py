"""Tables clustered by a single key to support point lookups without an index.

Rows are hash-partitioned into buckets and sorted by key within each bucket. A lookup lists one
bucket directory and uses Parquet statistics to skip pages that cannot contain the key.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tastemill.partitioning import sort_with_salt
from tastemill.sources.store import TableStore

_MIN_BUCKETS = 16
_ROWS_PER_BUCKET = 200_000_000


def write_clustered(store: TableStore, name: str, df: DataFrame, key: str) -> None:
    """Replace the table `name` with `df`, bucketed and sorted by `key`."""
    num_buckets = max(math.ceil(df.count() / _ROWS_PER_BUCKET), _MIN_BUCKETS)
    sorted_df = sort_with_salt(
        df.withColumn("bucket", _compute_bucket_id(col(key), num_buckets)),
        "bucket",
        key,
    )
    with store.replace_files(name) as path:
        sorted_df.write.partitionBy("bucket").parquet(path)
        store.notes[name] = {
            "key": key,
            "buckets": num_buckets,
            "schema": df.schema.jsonValue(),
        }


def read_clustered(
    store: TableStore, name: str, key_value: int | str | None = None
) -> DataFrame:
    """Read the rows whose key equals `key_value`, or the whole table if no value is given."""
    layout = store.notes[name]
    key = layout["key"]
    schema = StructType.fromJson(layout["schema"]).add("bucket", "long")
    df = store.spark.read.schema(schema).parquet(*store.folders(name))
    if key_value is not None:
        lookup_key = lit(key_value).cast(schema[key].dataType)
        in_bucket = col("bucket") == _compute_bucket_id(lookup_key, layout["buckets"])
        df = df.where(in_bucket & (col(key) == lookup_key))
    return df.drop("bucket")


def _compute_bucket_id(key: Column, num_buckets: int) -> Column:
    return pmod(xxhash64(key), num_buckets)
