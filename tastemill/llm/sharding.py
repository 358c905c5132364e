"""Shuffle rows uniformly into shards of exact sizes.

This follows Gustedt, "Randomized Permutations in a Coarse Grained Parallel Environment" (2003). A
communication matrix, sampled from the hypergeometric distribution, specifies how many rows each
source partition sends to each shard. Each partition permutes its rows and distributes them
according to its row of the matrix, and each shard permutes the rows it receives.

Rows are processed only by built-in Spark functions. Source partitions are defined by a row hash, so
task retries are deterministic. Each shard is permuted in many buckets rather than in a single task.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    xxhash64,
)

from tastemill.llm.frames import long_array, unwrap_columns, wrap_columns
from tastemill.partitioning import repartition_by_key
from tastemill.sources.scratch import materialize

ROWS_PER_PARTITION = 256

# Partitions grow once the matrix has this many cells, which bounds what is collected and broadcast.
MOST_MATRIX_CELLS = 1 << 20

# Two 64-bit hashes identify each distinct row. The first also determines the source partition.
_HASHES = ["draw", "check"]


def shuffle_into_shards(df: DataFrame, num_shards: int, *, seed: int = 0) -> DataFrame:
    """Add each row's `shard` and its position in that shard (`slot`), both zero-based and contiguous.

    Shard sizes differ by at most one, with the larger shards first. Any column may be null.
    Duplicate rows are shuffled like distinct rows and don't cause task skew. The result depends
    only on the rows and the seed, not on the storage layout or partitioning.
    """
    if not 1 <= num_shards <= MOST_MATRIX_CELLS:
        raise ValueError(f"shards must be from 1 to {MOST_MATRIX_CELLS}")
    keyed = wrap_columns(df).withColumns(
        {name: _row_hash(df, seed, name) for name in _HASHES}
    )
    hashes = materialize(keyed.select(_HASHES))
    num_rows = hashes.count()
    target_partitions = max(math.ceil(num_rows / ROWS_PER_PARTITION), 1)
    num_partitions = min(target_partitions, MOST_MATRIX_CELLS // num_shards)
    num_buckets = min(
        math.ceil(target_partitions / num_shards), MOST_MATRIX_CELLS // num_shards
    )

    # A hot key has more rows than an average partition, so there are fewer hot keys than partitions.
    hot_keys = materialize(
        hashes.groupBy(_HASHES).count().where(col("count") > num_rows / num_partitions)
    )
    if not hot_keys.isEmpty():
        salted = _redrawn_copies(keyed.join(broadcast(hot_keys), _HASHES))
        keyed = keyed.join(broadcast(hot_keys), _HASHES, "left_anti").unionByName(
            salted
        )
        hashes = hashes.join(broadcast(hot_keys), _HASHES, "left_anti").union(
            salted.select(_HASHES)
        )

    source = pmod("draw", lit(num_partitions))
    allocations = _build_allocation_table(
        hashes.groupBy(source).count(), num_partitions, num_shards, seed
    )

    def assign_shards(hashed_df: DataFrame) -> DataFrame:
        permuted = _permute_within_partitions(
            hashed_df.withColumn("source", source), seed
        )
        shard = size(F.filter("ends", lambda end: end < col("place")))
        shuffle_key = xxhash64(lit(seed), "source", "place")
        shard_cols = {
            "shard": shard,
            "redraw": shuffle_key,
            "bucket": pmod(shuffle_key, lit(num_buckets)),
        }
        return (
            permuted.join(broadcast(allocations), "source")
            .withColumns(shard_cols)
            .drop("ends")
        )

    # A first pass over just the hashes computes each bucket's start offset within its shard.
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("bucket")) - col(
        "count"
    )
    bucket_sizes = assign_shards(hashes).groupBy("shard", "bucket").count()
    bucket_offsets = materialize(
        bucket_sizes.select("shard", "bucket", offset.alias("start"))
    )

    bucket_window = Window.partitionBy("shard", "bucket").orderBy(
        "redraw", "source", "place"
    )
    sharded = assign_shards(keyed).join(broadcast(bucket_offsets), ["shard", "bucket"])
    slot = col("start") + row_number().over(bucket_window) - 1
    return unwrap_columns(sharded.withColumn("slot", slot), "shard", "slot")


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def communication_matrix(counts: np.ndarray, num_shards: int, seed: int) -> np.ndarray:
    """Sample how many of each partition's `counts` rows a uniform shuffle sends to each shard."""
    rng = np.random.default_rng(seed % 2**64)
    base_size, remainder = divmod(int(counts.sum()), num_shards)
    matrix = np.empty((len(counts), num_shards), np.int64)
    remaining_counts = counts
    for shard in range(num_shards):
        matrix[:, shard] = _sample_hypergeometric(
            remaining_counts, base_size + (shard < remainder), rng
        )
        remaining_counts = remaining_counts - matrix[:, shard]
    return matrix


def _sample_hypergeometric(
    counts: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample `sample_size` rows without replacement, and return the count per partition.

    NumPy's sampler is limited to a billion rows, so this uses repeated Bernoulli sampling. An
    oversized sample becomes the population for the next round, and any other is accepted. Every row
    has the same inclusion probability, so the distribution is exact.
    """
    accepted = np.zeros_like(counts)
    while sample_size:
        sampled = rng.binomial(counts, sample_size / counts.sum())
        if sampled.sum() > sample_size:
            counts = sampled
        else:
            accepted = accepted + sampled
            counts = counts - sampled
            sample_size = sample_size - sampled.sum()
    return accepted


def _redrawn_copies(duplicates: DataFrame) -> DataFrame:
    """Deduplicate the rows, then regenerate `count` copies of each with a salted `draw` hash."""
    deduplicated = materialize(duplicates.dropDuplicates(_HASHES))
    last_index = col("count") - 1
    chunk_size = ceil(sqrt("count"))
    chunks = deduplicated.withColumn(
        "first", explode(sequence(lit(0), last_index, chunk_size))
    )
    salt = explode(sequence("first", least(col("first") + chunk_size - 1, last_index)))
    copies = repartition_by_key(chunks, "draw", "first").withColumn("copy", salt)
    return copies.select("row", xxhash64(*_HASHES, "copy").alias("draw"), "check")


def _permute_within_partitions(df: DataFrame, seed: int) -> DataFrame:
    """Assign each row a random one-based position (`place`) within its `source` partition."""
    # Duplicates are adjacent when sorted by hash, so permute the row numbers instead.
    source_window = Window.partitionBy("source")
    numbered = df.withColumn(
        "number", row_number().over(source_window.orderBy(_HASHES))
    )
    random_order = source_window.orderBy(
        xxhash64(lit(seed), lit("place"), "source", "number"), "number"
    )
    return numbered.withColumn("place", row_number().over(random_order))


def _build_allocation_table(
    sizes: DataFrame, num_partitions: int, num_shards: int, seed: int
) -> DataFrame:
    """Return each `source` partition with the cumulative sums of its matrix row as `ends`."""
    counts = np.zeros(num_partitions, np.int64)
    for source, count in sizes.collect():
        counts[source] = count
    cumulative_counts = long_array(
        communication_matrix(counts, num_shards, seed).cumsum(axis=1).flat
    )
    ends = F.slice(
        cumulative_counts, (col("id") * num_shards + 1).cast("int"), num_shards
    )
    sources = sizes.sparkSession.range(num_partitions, numPartitions=1)
    return materialize(sources.select("id", ends).toDF("source", "ends"))


def _row_hash(df: DataFrame, seed: int, salt: str) -> Column:
    """Return a seeded hash of all fields of the wrapped row. Each salt gives an independent hash."""
    hash_inputs = []
    for name, dtype in df.dtypes:
        value = col("row")[name]
        # Spark's hash skips nulls and doesn't support maps or variants.
        is_unhashable = "map<" in dtype or "variant" in dtype
        hash_inputs += [
            value.isNull(),
            value.cast("string") if is_unhashable else value,
        ]
    return xxhash64(lit(seed), lit(salt), *hash_inputs)
