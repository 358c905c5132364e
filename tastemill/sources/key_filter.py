"""Semi and anti joins that prefilter a large table so that only candidate matches are shuffled.

When the key set is too large to broadcast, a split-block Bloom filter of the keys is broadcast
instead. It has no false negatives, and an exact join removes the false positives.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tastemill.partitioning import get_broadcast_threshold, estimated_bytes

# Tables below this size are cheaper to shuffle than to prefilter.
LEAST_FILTERED_BYTES = 16 << 20

# Caps the filter at 64 MB (512 bits per block). More keys only raise the false positive rate.
MOST_BLOCKS = 1 << 20
_KEYS_PER_BLOCK = 48
_WORDS = [f"_word_{i}" for i in range(8)]


def with_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join `rows` with `keys` on all columns of `keys`."""
    if _should_prefilter(rows, keys):
        rows = rows.join(*_bloom_filter(rows, keys), "left_semi")
    return rows.join(keys, keys.columns, "left_semi")


def possibly_with_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter a large table without shuffling it. Keeps a superset of the `with_keys` result."""
    if estimated_bytes(rows) < LEAST_FILTERED_BYTES:
        return rows
    return rows.join(*_bloom_filter(rows, keys), "left_semi")


def without_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join `rows` with `keys` on all columns of `keys`."""
    if not _should_prefilter(rows, keys):
        return rows.join(keys, keys.columns, "left_anti")
    bloom_filter = _bloom_filter(rows, keys)
    candidates, unmatched = (
        rows.join(*bloom_filter, how) for how in ("left_semi", "left_anti")
    )
    return candidates.join(keys, keys.columns, "left_anti").unionByName(unmatched)


def _should_prefilter(rows: DataFrame, keys: DataFrame) -> bool:
    is_large = estimated_bytes(rows) >= LEAST_FILTERED_BYTES
    return is_large and estimated_bytes(keys) > get_broadcast_threshold(
        rows.sparkSession
    )


def _bloom_filter(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, Column]:
    """Return the broadcast Bloom filter blocks and the join condition that tests membership."""
    key_hash = xxhash64(
        *(col(name).cast(rows.schema[name].dataType) for name in keys.columns)
    )
    num_blocks = min(max(math.ceil(keys.count() / _KEYS_PER_BLOCK), 1), MOST_BLOCKS)

    def get_block_id(hashed: Column) -> Column:
        return pmod(F.hash(hashed), num_blocks)

    hashed = col("_hash")
    blocks = (
        keys.select(key_hash.alias("_hash"), get_block_id(key_hash).alias("_block"))
        .repartition("_block")
        .groupBy("_block")
        .agg(*(bit_or(mask).alias(word) for word, mask in _bits(hashed).items()))
    )
    bit_checks = (
        col(word).bitwiseAND(mask) != 0 for word, mask in _bits(key_hash).items()
    )
    return broadcast(blocks), reduce(
        and_, bit_checks, col("_block") == get_block_id(key_hash)
    )


def _bits(hashed: Column) -> dict[str, Column]:
    """Return a single-bit mask per word, each derived from a different 6-bit slice of the hash."""
    one = lit(1).cast("long")
    offsets = (shiftright(hashed, 6 * i).bitwiseAND(63) for i in range(len(_WORDS)))
    return dict(
        zip(
            _WORDS,
            (call_function("shiftleft", one, offset.cast("int")) for offset in offsets),
        )
    )
