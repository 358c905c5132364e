"""Semi-join and anti-join documents by id, using a Bloom filter to avoid shuffling unmatched rows.

A Bloom filter of the join keys is broadcast, and only the rows that pass it take part in the exact
join. The filter has a fixed maximum size. Too many keys saturate it, and then all rows are joined.
"""

from pyspark.sql import DataFrame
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

from tastemill.sources.scratch import materialize

# Maximum filter size in 64-bit words. Each key sets three bits within a single word.
FILTER_WORDS = 1 << 20


def bloom_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match a row of the materialized `keys_df` on all of its columns."""
    return _split_by_bloom_filter(df, keys_df)[0].join(
        keys_df, keys_df.columns, "left_semi"
    )


def bloom_anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no match in `keys_df`: the complement of `bloom_semi_join`."""
    candidates, non_matches = _split_by_bloom_filter(df, keys_df)
    return non_matches.unionByName(
        candidates.join(keys_df, keys_df.columns, "left_anti")
    )


def _split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    key_hash = xxhash64(
        *(col(name).cast(df.schema[name].dataType) for name in keys_df.columns)
    )
    word_index = pmod(key_hash, lit(FILTER_WORDS))
    mask = lit(0).cast("bigint")
    for shift in (40, 48, 56):
        bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_index)
        )

    bloom_filter = materialize(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return tuple(
        df.join(broadcast(bloom_filter), might_contain, how)
        for how in ("left_semi", "left_anti")
    )
