"""Joins of a large, possibly skewed table with a lookup table of any size.

A small enough lookup is broadcast to avoid shuffling the large table. Otherwise both are shuffled,
and each hot key is salted across a number of tasks proportional to its share of the rows.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tastemill.operators.sketches import frequent_values
from tastemill.partitioning import (
    fits_broadcast,
    shuffle_partitions,
    repartition_by_key,
)
from tastemill.sources.scratch import ensure_materialized

_SALT = "_salt"

# A salt bucket is a fraction of an average task's rows, so partition collisions cause little skew.
_PIECES_PER_TASK = 4


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join `rows`, which may have hot keys, with `lookup`, which must not.

    `how` is "inner", "left", "left_semi" or "left_anti". Hot keys are found in an extra pass over
    `rows`, unless `counts` is given: a materialized table of frequent keys and their row `count`.
    """
    key = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), key, how)

    if fits_broadcast(distinct_keys := rows.select(*key).distinct()):
        lookup = lookup.join(broadcast(distinct_keys), key, "left_semi")
    # The size estimate ignores filters and aggregations, so materialize to measure the actual size.
    lookup = ensure_materialized(lookup)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), key, how)

    salter = KeySalter(rows, key, counts)
    return salter.join(salter.shuffled_rows(), lookup, how)


def semi_join(
    rows: DataFrame, lookup: DataFrame, *key: str, counts: DataFrame | None = None
) -> DataFrame:
    """Keep the rows whose key occurs in `lookup`."""
    return lookup_join(rows, lookup.select(*key), key, "left_semi", counts).select(
        *rows.columns
    )


def anti_join(rows: DataFrame, lookup: DataFrame, *key: str) -> DataFrame:
    """Drop the rows whose key occurs in `lookup`."""
    return lookup_join(rows, lookup.select(*key), key, "left_anti").select(
        *rows.columns
    )


@contextmanager
def repeated_join(
    rows: DataFrame, like: DataFrame, on: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Prepare `rows` for repeated inner joins with lookups similar in size to `like`.

    Yields a function that joins one lookup. If the lookups are too large to broadcast, hot key
    detection and the shuffle of `rows` run once rather than in every iteration.
    """
    if fits_broadcast(like):
        yield lambda lookup: lookup_join(rows, lookup, on)
        return

    salter = KeySalter(rows, [on])
    cached = salter.shuffled_rows().sortWithinPartitions(on, _SALT).persist()
    try:
        # Spark only knows the partitioning and sort order of a cache once it is populated.
        cached.count()
        yield lambda lookup: salter.join(cached, lookup, "inner")
    finally:
        cached.unpersist()


class KeySalter:
    """Splits each hot key of `rows` into salt buckets for a shuffle join.

    Attributes:
        hot_keys: The number of salt buckets each hot key needs, by key hash. A key is hot if it
            has more rows than one bucket holds, so there are only a few per shuffle partition.
    """

    def __init__(
        self, rows: DataFrame, key: list[str], counts: DataFrame | None = None
    ) -> None:
        key_hash = xxhash64(
            *(col(name).cast(rows.schema[name].dataType) for name in key)
        )
        total_buckets = _PIECES_PER_TASK * shuffle_partitions(rows.sparkSession)
        if counts is None:
            frequent_keys = frequent_values(rows, key_hash, 2 * total_buckets)
        else:
            total = counts.agg(F.sum("count")).scalar()
            frequent_keys = counts.select(
                key_hash.alias("value"), "count", total.alias("total")
            )
        buckets = ceil(total_buckets * (col("count") / col("total")))
        self.hot_keys = dict(
            frequent_keys.where(buckets > 1).select("value", buckets).collect()
        )
        self._rows, self._key, self._pieces = (
            rows,
            key,
            _pieces(key_hash, self.hot_keys),
        )

    def shuffled_rows(self) -> DataFrame:
        """Repartition the rows by join key and salt."""
        # The partition id separates even identical rows and, unlike a random number, is stable
        # across task retries.
        salted = self._rows.withColumn(_SALT, spark_partition_id() % self._pieces)
        return repartition_by_key(salted, *self._key, _SALT)

    def join(self, shuffled_rows: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        """Join the shuffled rows with `lookup`, replicating each lookup row per salt bucket."""
        replicated = lookup.withColumn(
            _SALT, explode(sequence(lit(0), self._pieces - 1))
        )
        # Without the hint, Spark would broadcast a lookup that is only small on disk.
        return shuffled_rows.join(
            replicated.hint("merge"), [*self._key, _SALT], how
        ).drop(_SALT)


def _pieces(key_hash: Column, hot_keys: dict[int, int]) -> Column:
    """Return a key's salt bucket count, rounded up to a power of two to limit set lookups."""
    hashes_by_bucket_count = defaultdict(list)
    for hash_value, required_buckets in hot_keys.items():
        hashes_by_bucket_count[1 << (required_buckets - 1).bit_length()].append(
            hash_value
        )
    num_buckets = lit(1)
    for count, hashes in sorted(hashes_by_bucket_count.items()):
        num_buckets = when(key_hash.isin(hashes), count).otherwise(num_buckets)
    return num_buckets
