"""Partition a table into contiguous id ranges, for processing in id order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    octet_length,
    sort_array,
    when,
    xxhash64,
)

from tastemill.llm.frames import long_array, or_empty
from tastemill.sources.scratch import materialize

# Approximate cap on the range count. Beyond it, ranges grow instead, which bounds the boundary list.
MAX_ID_RANGES = 1 << 16

_SAMPLES_PER_RANGE = 16
_ROW_BYTES = 64


def id_sort_key(key: Column | str) -> Column:
    """Convert an integer id to a sort key that orders nulls first."""
    return coalesce(key, lit(-(2**63))).cast("bigint")


class Runs:
    """Partitions ids into ranges of about `target_bytes` of text each.

    Rows are sampled by id hash, with probability proportional to their size, and every n-th sampled
    id starts a new range. Unlike those of `repartitionByRange`, the ranges are balanced by bytes
    and deterministic: they don't depend on the input partitioning, the cluster or the task attempt.
    """

    def __init__(self, docs: DataFrame, key: str, text: str, target_bytes: int) -> None:
        row_size = octet_length(or_empty(text)).cast("bigint") + _ROW_BYTES
        sizes = materialize(
            docs.select(id_sort_key(key).alias("id"), row_size.alias("size"))
        )
        total_bytes, min_id = sizes.agg(F.sum("size"), F.min("id")).fillna(0).first()

        bytes_per_sample = (
            max(target_bytes, total_bytes / MAX_ID_RANGES) / _SAMPLES_PER_RANGE
        )
        is_sampled = xxhash64("id") / 2.0**64 + 0.5 < col("size") / bytes_per_sample
        sampled_ids = sort_array(collect_set("id"))
        boundaries = F.filter(
            sampled_ids, lambda _, index: (index + 1) % _SAMPLES_PER_RANGE == 0
        )
        boundary_ids = sizes.where(is_sampled).agg(boundaries).first()[0]
        self.count = 1 + len(boundary_ids)
        self._starts = long_array([min_id, *boundary_ids])

    def number(self, key: Column | str) -> Column:
        """Return the zero-based index of the range that contains an id, using binary search."""

        def advance(range_index: Column, step: Column) -> Column:
            can_advance = get(self._starts, range_index + step) <= id_sort_key(key)
            return when(can_advance, range_index + step).otherwise(range_index)

        steps = [1 << power for power in reversed(range(self.count.bit_length()))]
        return aggregate(lit(steps), lit(0), advance)

    def first_id(self, range_index: Column) -> Column:
        """Return the `id_sort_key` of the first row in a range."""
        return get(self._starts, range_index)
