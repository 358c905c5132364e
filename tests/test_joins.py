"""Tests that lookup joins match standard joins and salt hot keys."""

import pytest
from pyspark.sql.functions import col, lit, nullif, repeat, spark_partition_id, when

from tastemill.operators import joins, sketches
from tastemill.operators.curation import keep_frequent
from tastemill.operators.joins import KeySalter, lookup_join, repeated_join
from tastemill.partitioning import (
    get_broadcast_threshold,
    estimated_bytes,
    fits_broadcast,
    measured_bytes,
)
from tastemill.session import session_settings
from tastemill.sources.scratch import materialize
from tests.support import assert_same_rows, get_physical_plan

ROW_COUNT = 24_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows share one key."""
    key = when(col("id") % 2 == 0, 7).otherwise(nullif(col("id") % 1000, lit(1)))
    return spark.range(ROW_COUNT, numPartitions=24).select(key.alias("key"))


@pytest.fixture
def lookup(spark):
    return spark.range(0, 1400, 7).select(
        col("id").cast("int").alias("key"), col("id") * 2
    )


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(skewed, lookup, how):
    assert_same_rows(
        lookup_join(skewed, lookup, "key", how), skewed.join(lookup, "key", how)
    )


@pytest.mark.usefixtures("no_broadcast")
def test_hot_key_is_spread_across_partitions(spark, skewed, lookup):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(skewed, lookup, "key", "left")
        assert "Broadcast" not in get_physical_plan(joined_df)
        sizes = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in sizes) < ROW_COUNT / 4


def test_lookup_is_broadcast_when_actual_size_is_small(spark):
    large_df = spark.range(3_000_000)
    small_df = large_df.groupBy((col("id") % 3).alias("id")).count()
    plan = get_physical_plan(lookup_join(large_df, small_df, "id"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.usefixtures("either_join")
def test_repeated_join_supports_multiple_lookups(skewed, lookup):
    with repeated_join(skewed, materialize(lookup.select("key")), "key") as join:
        for right_df in (lookup, lookup.where("key > 100")):
            assert_same_rows(join(right_df), skewed.join(right_df, "key"))
    assert not skewed.storageLevel.useMemory


def test_large_highly_compressed_lookup_is_not_broadcast(spark):
    title = repeat(lit("Again and again "), 625).alias("title")
    lookup = materialize(spark.range(100_000).select("id", title))
    assert (
        estimated_bytes(lookup) < get_broadcast_threshold(spark)
        and measured_bytes(lookup) > 10**9
    )

    df = spark.range(3_000_000)
    with repeated_join(df, lookup.select("id"), "id") as join:
        for joined_df in (lookup_join(df, lookup, "id"), join(lookup)):
            assert "SortMergeJoin" in get_physical_plan(joined_df)


def test_many_rows_in_small_files_are_not_broadcast(spark, tmp_path):
    spark.range(3_000_000).select(lit(7).alias("id")).write.parquet(
        path := f"{tmp_path}/a b%"
    )
    parquet_df = spark.read.parquet(path)
    assert estimated_bytes(parquet_df) < get_broadcast_threshold(spark)
    assert not fits_broadcast(parquet_df) and fits_broadcast(parquet_df.distinct())


@pytest.mark.usefixtures("either_join")
def test_materialized_lookup_is_not_copied(skewed, lookup):
    materialized_df = materialize(lookup.toDF("key", "twice"))
    joined_df = lookup_join(
        skewed, materialized_df.where("key > 0").select("key"), "key"
    )
    assert set(materialized_df.inputFiles()) <= set(joined_df.inputFiles())


@pytest.mark.usefixtures("no_broadcast")
def test_sketch_is_skipped_when_key_counts_are_known(spark, skewed, monkeypatch):
    monkeypatch.delattr(joins, "frequent_values")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        df = keep_frequent(skewed, "key", 100)
        sizes = [
            row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(sizes) > ROW_COUNT / 2 and max(sizes) < ROW_COUNT / 4


@pytest.mark.parametrize("largest_sketch", [1_000_000, 1000])
def test_all_hot_keys_are_detected(spark, monkeypatch, largest_sketch):
    monkeypatch.setattr(sketches, "_MOST_TRACKED_VALUES", largest_sketch)
    key = when(col("id") < 150_000, col("id") % 1500).otherwise(col("id"))
    df = spark.range(200_000).select(key.alias("key"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        assert len(KeySalter(df, ["key"]).hot_keys) == 1500
