"""Tests that Bloom filtering avoids shuffling unchanged rows when reading a table with upserts."""

import re

import pytest
from pyspark.sql.functions import lit

from tastemill.plans.maintenance import maintain_movie_stats
from tastemill.sources import key_filter
from tastemill.sources.store import TableStore
from tests.support import assert_matches_sql, assert_same_rows, get_physical_plan


@pytest.fixture(autouse=True)
def filter_small_tables(monkeypatch, no_broadcast):
    monkeypatch.setattr(key_filter, "LEAST_FILTERED_BYTES", 0)


def get_max_shuffle_rows(df):
    counts = re.findall(r"ShuffleQueryStage.*rowCount=([^)]+)", get_physical_plan(df))
    return max(map(float, counts))


def test_unchanged_rows_are_not_shuffled(spark, output_dir):
    store = TableStore(spark, output_dir)
    updates_df = spark.range(0, 20_000, 20)
    store.replace("steps", spark.range(20_000).withColumn("step", lit(0)), ["id"])
    store.upsert("steps", updates_df.withColumn("step", lit(1)), ["id"])

    full_df = store.read("steps")
    filtered_df = store.read("steps", keys=spark.range(1000))
    for df, count in ((full_df, 20_000), (filtered_df, 1000)):
        assert_same_rows(df.collect(), [(n, int(n % 20 == 0)) for n in range(count)])
        assert get_max_shuffle_rows(df) < 2000


@pytest.mark.parametrize(("key_count", "most_blocks"), [(0, 99), (900, 99), (900, 1)])
def test_matches_standard_joins_even_when_bloom_filter_is_saturated(
    spark, monkeypatch, key_count, most_blocks
):
    monkeypatch.setattr(key_filter, "MOST_BLOCKS", most_blocks)
    df = spark.range(4000).selectExpr(
        "nullif(id % 2000, 5) a", "string(id % 2) b", "id"
    )
    keys_df = spark.range(key_count).selectExpr(
        "int(nullif(id % 800, 7)) a", "string(id % 2) b"
    )
    for func, how in (
        (key_filter.with_keys, "left_semi"),
        (key_filter.without_keys, "left_anti"),
    ):
        assert_same_rows(func(df, keys_df), df.join(keys_df, ["a", "b"], how))


def test_each_update_batch_applies_bloom_filter_to_history(spark, odd_dir, monkeypatch):
    filter_calls = []

    def bloom_filter_spy(df, keys_df, bloom_filter=key_filter._bloom_filter):
        filter_calls.append(keys_df.columns)
        return bloom_filter(df, keys_df)

    monkeypatch.setattr(key_filter, "_bloom_filter", bloom_filter_spy)
    assert_matches_sql(
        maintain_movie_stats(spark, odd_dir), maintain_movie_stats, odd_dir
    )
    # Both batches filter the initial snapshot; the second also filters the first batch's delta.
    assert filter_calls.count(["user_id", "movie_id"]) == 3
