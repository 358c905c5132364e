"""Tests that shards have exact sizes and contiguous slots, and that the shuffle is uniform."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, create_map, lit, when

from tastemill.llm import sharding
from tastemill.llm.sharding import (
    communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import assert_built_ins_only, documents, unruly_rows
from tests.support import assert_same_rows, tuples


def places(num_rows, num_shards):
    return [(i % num_shards, i // num_shards) for i in range(num_rows)]


@pytest.mark.parametrize("shards", [1, 4, 100])
def test_assigns_each_row_a_unique_shard_slot(spark, shards):
    docs = documents(spark, unruly_rows()).withColumn(
        "tags", create_map(lit("k"), "lang")
    )
    sharded_df = shuffle_into_shards(docs, shards)
    result = sharded_df.toArrow()
    assert_same_rows(result.select(docs.columns), docs)
    assert_same_rows(
        result.select(["shard", "slot"]), places(len(unruly_rows()), shards)
    )
    assert_built_ins_only(sharded_df)


@pytest.mark.parametrize("most_cells", [30, 1 << 20])
def test_shuffle_is_uniform_and_deterministic(spark, monkeypatch, most_cells):
    monkeypatch.setattr(sharding, "MOST_MATRIX_CELLS", most_cells)
    df = spark.range(20_000)
    baseline, repartitioned, reseeded = (
        np.array(tuples(shuffle_into_shards(input_df, 7, seed=seed).sort("id")))
        for input_df, seed in ((df, 0), (df.repartition(5), 0), (df, 1))
    )
    assert_same_rows(baseline[:, 1:].tolist(), places(20_000, 7))
    assert (baseline == repartitioned).all()
    assert np.abs(np.corrcoef(baseline.T)[0, 1:]).max() < 0.03
    assert np.mean(baseline[:, 1] == reseeded[:, 1]) == pytest.approx(1 / 7, abs=0.01)


def test_duplicates_share_a_shard_at_chance_rate(spark):
    duplicated_df = spark.range(5000).union(spark.range(5000))
    shards = np.array(
        tuples(shuffle_into_shards(duplicated_df, 8).sort("id").select("shard"))
    )
    assert np.mean(shards[::2] == shards[1::2]) == pytest.approx(1 / 8, abs=0.02)


def test_heavily_duplicated_rows_are_preserved_without_skew(spark, monkeypatch):
    max_partition_sizes = []

    def communication_matrix_spy(counts, shards, seed):
        max_partition_sizes.append(counts.max())
        return communication_matrix(counts, shards, seed)

    monkeypatch.setattr(sharding, "communication_matrix", communication_matrix_spy)
    value = when(col("id") >= 5000, col("id")).when(col("id") >= 4001, -1)
    df = spark.range(12_000).select(value.alias("value"), create_map(lit(1), value))
    baseline, repartitioned = (
        tuples(shuffle_into_shards(input_df, 5).select("value", "shard", "slot"))
        for input_df in (df, df.repartition(3))
    )
    assert_same_rows(baseline, repartitioned)
    assert_same_rows([row[:1] for row in baseline], df.select("value"))
    assert_same_rows([row[1:] for row in baseline], places(12_000, 5))
    assert max(max_partition_sizes) < 1.5 * sharding.ROWS_PER_PARTITION
    nulls_per_shard = np.bincount(
        [shard for value, shard, _ in baseline if value is None]
    )
    assert nulls_per_shard == pytest.approx(np.full(5, 800), abs=80)


def test_matrix_follows_hypergeometric_distribution():
    samples = [
        communication_matrix(np.array([3, 0, 5]), 2, seed)[0, 0] for seed in range(4000)
    ]
    assert np.bincount(samples) / 4000 == pytest.approx(
        np.array([5, 30, 30, 5]) / 70, abs=0.025
    )


def test_matrix_is_exact_for_a_trillion_rows():
    counts = np.arange(1000) * 2_000_003
    matrix = communication_matrix(counts, 24, seed=-1)
    assert (matrix.sum(axis=1) == counts).all() and matrix.min() >= 0
    assert np.ptp(matrix.sum(axis=0)) <= 1


def test_write_shards_round_trip(spark, tmp_path):
    sharded_df = shuffle_into_shards(spark.range(3000), 3)
    write_shards(sharded_df, output_dir := str(tmp_path / "shards"))
    assert_same_rows(
        spark.read.parquet(output_dir).select(sharded_df.columns), sharded_df
    )
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        assert (np.diff(pq.read_table(file)["slot"]) > 0).all()
