"""Tests that model-free jobs give exact results when the catalog spans several pages or blocks."""

from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tastemill.operators import audiences, catalog_lists
from tastemill.plans import model_free
from tastemill.sources.store import TableStore
from tests.support import assert_matches_sql, tuples


@pytest.mark.parametrize(
    "job",
    [
        model_free.recommendation_candidates,
        model_free.baseline_recommendations,
        model_free.co_rated_movies,
        model_free.co_liked_recommendations,
    ],
)
def test_catalog_larger_than_a_page(spark, odd_dir, monkeypatch, job):
    monkeypatch.setattr(catalog_lists, "MOVIES_PER_PAGE", 33)
    monkeypatch.setattr(catalog_lists, "CANDIDATES_PER_BLOCK", 9)
    monkeypatch.setattr(audiences, "MOVIES_PER_BLOCK", 16)
    monkeypatch.setattr(audiences, "MOST_ROWS_PER_PART", 500)
    assert_matches_sql(job(spark, odd_dir), job, odd_dir)


def test_report_is_written_in_display_order(spark, odd_dir, output_dir):
    ranked_df = model_free.baseline_recommendations(spark, odd_dir, list_length=2)
    model_free.recommendation_report(spark, odd_dir, output_dir, ranked=ranked_df)
    path = Path(*TableStore(spark, output_dir).folders("report_lines"))
    rows = [
        row for file in path.glob("*.parquet") for row in tuples(pq.read_table(file))
    ]
    assert rows
    for _, group in groupby(rows, key=lambda row: row[0]):
        assert [row[1:3] for row in group] == [
            (s, p) for s in ("top", "bottom") for p in range(3)
        ]


def test_single_user_candidates_are_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(catalog_lists, "CANDIDATES_PER_BLOCK", 5)
    liked = spark.range(200).select(
        lit(1).alias("user_id"), col("id").alias("movie_id")
    )
    co_likes = spark.range(40_000).selectExpr(
        "id % 200 movie_id", "id DIV 200 neighbor_id"
    )
    support_df = catalog_lists.support_rows(
        liked, liked.limit(0), co_likes, catalog_size=200
    )
    sizes = [
        size for _, size in tuples(support_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(sizes) == 40_000 and max(sizes) < 40_000 / 3
