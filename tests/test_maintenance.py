"""Tests that merges give the same tables when updates are batched, replayed or interrupted."""

from datetime import datetime

import pytest

from tastemill.plans import maintenance
from tastemill.sources import csv_files, store
from tastemill.sources.store import TableStore
from tests.odd_tables import odd_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    stop_at_publication,
    tuples,
    write_tables,
)

DAYS = [datetime(2024, 1, day) for day in (1, 2, 3)]


@pytest.mark.parametrize(
    "job", [maintenance.upsert_ratings, maintenance.maintain_movie_stats]
)
def test_merges_updates_across_separate_runs(spark, odd_dir, tmp_path, output_dir, job):
    tables = odd_tables()
    updates = tables["rating_updates"]
    for run, rows in enumerate([updates[300:], updates[:400]]):
        data_dir = write_tables(
            tmp_path / str(run), ratings=tables["ratings"], rating_updates=rows
        )
        result_df = job(spark, data_dir, output_dir)
    assert_matches_sql(result_df, job, odd_dir)


@pytest.mark.parametrize("job", [maintenance.upsert_ratings, maintenance.upsert_movies])
def test_upsert_is_idempotent(spark, odd_dir, output_dir, job):
    with stop_at_publication(2):
        job(spark, odd_dir, output_dir)
    for _ in range(2):
        assert_matches_sql(job(spark, odd_dir, output_dir), job, odd_dir)


def test_upsert_writes_only_changed_rows(spark, odd_dir, output_dir):
    for _ in range(2):
        maintenance.upsert_ratings(spark, odd_dir, output_dir)
    _, delta_dir = TableStore(spark, output_dir).folders("rating_versions")
    assert spark.read.parquet(delta_dir).where("update_id IS NULL").isEmpty()


@pytest.mark.parametrize("published", [False, True])
def test_batches_are_not_double_counted_after_restart(
    spark, odd_dir, output_dir, published
):
    job = maintenance.maintain_movie_stats
    with stop_at_publication(4, published):
        job(spark, odd_dir, output_dir, batches=3)
    assert_matches_sql(job(spark, odd_dir, output_dir), job, odd_dir)


def test_upsert_into_bucketed_history(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(store, "BYTES_PER_BUCKET", 2000)
    job = maintenance.upsert_ratings
    assert_matches_sql(job(spark, odd_dir), job, odd_dir)


@pytest.mark.parametrize("batches", [1, 2, 3])
def test_corrected_outlier_causes_no_precision_loss(spark, tmp_path, batches):
    ratings = [(1, 7, 4.0, DAYS[0]), (2, 7, 3.0, DAYS[0])]
    updates = [(1, 3, 7, 1e18, DAYS[1], DAYS[1]), (2, 3, 7, 5.0, DAYS[2], DAYS[2])]
    data_dir = write_tables(tmp_path, ratings=ratings, rating_updates=updates)
    stats_df = maintenance.maintain_movie_stats(spark, data_dir, batches=batches)
    assert_same_rows(stats_df, [(7, 2, 3, 4.0)])


def test_refresh_is_atomic_and_idempotent(spark, odd_dir, output_dir):
    def read_curated():
        rows = tuples(TableStore(spark, output_dir).read("top_ratings"))
        assert_same_rows(
            csv_files.read_ratings(spark, f"{output_dir}/ratings_csv"), rows
        )
        return {row[:2]: row[2] for row in rows}

    job = maintenance.refresh_curated_dataset
    with stop_at_publication(2):
        job(spark, odd_dir, output_dir)
    before = read_curated()
    changed_keys = {row[:2] for row in tuples(job(spark, odd_dir, output_dir))}
    after = read_curated()
    assert changed_keys == {key for key, _ in before.items() ^ after.items()} != set()
    assert job(spark, odd_dir, output_dir).isEmpty() and read_curated() == after


def test_movie_deduplication_preserves_ratings_and_is_idempotent(
    spark, tmp_path, output_dir
):
    movies = [
        (3, "A", "x"),
        (2, "A", "y"),
        (9, "A"),
        (4, "a"),
        (5, ""),
        (6, ""),
        (7, None),
    ]
    ratings = [(1, 2, 4.0), (1, 3, 2.0), (1, 3, None), (1, 6, 1.0), (1, 8, 5.0)]
    data_dir = write_tables(tmp_path / "first", movies=movies, ratings=ratings)
    merged = maintenance.merge_duplicate_movies(spark, data_dir, output_dir)
    unmerged = [
        (movie, title, None, 0, 0, 0, None)
        for movie, title in (*movies[3:5], movies[6])
    ]
    assert_same_rows(
        merged, [(2, "A", "y", 2, 3, 2, 3.0), (6, "", None, 0, 1, 0, 1.0), *unmerged]
    )

    table_store = TableStore(spark, output_dir)
    assert_same_rows(table_store.read("merged_ids"), [(3, 2), (9, 2)])
    assert_same_rows(
        table_store.read("ratings").select("movie_id"), zip([2, 2, 2, 6, 8])
    )
    tables = {name: tuples(table_store.read(name)) for name in ("movies", "ratings")}
    rerun = maintenance.merge_duplicate_movies(
        spark, write_tables(tmp_path / "second", **tables)
    )
    assert_same_rows(rerun.select("merged_count", "moved_count"), [(0, 0)] * 5)
