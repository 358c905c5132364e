"""Streams match batch results for any micro-batching and recover from failures around commits."""

import os
from pathlib import Path

import pytest

from tastemill.plans.exchange import bad_rating_lines
from tastemill.plans.preferences import unmatched_titles
from tastemill.settings import StreamSettings
from tastemill.sources.store import TableStore
from tastemill.streaming import curation, intake, updates
from tests.odd_tables import odd_tables
from tests.support import assert_matches_sql, stop_at_publication, write_tables

ONE_FILE_PER_BATCH = StreamSettings(files_per_batch=1)


def run_with_stops(spark, tmp_path, output_dir, job, table):
    """Stream `table` as four files, interrupting once before and once after a batch commit."""
    tables = odd_tables()
    rows = tables.pop(table)
    data_dir = write_tables(tmp_path / "input", **tables)
    for file_index in range(3):
        write_tables(data_dir, **{table: rows[file_index::4]})
    with stop_at_publication(2):
        job(spark, data_dir, output_dir, pace=ONE_FILE_PER_BATCH)
    with stop_at_publication(1, published=True):
        job(spark, data_dir, output_dir, pace=ONE_FILE_PER_BATCH)
    write_tables(data_dir, **{table: rows[3::4]})
    return job(spark, data_dir, output_dir, pace=ONE_FILE_PER_BATCH)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (curation.stream_top_movies, "ratings"),
        (curation.stream_active_users, "ratings"),
        (curation.stream_curated_ratings, "ratings"),
        (updates.stream_latest_ratings, "rating_updates"),
        (updates.stream_daily_activity, "rating_updates"),
    ],
)
def test_matches_sql_across_batches_and_restarts(
    spark, odd_dir, tmp_path, output_dir, job, table
):
    assert_matches_sql(
        run_with_stops(spark, tmp_path, output_dir, job, table), job, odd_dir
    )


def test_emitted_rows_are_evicted_from_buffer(
    spark, odd_dir, tmp_path, output_dir, monkeypatch
):
    monkeypatch.setattr(curation, "BATCHES_PER_SWEEP", 1)
    job = curation.stream_curated_ratings
    curated = run_with_stops(spark, tmp_path, output_dir, job, "ratings")
    assert_matches_sql(curated, job, odd_dir)
    buffered = TableStore(spark, output_dir).read("held_ratings")
    assert (
        not buffered.isEmpty()
        and buffered.join(curated, "user_id", "left_semi").isEmpty()
    )


def test_every_line_is_loaded_or_quarantined_exactly_once(
    spark, odd_dir, tmp_path, output_dir
):
    job = intake.stream_load_rating_lines
    line_counts = run_with_stops(spark, tmp_path, output_dir, job, "rating_lines")
    assert_matches_sql(line_counts, job, odd_dir)
    store = TableStore(spark, output_dir)
    assert_matches_sql(store.read("bad_rating_lines"), bad_rating_lines, odd_dir)
    valid_count = sum(row.good_count for row in line_counts.collect())
    assert store.read("delivered_ratings").count() == valid_count


def test_every_unmatched_title_is_reported_exactly_once(
    spark, odd_dir, tmp_path, output_dir
):
    job = intake.stream_preference_intake
    validation_results = run_with_stops(spark, tmp_path, output_dir, job, "preferences")
    assert_matches_sql(validation_results, job, odd_dir)
    reported = TableStore(spark, output_dir).read("unmatched_titles")
    assert_matches_sql(reported, unmatched_titles, odd_dir)


def test_stream_starts_with_empty_source_directory(
    spark, odd_dir, tmp_path, output_dir
):
    tables = odd_tables()
    job = curation.stream_active_users
    data_dir = write_tables(tmp_path / "input", movie_catalog=tables["movie_catalog"])
    Path(data_dir, "ratings.parquet").mkdir()
    assert job(spark, data_dir, output_dir).isEmpty()
    write_tables(data_dir, ratings=tables["ratings"])
    assert_matches_sql(job(spark, data_dir, output_dir), job, odd_dir)


def test_file_with_old_modification_time_is_processed(
    spark, odd_dir, tmp_path, output_dir
):
    rows = odd_tables()["rating_updates"]
    job = updates.stream_latest_ratings
    data_dir = write_tables(tmp_path / "input", rating_updates=rows[:100])
    job(spark, data_dir, output_dir)
    write_tables(data_dir, rating_updates=rows[100:])
    os.utime(max(Path(data_dir, "rating_updates.parquet").iterdir()), (0, 0))
    assert_matches_sql(job(spark, data_dir, output_dir), job, odd_dir)


@pytest.mark.parametrize(
    "job", [updates.stream_latest_ratings, updates.stream_daily_activity]
)
def test_unbounded_state_uses_rocksdb_state_store(spark, odd_dir, output_dir, job):
    job(spark, odd_dir, output_dir)
    (offset_file,) = Path(output_dir).glob("_streams/*/offsets/0")
    assert "RocksDBStateStoreProvider" in offset_file.read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
