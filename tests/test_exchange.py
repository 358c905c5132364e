"""Tests for CSV ingestion, CSV export and clustering by key."""

import csv
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import count

from tastemill.plans import exchange
from tastemill.session import session_settings
from tastemill.sources.clustered import read_clustered
from tastemill.sources.store import TableStore
from tests.odd_tables import HOT_MOVIE, HOT_USER
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_duckdb_query,
    get_physical_plan,
    write_tables,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_load_is_idempotent_and_picks_up_corrected_files(spark, tmp_path, output_dir):
    csv_dir = tmp_path / "delivery"
    csv_dir.mkdir()

    def load():
        return exchange.load_ratings_csv(
            spark, str(tmp_path), output_dir, csv_dir=str(csv_dir)
        )

    (csv_dir / "a.csv").write_text("1,2,3\n\n4,5,4.5,2020-01-01\n")
    (csv_dir / "b.csv").write_text("user,movie,rating\n7,8,1\n")
    expected = [("a.csv", 1, 1, 2, 3.0), ("a.csv", 3, 4, 5, 4.5)]
    assert_same_rows(load(), expected)
    assert_same_rows(
        TableStore(spark, output_dir).read("delivered_ratings_files"),
        [("a.csv", 2, 0, 1, None, True), ("b.csv", 1, 1, 0, 1, False)],
    )

    (csv_dir / "b.csv").write_text("7,8,1\n")
    for _ in range(2):
        assert_same_rows(load(), [*expected, ("b.csv", 1, 7, 8, 1.0)])


@pytest.fixture
def inbox(tmp_path):
    """Create a landing directory with the same file name in two daily partitions."""
    for day in (1, 2):
        (partition_dir := tmp_path / "in box" / f"day={day}").mkdir(parents=True)
        (partition_dir / "ratings.csv").write_text(f"{day},1,4\n{day},2,5\n")
    return tmp_path / "in box"


def loaded_lines(spark, csv_dir, output_dir):
    loaded_df = exchange.load_ratings_csv(spark, "", output_dir, csv_dir=str(csv_dir))
    return loaded_df.select("file_name", "line_no", "user_id")


def test_files_with_same_name_are_distinguished_by_path(spark, inbox, output_dir):
    expected = [
        (f"day={day}/ratings.csv", line, day) for day in (1, 2) for line in (1, 2)
    ]
    assert_same_rows(loaded_lines(spark, inbox, None), expected)

    (inbox / "day=2" / "ratings.csv").write_text("2,1,4\nbroken\n")
    assert_same_rows(loaded_lines(spark, f"{inbox}/", output_dir), expected[:2])


@pytest.mark.usefixtures("either_join")
def test_loads_directories_incrementally(spark, inbox, output_dir):
    names = {1: "ratings.csv", 2: f"file:{inbox}/day=2/ratings.csv"}
    expected = [(name, line, day) for day, name in names.items() for line in (1, 2)]
    assert_same_rows(loaded_lines(spark, inbox / "day=1", output_dir), expected[:2])
    for csv_dir in (inbox / "day=2", inbox):
        assert_same_rows(loaded_lines(spark, csv_dir, output_dir), expected)


def test_rejects_hidden_and_undecodable_files(spark, tmp_path, output_dir):
    (subdir := tmp_path / "movies" / "new").mkdir(parents=True)
    for name, encoding in {
        "a.csv": "utf-8",
        "_b.csv": "utf-8",
        "c.csv": "latin-1",
    }.items():
        (subdir / name).write_text("1,Café,Drama,2,3.5\n", encoding)
    (subdir / "_SUCCESS").touch()

    options = {"csv_dir": str(subdir.parent)}
    loaded_df = exchange.load_movies_csv(spark, "", output_dir, **options)
    assert_same_rows(loaded_df.select("file_name", "title"), [("new/a.csv", "Café")])
    report_df = TableStore(spark, output_dir).read("delivered_movies_files")
    assert_same_rows(
        report_df.select("file_name", "is_loaded"),
        [("new/a.csv", True), ("new/_b.csv", False), ("new/c.csv", False)],
    )
    assert_same_rows(
        exchange.bad_movie_lines(spark, "", **options).drop("line"),
        [("new/_b.csv", 0, "hidden_name"), ("new/c.csv", 1, "bad_encoding")],
    )


def test_external_reader_sees_only_latest_export(spark, small_dir, output_dir):
    for _ in range(2):
        exchange.export_movies_csv(spark, small_dir, output_dir)
    assert (
        len(run_duckdb_query("", f"FROM read_csv('{output_dir}/movies_csv/**/*.csv')"))
        == 500
    )
    (superseded_dir,) = TableStore(spark, output_dir).superseded_folders()
    assert list(Path(superseded_dir).glob("*.csv"))


def test_load_movies_csv_preserves_text(spark, tmp_path):
    (tmp_path / "m.csv").write_text('1," A ""B"", C\\ ",, 2 ,3.5,extra\n')
    loaded_df = exchange.load_movies_csv(spark, str(tmp_path), csv_dir=str(tmp_path))
    assert_same_rows(loaded_df, [("m.csv", 1, 1, ' A "B", C\\ ', "", 2, 3.5)])


def test_export_round_trips_special_characters(spark, tmp_path, output_dir):
    rng = random.Random(5)
    # Build synthetic titles from tokens that commonly break CSV parsers.
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        " ",
        "\t",
        "\n",
        "\r",
        "\r\n",
        "#",
        "null",
        "é",
        "\U0001f39e",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(1500)]
    catalog = [
        (
            movie_id,
            title,
            rng.choice([None, "", rng.choice(texts)]),
            -movie_id,
            rng.random(),
        )
        for movie_id, title in enumerate(texts)
    ]
    data_dir = write_tables(tmp_path, movie_catalog=catalog)
    job = exchange.export_movies_csv
    with session_settings(spark, NO_COALESCE_CONF):
        assert_matches_sql(job(spark, data_dir, output_dir), job, data_dir)

    titles = []
    for file in sorted(
        Path(*TableStore(spark, output_dir).folders("movies_csv")).glob("*.csv")
    ):
        with file.open(newline="", encoding="utf-8") as stream:
            titles += [record[1] for record in csv.reader(stream)]
    assert titles == texts


def test_ratings_export_preserves_order_across_files(spark, odd_dir):
    job = exchange.export_ratings_csv
    with session_settings(spark, NO_COALESCE_CONF):
        assert_matches_sql(job(spark, odd_dir), job, odd_dir)


@pytest.mark.parametrize(
    ("key", "value"), [("user_id", HOT_USER), ("movie_id", HOT_MOVIE)]
)
def test_key_lookup_uses_partition_pruning(spark, odd_dir, output_dir, key, value):
    for _ in range(2):
        exchange.cluster_ratings_by_user(spark, odd_dir, output_dir, key=key)
    store = TableStore(spark, output_dir)
    for key_value in (value, 3, -99):
        df = read_clustered(store, f"ratings_by_{key}", key_value)
        assert_same_rows(
            df, run_duckdb_query(odd_dir, f"FROM ratings WHERE {key} = {key_value}")
        )
    plan = get_physical_plan(df.select(count("*")))
    assert (
        "PartitionFilters: [isnotnull(bucket" in plan and f"EqualTo({key},-99)" in plan
    )
