"""Duplicate ratings are aggregated within tiles, so tiling needs one shuffle and no extra copy."""

import pyarrow as pa
import pytest

from tastemill.operators import rating_tiles
from tastemill.sources import scratch
from tests.support import assert_same_rows, get_physical_plan, tuples

SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE"


def test_tiling_materialized_ratings_uses_one_shuffle_and_one_write(spark, monkeypatch):
    df = spark.range(300).selectExpr(
        "id DIV 6 user_id", "id % 4 movie_id", "id % 5 + 1D rating"
    )
    ratings, plans = scratch.materialize(df), []

    def capture_plan(table, path, original=scratch._write):
        plans.append(get_physical_plan(table).split("\n\n")[0])
        return original(table, path)

    monkeypatch.setattr(scratch, "_write", capture_plan)
    rating_tiles.RatingTiles(ratings)
    assert [plan.count("Exchange") for plan in plans] == [1]


@pytest.mark.parametrize(("shard", "sharded"), [(1000, None), (9, None), (3, [(3, 4)])])
def test_duplicate_aggregation_is_independent_of_shard_size(
    spark, monkeypatch, shard, sharded
):
    def unpack_tile(tile, _):
        ids = tile.user_ids[tile.user], tile.movie_ids[tile.movie]
        columns = ["user_id", "movie_id", "rating", "weight"]
        return pa.record_batch([*ids, tile.rating, tile.weight], columns)

    monkeypatch.setattr(rating_tiles, "LINKS_PER_USER_SHARD", shard)
    unique_rows = [(1, 2, 0.1), *((3, movie_id, 2.0) for movie_id in range(4))]
    rows = unique_rows + [(1, 1, 1.0), (1, 1, -4.0)] + [(2, 1, 5.0), (2, 1, 3.0)] * 150
    vectors = pa.table({"movie_id": range(4), "factors": [[1.0]] * 4})
    with rating_tiles.RatingTiles(spark.createDataFrame(rows, SCHEMA)) as tiles:
        tile_sets = filter(None, (tiles.whole, tiles.shards))
        actual = (
            tuples(tile_set.map(unpack_tile, f"{SCHEMA}, weight BIGINT", vectors))
            for tile_set in tile_sets
        )
        expected = [(*row, 1) for row in unique_rows] + [
            (1, 1, -1.5, 2),
            (2, 1, 4.0, 300),
        ]
        assert sorted(row for tile_rows in actual for row in tile_rows) == sorted(
            expected
        )
        assert_same_rows(
            tiles.movies(), [(0, 1, 2.0), (1, 303, 2.5), (2, 2, 1.05), (3, 1, 2.0)]
        )
        assert (tiles.sharded_users and tuples(tiles.sharded_users)) == sharded
