"""Ratings packed into bounded-size tiles (blocks) for iterative matrix factorization."""

import math
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    ceil,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from tastemill.functions.least_squares import Tile
from tastemill.functions.vectors import to_matrix, within_floats
from tastemill.operators.joins import lookup_join, repeated_join
from tastemill.partitioning import get_balanced_partition_count
from tastemill.session import session_settings
from tastemill.sources.scratch import ensure_materialized, materialize

LEAST_LINKS_PER_TILE = 5_000
MOST_LINKS_PER_TILE = 400_000
LINKS_PER_USER_SHARD = 100_000

# A stack is the group of tiles processed by one task. When vectors are joined in, the task holds
# the compressed stack plus one row per movie in it. With very many movies, only a smaller stack
# keeps the number of those rows bounded.
MOST_LINKS_PER_STACK = 40_000_000
MANY_MOVIES = 100_000
_MOST_LINKS_PER_LOW_STACK = 1_000_000

# Spark bin-packs files into partitions by size plus a per-file open cost. A high cost and size
# limit give one task per core with equal tile counts. Each Arrow batch holds only a few tiles.
_ONE_STACK_PER_CORE = {
    "spark.sql.files.openCostInBytes": "64m",
    "spark.sql.files.maxPartitionBytes": "16g",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}

# Rows of `movie_id` and `factors`: an Arrow table if small enough to broadcast, else a DataFrame.
MovieVectors = pa.Table | DataFrame

Batches = Iterator[pa.RecordBatch]

_TILE_SCHEMA = (
    "user_ids ARRAY<BIGINT>, movie_ids ARRAY<BIGINT>, movie_rows ARRAY<BIGINT>, "
    "movie_links ARRAY<BIGINT>, movie_sizes ARRAY<DOUBLE>, packed BINARY"
)
_UNPACKED_TYPES = Tile(np.int64, np.int64, np.intp, np.intp, np.float64, np.int64)


class RatingTiles(ExitStack):
    """Non-null ratings partitioned into tiles. Use as a context manager to unpersist on exit.

    A tile holds links: distinct user-movie pairs with their mean rating, weighted by row count.
    Aggregating duplicates this way does not change the optimal factors. It is done within each
    tile, so ratings are shuffled only once. Only users with too many rows for a tile are
    pre-aggregated.

    Attributes:
        tasks: The number of tasks that read the tiles inside a `stacked` block.
        whole: Tiles partitioned by user, so that all of a user's links are in one tile.
        sharded_users: Hot users with too many links for a single tile, if any.
        shards: The tiles across which the hot users' links are sharded, if any.
    """

    def __init__(self, ratings: DataFrame) -> None:
        super().__init__()
        self._spark = ratings.sparkSession
        ratings_df = ensure_materialized(
            ratings.select("user_id", "movie_id", col("rating").cast("double"))
        )
        links = ratings_df.withColumn("weight", lit(1).cast("long"))
        links, row_count, hot_users = _set_aside_busy_users(links)

        self.sharded_users = self.shards = None
        if hot_users:
            by_pair = hot_users.rows.groupBy("user_id", "movie_id")
            mean_rating = avg("rating").alias("rating")
            aggregated = materialize(
                by_pair.agg(mean_rating, count("*").alias("weight"))
            )
            unsharded_links, unsharded_count, hot_users = _set_aside_busy_users(
                aggregated
            )
            links = links.unionByName(unsharded_links)
            row_count = row_count + unsharded_count
        if hot_users:
            shard_key = F.hash("user_id", pmod(xxhash64("movie_id"), _shard_count()))
            self.sharded_users = hot_users.users
            self.shards = TileSet(hot_users.rows, shard_key, hot_users.shards, self)
        num_tiles = get_balanced_partition_count(
            self._spark, row_count, LEAST_LINKS_PER_TILE, MOST_LINKS_PER_TILE
        )
        self.whole = TileSet(links, xxhash64("user_id"), num_tiles, self)
        with self.stacked():
            self.tasks = sum(
                tile_set.tasks() for tile_set in (self.whole, self.shards) if tile_set
            )

    def stacked(self) -> AbstractContextManager[None]:
        """Return a context in which scans use few tasks, each reading a stack of tiles."""
        return session_settings(self._spark, _ONE_STACK_PER_CORE)

    def movies(self) -> DataFrame:
        """Return `rows_count` and `size` (mean absolute rating over links) per `movie_id`."""
        totals = self.whole.movie_totals()
        if self.shards:
            totals = totals.union(self.shards.movie_totals())
        mean_abs_rating = (F.sum("movie_sizes") / F.sum("movie_links")).alias("size")
        return totals.groupBy("movie_id").agg(
            F.sum("movie_rows").alias("rows_count"), mean_abs_rating
        )


class TileSet:
    """Links stored as one row per tile. Vectors are sent to the tiles to avoid reshuffling them."""

    def __init__(
        self, links: DataFrame, tile_key: Column, num_tiles: int, cleanup: ExitStack
    ) -> None:
        partitioned = links.repartitionById(
            num_tiles, pmod(tile_key, num_tiles).cast("int")
        )
        tiles = partitioned["user_id", "movie_id", "rating", "weight"].mapInArrow(
            _pack_tile, _TILE_SCHEMA
        )
        self._tiles = materialize(tiles.withColumn("tile", spark_partition_id()))
        self._count = num_tiles
        self._cleanup = cleanup
        self._stacks = 0
        self._placed: DataFrame | None = None
        self._routes: dict[str, Callable[[DataFrame], DataFrame]] = {}

    def tasks(self) -> int:
        """Return the number of tasks that read the tiles under the current session config."""
        return self._tiles.rdd.getNumPartitions()

    def movie_totals(self) -> DataFrame:
        """Return the row count, link count and sum of absolute ratings per tile and movie."""
        totals = arrays_zip("movie_ids", "movie_rows", "movie_links", "movie_sizes")
        return self._tiles.select(inline(totals)).withColumnRenamed(
            "movie_ids", "movie_id"
        )

    def map(
        self,
        func: Callable[..., pa.RecordBatch],
        schema: str,
        movies: MovieVectors,
        users: DataFrame | None = None,
        combine: Callable[[Batches], Batches] = iter,
    ) -> DataFrame:
        """Call `func` with each tile, its movie vectors and, if given, its user vectors.

        `combine` is an optional map-side combiner, applied to each stack's results within its task.
        """

        def map_tiles(
            batches: Batches, vectors: pa.Table, key_cols: list[str]
        ) -> Batches:
            for batch in batches:
                for tile in map(_unpack_tile, batch["packed"]):
                    yield func(
                        tile, *(_vectors(tile, key, vectors) for key in key_cols)
                    )

        movies, key_cols = movies.select(["movie_id", "factors"]), ["movie_id"]
        if isinstance(movies, pa.Table) and users is None:
            # Spark broadcasts the vectors as part of the task closure.
            def map_with_broadcast_vectors(batches: Batches) -> Batches:
                return combine(map_tiles(batches, movies, key_cols))

            return self._tiles.select("packed").mapInArrow(
                map_with_broadcast_vectors, schema
            )

        if isinstance(movies, pa.Table):
            movies = self._tiles.sparkSession.createDataFrame(movies)
        if self._placed is None:
            self._place_stacks(movies.count())
        routed = self._routed(movies, "movie_id")
        if users is not None:
            routed = routed.unionByName(
                self._routed(users, "user_id"), allowMissingColumns=True
            )
            key_cols.append("user_id")

        def map_with_cogrouped_vectors(tiles: pa.Table, vectors: pa.Table) -> pa.Table:
            results = map_tiles(tiles.to_batches(), vectors.combine_chunks(), key_cols)
            return pa.Table.from_batches(combine(results))

        routed = routed.repartitionById(self._stacks, "for_stack")
        cogrouped = self._placed.groupBy("stack").cogroup(routed.groupBy("for_stack"))
        return cogrouped.applyInArrow(map_with_cogrouped_vectors, schema)

    def _place_stacks(self, movie_count: int) -> None:
        """Partition and cache the tiles once. After executor loss, they are reread from storage."""
        max_links = (
            MOST_LINKS_PER_STACK
            if movie_count < MANY_MOVIES
            else _MOST_LINKS_PER_LOW_STACK
        )
        max_tiles = max(max_links // MOST_LINKS_PER_TILE, 1)
        self._stacks = get_balanced_partition_count(
            self._tiles.sparkSession, self._count, 1, max_tiles
        )
        keyed_tiles = self._tiles.select(
            pmod("tile", self._stacks).alias("stack"), "tile", "packed"
        )
        partitioned = keyed_tiles.repartitionById(self._stacks, "stack")
        self._placed = partitioned.sortWithinPartitions("stack", "tile").persist()
        self._cleanup.callback(self._placed.unpersist)
        # Spark only knows a cache's partitioning and sort order once it is materialized.
        self._placed.count()

    def _routed(self, vectors: DataFrame, key: str) -> DataFrame:
        if key not in self._routes:
            routing_table = self._tiles.select(
                pmod("tile", self._stacks), explode(f"{key}s")
            )
            routing_table = routing_table.toDF("for_stack", key).distinct()
            join_context = repeated_join(materialize(routing_table), vectors, key)
            self._routes[key] = self._cleanup.enter_context(join_context)
        return self._routes[key](vectors.select(key, "factors"))


class _HotUsers(NamedTuple):
    """Users with more rows than fit in one shard, their rows, and the total shard count."""

    users: DataFrame
    rows: DataFrame
    shards: int


def _set_aside_busy_users(
    materialized_df: DataFrame,
) -> tuple[DataFrame, int, _HotUsers | None]:
    """Return the rows of non-hot users, their row count, and the hot users, if any."""
    user_counts = materialized_df.groupBy("user_id").count()
    is_hot = col("count") > LINKS_PER_USER_SHARD
    agg_exprs = F.sum(when(~is_hot, col("count"))), F.sum(when(is_hot, _shard_count()))
    row_count, num_shards = (
        user_counts.agg(*agg_exprs).toDF("total", "shards").fillna(0).first()
    )
    if not num_shards:
        return materialized_df, row_count, None
    hot_users = materialize(user_counts.where(is_hot))
    joined = lookup_join(
        materialized_df, hot_users, "user_id", "left", counts=hot_users
    )
    non_hot_df = joined.where(col("count").isNull()).drop("count")
    return non_hot_df, row_count, _HotUsers(hot_users, joined.where(is_hot), num_shards)


def _shard_count() -> Column:
    return ceil(col("count") / LINKS_PER_USER_SHARD)


def _pack_tile(partition: Batches) -> Batches:
    """Aggregate a partition's rows by user and movie, and serialize them as one tile."""
    if not (batches := list(filter(len, partition))):
        return
    table = pa.Table.from_batches(batches)
    # Sorting the links keeps floating-point sums deterministic across runs.
    user_ids, user_idx = np.unique(table["user_id"], return_inverse=True)
    movie_ids, movie_idx = np.unique(table["movie_id"], return_inverse=True)
    pair_keys, link_idx = np.unique(
        user_idx * len(movie_ids) + movie_idx, return_inverse=True
    )
    user_idx, movie_idx = np.divmod(pair_keys, len(movie_ids))
    weights = np.bincount(link_idx, table["weight"]).astype(np.int64)
    mean_ratings = (
        np.bincount(link_idx, np.multiply(table["weight"], table["rating"])) / weights
    )
    tile = Tile(
        user_ids,
        movie_ids,
        *map(_downcast_lossless, (user_idx, movie_idx, mean_ratings, weights)),
    )

    batch = _to_single_row_batch(**tile._asdict())
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    summary = _to_single_row_batch(
        user_ids=user_ids,
        movie_ids=movie_ids,
        movie_rows=np.bincount(movie_idx, weights).astype(np.int64),
        movie_links=np.bincount(movie_idx),
        movie_sizes=np.bincount(movie_idx, np.abs(mean_ratings)),
    )
    yield summary.append_column("packed", pa.array([sink.getvalue().to_pybytes()]))


def _to_single_row_batch(**arrays: np.ndarray) -> pa.RecordBatch:
    columns = [
        pa.ListArray.from_arrays([0, len(values)], values) for values in arrays.values()
    ]
    return pa.record_batch(columns, list(arrays))


def _downcast_lossless(values: np.ndarray) -> np.ndarray:
    """Downcast to a smaller dtype if lossless, since every iteration deserializes the tile."""
    dtype = np.float32 if values.dtype.kind == "f" else np.min_scalar_type(values.max())
    with np.errstate(over="ignore"):
        downcast = values.astype(dtype)
    return downcast if np.array_equal(downcast, values) else values


def _unpack_tile(packed: pa.Scalar) -> Tile:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    batch = pa.ipc.open_stream(packed.as_buffer(), options=options).read_next_batch()
    return Tile(
        *map(np.asarray, (column.values for column in batch.columns), _UNPACKED_TYPES)
    )


def _vectors(tile: Tile, key: str, vectors: pa.Table) -> np.ndarray:
    indices = pc.index_in(getattr(tile, f"{key}s"), vectors[key])
    return within_floats(to_matrix(vectors["factors"].take(indices))).astype(np.float64)
