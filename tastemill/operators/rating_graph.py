"""Iterative algorithms on the bipartite user-movie rating graph."""

from itertools import cycle, permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count_if, lit, when

from tastemill.operators.components import component_labels
from tastemill.operators.joins import semi_join, lookup_join, repeated_join
from tastemill.sources.scratch import Generations, materialize


def core_links(
    ratings: DataFrame, user_threshold: int, movie_threshold: int
) -> DataFrame:
    """Return the distinct edges of the bipartite k-core, with one degree threshold per side.

    Users need more than `user_threshold` edges and movies more than `movie_threshold`. Low-degree
    nodes are pruned from alternating sides until convergence. Degrees are computed once. Each
    iteration then only subtracts the edges of newly pruned nodes, whose number drops quickly.
    """
    count = col("count")
    thresholds = {"user_id": user_threshold, "movie_id": movie_threshold}

    # Most users have too few rows even with duplicates, so drop them before the distinct shuffle.
    active_users = materialize(
        ratings.groupBy("user_id").count().where(count > user_threshold)
    )
    pairs = semi_join(
        ratings.select(*thresholds).dropna(),
        active_users,
        "user_id",
        counts=active_users,
    )
    edges = _materialize_by_user(pairs.distinct())
    degrees = {side: materialize(edges.groupBy(side).count()) for side in thresholds}

    nodes = dict(degrees)
    scratch_tables = {side: Generations() for side in thresholds}
    for iteration, (side, other) in enumerate(cycle(permutations(thresholds))):
        pruned_nodes = nodes[side].where(count <= thresholds[side])
        if not pruned_nodes.isEmpty():
            pruned_edges = semi_join(edges, pruned_nodes, side, counts=degrees[side])
            decrements = pruned_edges.groupBy(other).agg(F.count("*").alias("lost"))
            new_degree = (count - coalesce("lost", lit(0))).alias("count")
            updated_nodes = (
                nodes[other].join(decrements, other, "left").select(other, new_degree)
            )
            nodes[other] = scratch_tables[other].advance(updated_nodes)
            nodes[side] = nodes[side].where(count > thresholds[side])
        elif iteration:
            break

    for side in thresholds:
        edges = semi_join(edges, nodes[side], side, counts=degrees[side])
    return edges


def fit_biases(ratings: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return `side`, `id`, `rows_count` and `bias` for the users and movies of non-null ratings.

    A rating is modelled as the global mean plus a movie bias and a user bias. Each iteration sets
    the movie biases and then the user biases to their mean residual, regularized as if there were
    `damping` additional ratings with a residual of zero.
    """
    mean = ratings.agg(avg("rating")).first()[0]
    edges = _materialize_by_user(
        ratings.groupBy("user_id", "movie_id").agg(
            F.count("*").alias("rows"), F.sum(col("rating") - lit(mean)).alias("excess")
        )
    )
    row_count = F.sum("rows")
    bias = F.sum(col("excess") - col("rows") * col("bias")) / (row_count + damping)
    bias_aggs = row_count.alias("rows_count"), bias.alias("bias")

    movies = materialize(
        edges.withColumn("bias", lit(0.0)).groupBy("movie_id").agg(*bias_aggs)
    )
    with repeated_join(edges, movies, "movie_id") as join_movies:
        users = materialize(join_movies(movies).groupBy("user_id").agg(*bias_aggs))
        with repeated_join(edges, users, "user_id") as join_users:
            for _ in range(iterations - 1):
                movies = materialize(
                    join_users(users).groupBy("movie_id").agg(*bias_aggs)
                )
                users = join_movies(movies).groupBy("user_id").agg(*bias_aggs)
        return _to_node_rows(materialize(users), "user").unionByName(
            _to_node_rows(movies, "movie")
        )


def rating_components(ratings: DataFrame) -> DataFrame:
    """Return `side`, `id`, `component_id`, `users_count` and `movies_count` for users and movies.

    Each connected component is identified by its lowest user id.
    """
    # Linking all of a user's movies to one anchor movie yields a small, movie-only graph.
    anchors = materialize(
        ratings.groupBy("user_id").agg(F.min("movie_id").alias("node"))
    )
    edges = (
        lookup_join(ratings, anchors, "user_id")
        .select("movie_id", "node")
        .toDF("a", "b")
    )
    labels = component_labels(edges)

    users = _to_node_rows(lookup_join(anchors, labels, "node").drop("node"), "user")
    nodes = users.unionByName(_to_node_rows(labels.toDF("movie_id", "label"), "movie"))
    is_user = col("side") == "user"
    components = nodes.groupBy("label").agg(
        F.min(when(is_user, col("id"))).alias("component_id"),
        count_if(is_user).alias("users_count"),
        count_if(~is_user).alias("movies_count"),
    )
    return lookup_join(nodes, materialize(components), "label").drop("label")


def _materialize_by_user(edges: DataFrame) -> DataFrame:
    # Clustering edges by user lets partial aggregation shrink per-user sums before the shuffle.
    # Sorting by movie as well lets a hot user span several tasks.
    return materialize(edges.orderBy("user_id", "movie_id"))


def _to_node_rows(df: DataFrame, side: str) -> DataFrame:
    key = f"{side}_id"
    return df.select(
        lit(side).alias("side"), col(key).alias("id"), *df.drop(key).columns
    )
