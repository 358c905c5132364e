"""Jobs that analyze the full rating graph. Each returns one row per user and one per movie."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tastemill.functions.ratings import both_sides
from tastemill.operators.examples import rated_rows
from tastemill.operators.rating_graph import core_links, fit_biases, rating_components
from tastemill.settings import ACTIVE_USER_THRESHOLD, POPULAR_MOVIE_THRESHOLD
from tastemill.sources.store import TableStore
from tastemill.sources.tables import read_table


def dense_core(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    active_over: int = ACTIVE_USER_THRESHOLD,
    well_known_over: int = POPULAR_MOVIE_THRESHOLD,
) -> DataFrame:
    """Apply k-core filtering until both the user activity and movie popularity thresholds hold.

    A single pass doesn't guarantee both. Writes the remaining distinct user-movie edges to
    `core_links` and returns the degree of each node.
    """
    edges = core_links(
        read_table(spark, data_dir, "ratings"), active_over, well_known_over
    )
    edges = TableStore(spark, output_dir).replace("core_links", edges)
    return (
        edges.select(both_sides())
        .groupBy("side", "id")
        .agg(count("*").alias("links_count"))
    )


def rating_biases(
    spark: SparkSession, data_dir: str, *, iterations: int = 10, damping: float = 10
) -> DataFrame:
    """Fit baseline movie and user biases, separating two effects that raw means confound."""
    return fit_biases(
        rated_rows(read_table(spark, data_dir, "ratings")), iterations, damping
    )


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-movie rating graph.

    Matrix factorization predictions are meaningless for a user and movie in different components.
    """
    return rating_components(rated_rows(read_table(spark, data_dir, "ratings")))
