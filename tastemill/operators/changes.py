"""Apply changes to stored ratings and movies idempotently and in any order.

Each stored row carries a version. A change is applied only if its version is newer, so late and
duplicate changes are safe. A deleted rating is kept as a tombstone (a null rating with the delete's
`update_id`) so that older changes cannot restore it; `live_ratings` filters tombstones out.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from tastemill.functions.ratings import sum_or_zero
from tastemill.functions.titles import release_year
from tastemill.sources.scratch import materialize
from tastemill.sources.store import TableStore

RATING_KEY = ("user_id", "movie_id")
VALUE_KEY = ("movie_id", "is_rated", "rating")


def latest_versions(df: DataFrame) -> DataFrame:
    """Deduplicate ratings or updates to the latest `rating`, `rated_at` and `update_id` per key."""
    if "update_id" not in df.columns:
        df = df.withColumn("update_id", lit(None).cast("long"))
    latest = df.groupBy(*RATING_KEY).agg(F.max(_version()).alias("latest"))
    return latest.select(
        *RATING_KEY, "latest.rating", "latest.rated_at", "latest.update_id"
    )


def live_ratings(versions: DataFrame) -> DataFrame:
    """Filter out the tombstones of deleted ratings."""
    return versions.where(_is_active_version(_version()))


def merge_rating_updates(
    store: TableStore, table_name: str, updates: DataFrame
) -> DataFrame:
    """Upsert updates into a stored `latest_versions` table, writing only changed rows.

    Returns the applied changes, each with the `previous` version for its key, if any.
    """
    latest = materialize(latest_versions(updates))
    existing = store.read(table_name, keys=latest.select(*RATING_KEY))
    joined = latest.join(
        existing.select(*RATING_KEY, _version().alias("previous")),
        list(RATING_KEY),
        "left",
    )
    previous = col("previous")
    changes = materialize(joined.where(previous.isNull() | (_version() > previous)))
    if not changes.isEmpty():
        store.upsert(table_name, changes.drop("previous"), RATING_KEY)
    return changes


def rating_value_columns() -> list[Column]:
    """Return the `VALUE_KEY` columns, a null-safe key for each of a movie's rating values."""
    rating = coalesce("rating", lit(0.0)).alias("rating")
    return [col("movie_id"), col("rating").isNotNull().alias("is_rated"), rating]


def changes_in_counts(changes: DataFrame) -> DataFrame:
    """Compute the `ratings_count` delta per `VALUE_KEY` from `merge_rating_updates` output."""
    deltas = [
        struct(
            when(_is_active_version(version), sign).alias("sign"),
            version["rating"].alias("rating"),
        )
        for sign, version in ((1, _version()), (-1, col("previous")))
    ]
    by_value = changes.select("movie_id", inline(array(*deltas))).groupBy(
        rating_value_columns()
    )
    return by_value.agg(sum_or_zero("sign").alias("ratings_count"))


def unchanged_movies(movies: DataFrame) -> DataFrame:
    """Add the initial `status` and `version` that `changed_movies` expects on stored movies."""
    version = lit(None).cast("struct<updated_at: timestamp_ntz, update_id: bigint>")
    return movies.withColumns({"status": lit("kept"), "version": version})


def changed_movies(
    existing: DataFrame, updates: DataFrame, exempt_ids: Collection[int] = ()
) -> DataFrame:
    """Return the rows to upsert for movies with an update newer than their stored version.

    The release year is derived from the new title, except for movies in `exempt_ids`.
    """
    title = when(~col("movie_id").isin(*exempt_ids), col("edit.title"))
    edit = struct(struct("updated_at", "update_id").alias("version"), "title", "genres")
    latest = updates.groupBy("movie_id").agg(F.max(edit).alias("edit"))
    is_preexisting = col("status").isin("kept", "updated")
    return (
        latest.join(existing, "movie_id", "left")
        .where(col("version").isNull() | (col("edit.version") > col("version")))
        .select(
            "movie_id",
            "edit.title",
            "edit.genres",
            release_year(title, col("movie_year")).alias("movie_year"),
            when(is_preexisting, "updated").otherwise("inserted").alias("status"),
            "edit.version",
        )
    )


def _version() -> Column:
    # Structs compare field by field with nulls first, so the latest timestamp wins. Ties prefer an
    # update over an original row, then the higher update id, then (for originals) the higher rating.
    return struct("rated_at", "update_id", "rating")


def _is_active_version(version: Column) -> Column:
    return version.isNotNull() & (
        version["update_id"].isNull() | version["rating"].isNotNull()
    )
