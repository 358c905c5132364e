"""Intermediate tables, kept in the shared folder that `spark.checkpoint.dir` names."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tastemill.partitioning import is_small, is_table_scan
from tastemill.session import session_settings
from tastemill.sources.files import OwnedDirectory

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame backed by that table.

    This truncates the lineage, survives executor loss, and gives Spark accurate size statistics.
    """
    return _write(rows, new_scratch_path(rows.sparkSession))


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize `rows` for reuse, unless it is small enough that recomputing is cheaper."""
    return rows if is_small(rows) else ensure_materialized(rows)


def ensure_materialized(rows: DataFrame) -> DataFrame:
    """Materialize `rows` unless it is already a table scan."""
    return rows if is_table_scan(rows) else materialize(rows)


class Generations:
    """A scratch table for iterative jobs that retains only its latest version on disk."""

    def __init__(self) -> None:
        self._folder: OwnedDirectory | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next version. The previous one is deleted and must not be read again."""
        spark = rows.sparkSession
        version_dir = OwnedDirectory(spark, _scope.get() or _get_scratch_root(spark))
        materialized_df = _write(rows, f"{version_dir.path}/rows")
        if self._folder:
            self._folder.remove()
        self._folder = version_dir
        return materialized_df


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the scratch directory."""
    return f"{_scope.get() or _get_scratch_root(spark)}/tastemill-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch tables to a dedicated directory that is deleted on exit.

    DataFrames built in the block may depend on those tables, so write results before exiting.
    """
    scratch_dir = OwnedDirectory(spark, _get_scratch_root(spark))
    token = _scope.set(scratch_dir.path)
    try:
        yield
    finally:
        _scope.reset(token)
        scratch_dir.remove()


def _write(rows: DataFrame, path: str) -> DataFrame:
    # Clean up shuffle files as soon as the table is written, since they are no longer needed.
    # Spark would otherwise keep them until the next full garbage collection.
    with session_settings(rows.sparkSession, {_SHUFFLE_CLEANUP: "true"}):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return f"file://{_get_local_temp_dir().name}"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch directory for local mode. It is deleted when Python exits."""
    return tempfile.TemporaryDirectory(prefix="tastemill-", ignore_cleanup_errors=True)
