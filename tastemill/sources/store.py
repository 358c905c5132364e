"""A transactional store for job output. An interrupted job never exposes partial results.

Every write goes to a new Parquet directory. A small JSON manifest, written last, lists the
directories that make up each table. Readers use the latest manifest, so commits are atomic.
Nothing is overwritten or deleted. A store supports only one writer at a time.

Exports are for external tools that don't read manifests. After commit, an export is renamed to
`<root>/<name>`, and the previous export is moved to `<root>/_exports`.
"""

import copy
import json
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from tastemill.partitioning import estimated_bytes, get_max_partition_bytes
from tastemill.session import session_settings
from tastemill.sources import files
from tastemill.sources.key_filter import with_keys, without_keys
from tastemill.sources.scratch import new_scratch_path

# An upsert compacts a table into one directory once it spans this many.
MAX_UPSERT_FOLDERS = 16

# Tiered compaction of appends: this many directories in one tier merge into one in the next tier.
APPENDS_PER_MERGE = 32

# Target bucket size for tables that are hash-partitioned by a unique key.
BYTES_PER_BUCKET = 128 << 20
_MOST_BUCKETS = 1 << 14

# Keep each task of a bucketed write small enough to sort in memory.
_TASKS_PER_BUCKET = 8
_MOST_SPLIT_BYTES = 32 << 20

_BUCKET, _EXPORTS = "key_bucket", "_exports"


class TableStore:
    """Named tables stored under `root`, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or new_scratch_path(spark)
        self._manifest = self._newest_manifest()
        self._in_transaction = False

    def __contains__(self, name: str) -> bool:
        return name in self._manifest["tables"]

    def __iter__(self) -> Iterator[str]:
        return iter(self._manifest["tables"])

    @property
    def notes(self) -> dict[str, Any]:
        """JSON metadata, such as job progress, that is committed with each transaction."""
        return self._manifest["notes"]

    def folders(self, name: str) -> list[str]:
        """List the data directories of a table or export, oldest first."""
        if name not in self:
            raise KeyError(f"There is no table {name!r} in {self.root}")
        table = self._manifest["tables"][name]
        folders = [table["staged"]] if self._is_staged(table) else table["folders"]
        return [f"{self.root}/{folder}" for folder in folders]

    def superseded_folders(self) -> list[str]:
        """List the unreferenced directories left by earlier versions and interrupted runs.

        They can be expired once no job writes to the store and their last readers have finished.
        """
        table_names = [
            name for name in self if "staged" not in self._manifest["tables"][name]
        ]
        existing_paths = (
            f"{self.root}/{name}/{folder}"
            for name in [*table_names, _EXPORTS]
            for folder in files.list_names(self.spark, f"{self.root}/{name}")
        )
        return sorted(set(existing_paths).difference(*map(self.folders, self)))

    def read(self, name: str, keys: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot of a table. Later writes don't affect the returned DataFrame.

        Pass `keys`, a DataFrame of unique key values, to return only matching rows and scan only
        their buckets. Buckets with no upserts skip the merge join. In the remaining buckets, the
        shuffle is mostly limited to requested or changed rows.
        """

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return df if keys is None else with_keys(df, keys)

        base_path, *delta_paths = self.folders(name)
        table = self._manifest["tables"][name]
        schema = StructType.fromJson(table["schema"])
        read_parquet = self.spark.read.schema(schema).parquet
        if "key" not in table:
            return filter_by_keys(read_parquet(base_path, *delta_paths))

        if "buckets" in table:
            base_df = self.spark.read.schema(schema[:].add(_BUCKET, "long")).parquet(
                base_path
            )
            if keys is not None:
                base_df = base_df.where(
                    col(_BUCKET).isin(_collect_bucket_ids(keys, table))
                )
            has_upserts = col(_BUCKET).isin(table["touched"])
            df, *unmodified_dfs = (
                base_df.where(cond).drop(_BUCKET)
                for cond in (has_upserts, ~has_upserts)
            )
        else:
            df, unmodified_dfs = read_parquet(base_path), []
        df = filter_by_keys(df)
        if delta_paths:
            deltas = (
                read_parquet(path).withColumn("_step", lit(i))
                for i, path in enumerate(delta_paths)
            )
            changes = filter_by_keys(reduce(DataFrame.union, deltas))
            key = table["key"]
            if keys is None:
                unmatched_df = without_keys(df, changes.select(key))
            else:
                unmatched_df = df.join(changes, key, "left_anti")
            df = _get_latest_changes(changes, key, df.columns).unionByName(unmatched_df)
        df = reduce(DataFrame.unionByName, map(filter_by_keys, unmodified_dfs), df)
        return df.where(f"NOT ({table['deleted']})") if table.get("deleted") else df

    def read_or_empty(self, name: str, template_df: DataFrame) -> DataFrame:
        """Read a table, or return an empty DataFrame with `template_df`'s schema if missing."""
        return self.read(name) if name in self else template_df.limit(0)

    def read_or_create(
        self,
        name: str,
        build_initial_df: Callable[[], DataFrame],
        key: Sequence[str] = (),
    ) -> DataFrame:
        """Read a table, creating it from `build_initial_df()` if it doesn't exist."""
        return (
            self.read(name)
            if name in self
            else self.replace(name, build_initial_df(), key)
        )

    def replace(self, name: str, df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        """Replace a table with `df`. Like all writes, returns the written rows read from storage.

        For a table that will receive upserts, pass its unique `key` to enable bucketing.
        """
        with self.replace_files(name) as path:
            table = self._manifest["tables"][name]
            table.update(
                schema=df.schema.jsonValue(), **({"key": list(key)} if key else {})
            )
            if (
                key
                and (num_buckets := math.ceil(estimated_bytes(df) / BYTES_PER_BUCKET))
                > 1
            ):
                table.update(
                    buckets=min(num_buckets, _MOST_BUCKETS),
                    touched=[],
                    hashed=list(key),
                )
                _write_buckets(df, table, path)
            else:
                df.write.parquet(path)
        return self.read(name)

    def replace_partitioned(self, name: str, df: DataFrame) -> DataFrame:
        """Like `replace`, but partition by the last column. Appends and upserts are unsupported."""
        with self.replace_files(name) as path:
            self._manifest["tables"][name]["schema"] = df.schema.jsonValue()
            df.write.partitionBy(df.columns[-1]).parquet(path)
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df` to a table, creating the table if it doesn't exist.

        Tiered compaction keeps the directory count logarithmic in the number of appends.
        """
        with self.transaction():
            written_df = self._write(name, df)
            table = self._manifest["tables"][name]
            tiers = table.setdefault("tiers", [])
            tiers += [0] * (len(table["folders"]) - len(tiers))
            while tiers[-APPENDS_PER_MERGE:] == [tiers[-1]] * APPENDS_PER_MERGE:
                paths_to_compact = self.folders(name)[-APPENDS_PER_MERGE:]
                del table["folders"][-APPENDS_PER_MERGE:]
                self._write(
                    name, self.spark.read.schema(df.schema).parquet(*paths_to_compact)
                )
                tiers[-APPENDS_PER_MERGE:] = [tiers[-1] + 1]
        return written_df

    def upsert(
        self, name: str, df: DataFrame, key: Sequence[str], deleted: str | None = None
    ) -> DataFrame:
        """Upsert `df` into a table by `key`. Keys must be unique and non-null.

        Rows matching the SQL predicate `deleted` are tombstones that delete their key.
        """
        with self.transaction():
            written_df = self._write(name, df)
            table = self._manifest["tables"][name]
            table.update(key=list(key), deleted=deleted)
            if "buckets" in table:
                table["touched"] = sorted(
                    {*table["touched"], *_collect_bucket_ids(written_df, table)}
                )
            if len(table["folders"]) >= MAX_UPSERT_FOLDERS:
                self.replace(name, self.read(name), key)
        return written_df

    @contextmanager
    def replace_files(self, name: str) -> Iterator[str]:
        """Yield an output path for files of any format, which replace `name` on commit."""
        with self.transaction():
            self._manifest["tables"].pop(name, None)
            yield self._add_folder(name)

    @contextmanager
    def export(self, name: str) -> Iterator[str]:
        """Like `replace_files`, but move the files to `<root>/<name>` after commit."""
        with self.transaction():
            staging_dir = f"{_EXPORTS}/{name}-{self._version_name()}"
            self._manifest["tables"][name] = {"folders": [name], "staged": staging_dir}
            yield f"{self.root}/{staging_dir}"

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's writes and `notes` atomically, or roll back if the block fails."""
        if self._in_transaction:
            yield
            return
        self._move_exports_into_place()
        committed_manifest = copy.deepcopy(self._manifest)
        self._in_transaction = True
        try:
            yield
            self._manifest["version"] += 1
            path = f"{self.root}/_manifests/{self._manifest['version']:010d}.json"
            files.create_text(self.spark, path, json.dumps(self._manifest))
            committed_manifest = self._manifest
        finally:
            self._manifest = committed_manifest
            self._in_transaction = False
        self._move_exports_into_place()

    def _move_exports_into_place(self) -> None:
        """Move committed exports out of staging. If interrupted, the next transaction retries."""
        tables = self._manifest["tables"]
        staged = {
            name: table["staged"]
            for name, table in tables.items()
            if self._is_staged(table)
        }
        # Archive all previous exports first so that readers never see a mix of old and new.
        for name, folder in staged.items():
            if files.exists(self.spark, f"{self.root}/{name}"):
                files.rename(
                    self.spark, f"{self.root}/{name}", f"{self.root}/{folder}-replaced"
                )
        for name, folder in staged.items():
            files.rename(self.spark, f"{self.root}/{folder}", f"{self.root}/{name}")

    def _is_staged(self, table: dict[str, Any]) -> bool:
        return "staged" in table and files.exists(
            self.spark, f"{self.root}/{table['staged']}"
        )

    def _write(self, name: str, df: DataFrame) -> DataFrame:
        path = self._add_folder(name)
        df.write.parquet(path)
        self._manifest["tables"][name]["schema"] = df.schema.jsonValue()
        return self.spark.read.schema(df.schema).parquet(path)

    def _version_name(self) -> str:
        return f"{self._manifest['version'] + 1:010d}-{uuid4().hex[:8]}"

    def _add_folder(self, name: str) -> str:
        folder = f"{name}/{self._version_name()}"
        self._manifest["tables"].setdefault(name, {"folders": []})["folders"].append(
            folder
        )
        return f"{self.root}/{folder}"

    def _newest_manifest(self) -> dict[str, Any]:
        folder = f"{self.root}/_manifests"
        names = [
            name
            for name in files.list_names(self.spark, folder)
            if name.endswith(".json")
        ]
        if not names:
            return {"version": 0, "tables": {}, "notes": {}}
        return json.loads(files.read_text(self.spark, f"{folder}/{max(names)}"))


def _write_buckets(df: DataFrame, table: dict[str, Any], path: str) -> None:
    """Write each shuffle partition to one bucket. Input just grouped by key isn't reshuffled."""
    spark = df.sparkSession
    num_partitions = table["buckets"] * _TASKS_PER_BUCKET
    settings = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": str(
            min(get_max_partition_bytes(spark), _MOST_SPLIT_BYTES)
        ),
    }
    with session_settings(spark, settings):
        bucketed_df = df.repartition(num_partitions, *table["hashed"]).withColumn(
            _BUCKET, _compute_bucket_id(table)
        )
        bucketed_df.write.partitionBy(_BUCKET).parquet(path)


def _compute_bucket_id(table: dict[str, Any]) -> Column:
    """Compute the bucket ID with Spark's shuffle hash. Tables without `hashed` keep xxhash64."""
    schema = StructType.fromJson(table["schema"])
    key_names = table.get("hashed", sorted(table["key"]))
    key_cols = (col(name).cast(schema[name].dataType) for name in key_names)
    key_hash = F.hash(*key_cols) if "hashed" in table else xxhash64(*key_cols)
    return pmod(key_hash, lit(table["buckets"]))


def _collect_bucket_ids(df: DataFrame, table: dict[str, Any]) -> list[int]:
    return df.agg(collect_set(_compute_bucket_id(table))).first()[0]


def _get_latest_changes(
    changes: DataFrame, key: list[str], columns: list[str]
) -> DataFrame:
    """Return the latest change (highest `_step`) for each key."""
    latest_row = max_by(struct(*columns), "_step").alias("row")
    return changes.groupBy(key).agg(latest_row).select("row.*")
