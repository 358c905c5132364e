"""Stored outputs are replaced atomically, and scratch space is cleaned up."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit, raise_error

from tastemill.sources import files
from tastemill.sources import store as store_module
from tastemill.sources.scratch import materialize, new_scratch_path, scratch_scope
from tastemill.sources.store import TableStore
from tests.support import assert_same_rows, get_physical_plan, tuples


def test_replace_and_append(spark, output_dir):
    store = TableStore(spark, output_dir)
    old_snapshot = store.replace("numbers", spark.range(3))
    store.replace("numbers", spark.range(5, 7))
    store.append("numbers", spark.range(6, 7))
    assert_same_rows(TableStore(spark, output_dir).read("numbers"), [(5,), (6,), (6,)])
    assert old_snapshot.count() == 3
    assert spark.read.parquet(*store.superseded_folders()).count() == 3


def test_failed_transaction_rolls_back(spark, output_dir):
    store = TableStore(spark, output_dir)
    store.replace("first", spark.range(1))
    with pytest.raises(Exception, match="made to fail"), store.transaction():
        store.notes["progress"] = 1
        store.replace("first", spark.range(9))
        store.replace(
            "second", spark.range(9).where(raise_error("made to fail").isNull())
        )
    for reader in (store, TableStore(spark, output_dir)):
        assert list(reader) == ["first"] and reader.notes == {}
        assert reader.read("first").count() == 1


def test_concurrent_writer_is_rejected(spark, output_dir):
    first_writer = TableStore(spark, output_dir)
    second_writer = TableStore(spark, output_dir)
    first_writer.replace("numbers", spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace("numbers", spark.range(2))
    assert TableStore(spark, output_dir).read("numbers").count() == 1


@pytest.mark.parametrize("bucket_bytes", [500, 1 << 30])
def test_upserts_keep_latest_row_and_compact_folders(
    spark, output_dir, monkeypatch, bucket_bytes
):
    monkeypatch.setattr(store_module, "BYTES_PER_BUCKET", bucket_bytes)
    monkeypatch.setattr(store_module, "MAX_UPSERT_FOLDERS", 4)
    store = TableStore(spark, output_dir)
    expected = {}
    for step in range(6):
        store.upsert(
            "steps", spark.range(step, step + 3).withColumn("step", lit(step)), ["id"]
        )
        expected |= dict.fromkeys(range(step, step + 3), step)
        assert_same_rows(store.read("steps"), expected.items())
        assert tuples(store.read("steps", keys=spark.range(2, 3))) == [(2, expected[2])]
        assert len(store.folders("steps")) < 4


@pytest.mark.usefixtures("no_broadcast")
def test_unchanged_buckets_are_pruned_from_joins_and_scans(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(store_module, "BYTES_PER_BUCKET", 1000)
    store = TableStore(spark, output_dir)
    changed_keys = spark.range(7, 8)
    store.replace("steps", spark.range(1000).withColumn("step", lit(0)), ["id"])
    store.upsert("steps", changed_keys.withColumn("step", lit(1)), ["id"])
    assert_same_rows(store.read("steps"), [(n, int(n == 7)) for n in range(1000)])

    base_dir = store.folders("steps")[0]
    bucket = spark.read.parquet(base_dir).where("id = 7").first().key_bucket
    scans = re.findall("PartitionFilters: .*", get_physical_plan(store.read("steps")))
    assert [(f"= {bucket})" in scan, "NOT" in scan) for scan in scans] == [
        (1, 0),
        (1, 1),
    ]

    # Corrupt the other buckets so the read fails unless they are pruned.
    for file in Path(base_dir).glob("*/*.parquet"):
        if file.parent.name != f"key_bucket={bucket}":
            file.write_text("deliberately corrupted for the test")
    assert tuples(store.read("steps", keys=changed_keys)) == [(7, 1)]


def test_appended_folders_are_compacted(spark, output_dir, monkeypatch):
    monkeypatch.setattr(store_module, "APPENDS_PER_MERGE", 3)
    for number in range(10):
        TableStore(spark, output_dir).append("numbers", spark.range(number, number + 1))
    store = TableStore(spark, output_dir)
    assert_same_rows(store.read("numbers"), zip(range(10)))
    assert len(store.folders("numbers")) == 2


def test_export_recovers_from_interrupted_rename(spark, output_dir, monkeypatch):
    def export(num_rows):
        with TableStore(spark, output_dir).export("numbers") as folder:
            spark.range(num_rows).write.csv(folder)

    def rename_or_fail(spark, path, new_path, original=files.rename):
        if new_path == f"{output_dir}/numbers":
            raise OSError("stopped for the test")
        original(spark, path, new_path)

    export(1)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "rename", rename_or_fail)
        export(2)
    store = TableStore(spark, output_dir)
    assert spark.read.csv(store.folders("numbers")).count() == 2
    store.replace("other", spark.range(1))
    assert spark.read.csv(f"{output_dir}/numbers").count() == 2


def test_missing_table_error_includes_table_name(spark, output_dir):
    with pytest.raises(KeyError, match="no table 'absent'"):
        TableStore(spark, output_dir).read("absent")


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_file = Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert tuples(outer_df) == [(0,)]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context))
