"""Tests that bucketing a large table reuses the shuffle that deduplicated its keys."""

import json
from pathlib import Path

from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tastemill.partitioning import estimated_bytes
from tastemill.sources import store as store_module
from tastemill.sources.store import TableStore
from tests.support import assert_same_rows, get_physical_plan


def test_grouped_rows_are_shuffled_only_once(spark, output_dir, monkeypatch):
    df = spark.range(1000).groupBy((col("id") % 500).alias("id")).count()
    plans = []

    def parquet_spy(writer, path, original_parquet=DataFrameWriter.parquet):
        plans.append(get_physical_plan(writer._df).split("\n\n")[0])
        original_parquet(writer, path)

    monkeypatch.setattr(store_module, "BYTES_PER_BUCKET", estimated_bytes(df) // 2 + 1)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    store = TableStore(spark, output_dir)
    assert_same_rows(store.replace("counts", df, ["id"]), [(n, 2) for n in range(500)])
    assert [plan.count("Exchange") for plan in plans] == [1]

    data_files = list(Path(*store.folders("counts")).glob("*/*.parquet"))
    assert len({file.parent for file in data_files}) == 2
    assert len({file.name.split("-")[1] for file in data_files}) == len(data_files)


def test_reads_and_upserts_tables_bucketed_by_legacy_hash(spark, output_dir):
    df = spark.range(40).withColumn("step", lit(0))
    bucketed_df = df.withColumn("key_bucket", pmod(xxhash64("id"), 9)).coalesce(1)
    bucketed_df.write.partitionBy("key_bucket").parquet(f"{output_dir}/steps/first")
    table_metadata = {
        "folders": ["steps/first"],
        "key": ["id"],
        "buckets": 9,
        "touched": [],
    }
    tables = {"steps": table_metadata | {"schema": df.schema.jsonValue()}}
    manifest_path = Path(output_dir, "_manifests", "0000000001.json")
    manifest_path.parent.mkdir()
    manifest_path.write_text(json.dumps({"version": 1, "tables": tables, "notes": {}}))

    store = TableStore(spark, output_dir)
    assert_same_rows(store.read("steps", keys=spark.range(2)), [(0, 0), (1, 0)])
    store.upsert("steps", spark.range(2).withColumn("step", lit(1)), ["id"])
    assert_same_rows(store.read("steps"), [(n, int(n < 2)) for n in range(40)])
