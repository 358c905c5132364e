"""Incrementally update stored aggregates without rescanning the source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.sources.scratch import materialize
from tastemill.sources.store import TableStore


def add_to_tallies(
    store: TableStore,
    table_name: str,
    increments: DataFrame,
    *key_cols: str,
    **agg_overrides: Column
) -> DataFrame:
    """Merge `increments` (one row per key) into a stored table and return the upserted rows.

    Non-key columns are summed unless `agg_overrides` specifies a different aggregate.
    """
    if table_name not in store:
        return store.upsert(table_name, increments, key_cols)
    increments = materialize(increments)
    value_cols = [column for column in increments.columns if column not in key_cols]
    agg_exprs = (
        agg_overrides.get(column, F.sum(column)).alias(column) for column in value_cols
    )
    existing = store.read(table_name, keys=increments.select(*key_cols))
    return store.upsert(
        table_name,
        increments.unionByName(existing).groupBy(*key_cols).agg(*agg_exprs),
        key_cols,
    )
