"""Run a streaming query that writes to a `TableStore` with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tastemill.session import session_settings
from tastemill.settings import StreamSettings
from tastemill.sources.scratch import scratch_scope
from tastemill.sources.store import TableStore

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_stream(
    name: str,
    stream_df: DataFrame,
    store: TableStore,
    process_batch: Callable[[DataFrame], object],
    settings: StreamSettings,
    has_growing_state: bool = False,
) -> None:
    """Call `process_batch` on each micro-batch of `stream_df`, in one `store` transaction per batch.

    The batch ID is committed together with the batch's writes. A batch that Spark replays after a
    restart is therefore either reprocessed from the same stored state or, if committed, skipped.

    With `has_growing_state`, state is kept off-heap in RocksDB, unless the session already
    configures a state store provider.
    """
    last_batch_key = f"{name}.last_batch"

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        if last_batch_key in store.notes and batch_id <= store.notes[last_batch_key]:
            # Spark only commits its own state if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark), store.transaction():
            process_batch(batch_df)
            store.notes[last_batch_key] = batch_id

    interval = settings.poll_interval
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(run_batch)
        .trigger(**trigger)
    )
    use_rocksdb = has_growing_state and not store.spark.conf.get(
        _STATE_STORE_PROVIDER_KEY, None
    )
    with session_settings(
        store.spark,
        {_STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER} if use_rocksdb else {},
    ):
        query = writer.option(
            "checkpointLocation", f"{store.root}/_streams/{name}"
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

    if last_batch_key not in store.notes:
        # No input files have arrived yet, so run an empty batch to create the output tables.
        run_batch(store.spark.createDataFrame([], stream_df.schema).limit(0), -1)
