"""Exactly-once streaming writes to stored tables, so a query can stop at any point and resume with the same result."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from fitloom.sources.scratch import cleaning_up, in_cleanup_scope
from fitloom.sources.stored import StoredTable

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def write_stream_to_table(
    stream: DataFrame,
    table: StoredTable,
    output_mode: str,
    interval: str | None = None,
    transform_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StoredTable:
    """Add ``transform_batch(batch_df)`` to ``table`` for each micro-batch, exactly once.

    With a trigger ``interval`` such as '1 minute', the query runs until it is stopped. Without one, it processes
    the available data and returns. The checkpoint is stored in the table's folder, and the batch ID is
    committed with the rows, so a committed batch that Spark replays after a restart is not written again.
    """
    batch_scope = cleaning_up if in_cleanup_scope() else nullcontext

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.notes.get("batch", -1):
            with batch_scope():
                table.add(transform_batch(batch_df), batch=batch_id)
        else:
            # Spark commits streaming state only if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()

    checkpoint_dir = table.folder / "_stream"
    if table.exists and not checkpoint_dir.exists():
        raise ValueError(
            f"{table.folder.path} holds rows, but no progress of a stream to resume from"
        )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir.path)
        .foreachBatch(write_batch)
    )
    with _default_to_rocksdb_state_store(stream.sparkSession):
        query = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table


@contextmanager
def _default_to_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless the session sets a provider. State is unbounded without a watermark, so keep it off-heap."""
    if spark.conf.get(STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_SETTING)
