"""Shared utilities for streaming jobs: checkpoint recovery and result storage."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from haulpay.sources.batches import KeyedTable
from haulpay.sources.datasets import scratch_scope, stage

# Late rows always count, so no watermark evicts state. Use RocksDB to keep it on disk, off the heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming query definition and the stored result that it maintains.

    Attributes:
        stream: The streaming DataFrame.
        folder: Location of the checkpoint and the result. Reusing a folder resumes the job.
        store_batch: Writes one micro-batch. The same batch is replayed after a failure.
        result: Reads the stored result.
        output_mode: The stream's output mode.
    """

    stream: DataFrame
    folder: str
    store_batch: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    output_mode: str = "append"

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``, or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .foreachBatch(scratch_scope()(self.store_batch))
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        with _use_rocksdb_state_store(self.stream.sparkSession):
            return writer.start()

    def catch_up(self) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self.start().awaitTermination()


def materialize_aggregate(
    aggregate: DataFrame, folder: str, keys: tuple[str, ...]
) -> StreamJob:
    """Create a job that materializes a streaming aggregation, upserting only changed rows."""
    table = _create_keyed_table(aggregate, f"{folder}/result", keys)

    def store_batch(updates: DataFrame, _batch_id: int) -> None:
        # A replayed batch must still be executed for Spark to commit its state. Its rows are
        # totals, not increments, so the upsert is idempotent.
        table.merge(table.next_batch_id(), updates)

    return StreamJob(aggregate, folder, store_batch, table.read, "update")


def materialize_period_totals(
    items: DataFrame,
    folder: str,
    item_keys: tuple[str, ...],
    rollup_fn: Callable[[DataFrame], DataFrame],
    total_keys: tuple[str, ...],
) -> StreamJob:
    """Create a job that materializes per-period totals of a finer-grained streaming aggregation.

    ``item_keys`` and ``total_keys`` must both start with the period column. Each batch upserts the
    changed items, then recomputes totals by calling ``rollup_fn`` on all items in the affected
    periods.
    """
    items_table = _create_keyed_table(items, f"{folder}/items", item_keys)
    totals_table = _create_keyed_table(
        rollup_fn(items_table.read()), f"{folder}/result", total_keys
    )

    def store_batch(updates: DataFrame, batch_id: int) -> None:
        updates = stage(updates)
        items_table.merge(batch_id, updates)
        periods = updates.select(item_keys[0])
        totals_table.replace(batch_id, periods, rollup_fn(items_table.read(periods)))

    return StreamJob(items, folder, store_batch, totals_table.read, "update")


def _create_keyed_table(
    df: DataFrame, folder: str, keys: tuple[str, ...]
) -> KeyedTable:
    schema = ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)
    return KeyedTable(df.sparkSession, folder, schema, keys)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store options. A query copies them on start."""
    unset_keys = [key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
