"""Idempotent streaming sinks for warehouse tables, safe against batch replay after a failure."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tallystar.session import get_file_listing_settings, temporary_defaults
from tallystar.sources.scratch import scratch_scope
from tallystar.sources.warehouse import Transaction, Warehouse

BatchWriter = Callable[[DataFrame, int], None]

# State grows with the input, so keep it on disk in RocksDB rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # In update mode a no-data batch would only evict state, which the next batch does anyway.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def start(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    warehouse: Warehouse,
    job_name: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start writing ``stream_df`` in update mode, resuming from any checkpoint for ``job_name``.

    With a trigger ``interval`` such as ``"1 minute"`` the query runs until it is stopped. Without
    one it processes all available data and terminates. After each batch it cleans up its scratch
    data and expired files.
    """

    def write_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(batch_df, batch_id)
        warehouse.expire()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_and_clean_up)
        .option(
            "checkpointLocation", posixpath.join(warehouse.root, "streams", job_name)
        )
        .trigger(**trigger)
    )
    # A query copies the session config when it starts, so these settings can be temporary.
    with temporary_defaults(
        warehouse.spark, _STATE_SETTINGS | get_file_listing_settings(warehouse.spark)
    ):
        return writer.start()


def create_idempotent_writer(
    warehouse: Warehouse,
    table_name: str,
    process_batch: Callable[[Transaction, DataFrame], object],
) -> BatchWriter:
    """Return a writer that commits each batch with its batch ID and skips committed batches."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.transaction() as transaction:
            if batch_id > transaction.notes(table_name).get("batch_id", -1):
                process_batch(transaction, batch_df)
                transaction.note(table_name, batch_id=batch_id)
            else:
                # Stateful operators only commit their state if the batch is evaluated.
                batch_df.write.format("noop").mode("append").save()

    return write_batch


@dataclass(frozen=True)
class KeyedTable:
    """An upsert table that keeps, for each key, the row that sorts first by ``order`` in any write.

    The result is independent of batch order, and replayed batches are skipped.
    """

    warehouse: Warehouse
    name: str
    keys: Sequence[str]
    order: Sequence[str]

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the table."""

        def merge_batch(transaction: Transaction, df: DataFrame) -> None:
            df = df.withColumn("batch_id", lit(batch_id).cast("bigint"))
            transaction.upsert(self.name, df, self.keys, self.order)

        create_idempotent_writer(self.warehouse, self.name, merge_batch)(
            batch_df, batch_id
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.warehouse.read(self.name).drop("batch_id")


def get_totals_table(
    warehouse: Warehouse, name: str, keys: Sequence[str]
) -> KeyedTable:
    """Return a table of running aggregates that keeps the latest batch's row for each key."""
    return KeyedTable(warehouse, name, keys, ["-batch_id"])
