"""Shared streaming utilities: checkpoints, triggers, on-disk state and exactly-once batch processing."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tachbook import storage
from tachbook.session import default_settings
from tachbook.sinks.tables import NO_BATCH, StoredTable
from tachbook.workspace import scratch_space

_CHECKPOINT = "_checkpoint"

# State is never evicted, so keep it on disk in RocksDB and checkpoint only the changelog.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count costs an extra lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query and a ``read`` callable that returns its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read its output table."""
        self.query.awaitTermination()
        return self.read()


def start_stream(
    spark: SparkSession, writer: DataStreamWriter, out_dir: str, every: str | None
) -> StreamingQuery:
    """Start a query with ``every`` as its trigger interval, or with ``availableNow`` if it is None."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with default_settings(spark, _STATE_DEFAULTS):
        return (
            writer.option("checkpointLocation", f"{out_dir}/{_CHECKPOINT}")
            .trigger(**trigger)
            .start()
        )


def start_table_sink(
    stream: DataFrame,
    table: StoredTable,
    apply_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamJob:
    """Call ``apply_batch`` for each micro-batch not yet committed to ``table``.

    The query runs in update mode, so aggregations emit only changed groups. ``apply_batch`` must write
    to ``table`` with the batch id as its last step. Anything it materializes is deleted afterwards.
    """
    # Without a checkpoint, batch ids restart from zero and new batches would look already committed.
    if table.last_batch() != NO_BATCH and not storage.exists(
        table.spark, f"{table.path}/{_CHECKPOINT}"
    ):
        raise RuntimeError(
            f"The checkpoint of the table at {table.path} is gone; start in a new folder"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = table.last_batch()
        if batch_id < last_committed_id:
            raise RuntimeError(f"The checkpoint is behind the table at {table.path}")
        if batch_id == last_committed_id:
            # The query stopped between the table and checkpoint commits; replay only to rebuild state.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_space(table.spark):
                apply_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return StreamJob(start_stream(table.spark, writer, table.path, every), table.read)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Emit each distinct key in the first batch that contains it, with its count there as ``copies``.

    ``dropDuplicates`` would shuffle every duplicate of a key to one task, whereas an aggregation
    combines them map-side. A key is new if its earliest and latest batch timestamps are equal.
    """
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(
            count("*").alias("copies"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .drop("is_new")
    )
