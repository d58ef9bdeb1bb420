"""Helpers for running a handler on each micro-batch of a stream."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cograph.plans.scratch import new_scratch_path, scratch_scope
from cograph.session import session_settings

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """Trigger every ``interval``, such as ``"5 minutes"``, or process the available data and stop if it is unset."""
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    checkpoint_path: str,
    handler: Callable[[DataFrame, int], None],
    interval: str | None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Call ``handler(batch_df, version)`` with the new or updated rows of each micro-batch. Versions start at 1.

    After a failure, Spark replays a batch with the same rows and version. A handler that reads its tables at the
    previous version and writes them at the current one therefore has exactly-once semantics.
    ``prepare`` receives each batch with its rows in source read order.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = prepare(batch_df) if prepare else batch_df
        with scratch_scope(spark):
            # Materialize the batch once and handle it in the caller's session, where adaptive query execution applies.
            path = new_scratch_path(spark, "batch")
            batch_df.write.parquet(path)
            handler(spark.read.schema(batch_df.schema).parquet(path), batch_id + 1)

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(process_batch)
    )
    return with_trigger(writer, interval).start()


def use_disk_state_store(
    spark: SparkSession, num_partitions: int | None, interval: str | None
) -> AbstractContextManager[None]:
    """Use the RocksDB state store for queries started in this context, unless the session configures its own.

    ``num_partitions`` defaults to the session's shuffle partitions and is fixed when a query first starts.

    Without an ``interval``, changelog checkpointing is off by default and the store's files are saved instead. Such a
    query stops before Spark would take a snapshot, so every restart would have to replay the whole changelog.
    """
    defaults = _ROCKSDB_STATE_STORE_CONF | {
        _CHANGELOG_CHECKPOINTING_KEY: "true" if interval else "false"
    }
    settings = {key: spark.conf.get(key, default) for key, default in defaults.items()}
    return session_settings(
        spark,
        settings
        | ({"spark.sql.shuffle.partitions": num_partitions} if num_partitions else {}),
    )
