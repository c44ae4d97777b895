"""Shared streaming utilities for deduplication and writing micro-batches to stored tables.

Each job keeps its checkpoint and its tables in one directory. Writes use the micro-batch ID as their
version, so replaying a batch after a restart is idempotent.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from larder.runtime.scratch import persisted

# There is no watermark, so state is unbounded. RocksDB keeps it on disk instead of on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"

# Salting spreads the duplicates of a single key across up to this many tasks.
_N_SALTS = 256


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Emit one row per ``key`` in the first micro-batch that contains it, however late its duplicates arrive.

    The state holds keys only. Deduplicating directly by key would send all duplicates of a hot key to one task,
    so a first pass deduplicates by the key and a salt derived from the input partition ID.
    """
    salted_df = stream_df.withColumn("_salt", spark_partition_id() % _N_SALTS)
    return salted_df.dropDuplicates([key, "_salt"]).drop("_salt").dropDuplicates([key])


def run_stream(
    stream_df: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> None:
    """Pass each micro-batch and its ID to ``write_batch``, resuming from the checkpoint in ``folder``.

    Without a trigger ``interval``, the query terminates once all available data is processed. With one, such as
    '1 minute', it runs until it is stopped.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df):
            # Materialise the batch to commit its state. This is required even if every table already has the batch.
            batch_df.write.format("noop").mode("append").save()
            # Streaming disables AQE. Restore it for these batch writes, where it greatly reduces the file count.
            with _override_settings(
                batch_df.sparkSession,
                {_AQE_ENABLED_KEY: spark.conf.get(_AQE_ENABLED_KEY)},
            ):
                write_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    with _override_settings(
        spark,
        {
            key: spark.conf.get(key, default)
            for key, default in _STATE_STORE_DEFAULTS.items()
        },
    ):
        query = writer.option("checkpointLocation", f"{folder}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
