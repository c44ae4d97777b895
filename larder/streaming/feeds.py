"""Streaming sources for the input tables, using their declared schemas."""

import math

from pyspark.sql import DataFrame, SparkSession

from larder.schemas import SCHEMAS
from larder.sources import filesystem
from larder.sources.stored import VersionedFolder
from larder.sources.tables import read_table, table_path

# Each micro-batch is cached while it is written, so its size limit scales with the cluster.
BATCH_BYTES_PER_CORE = 64 * 2**20


def read_folder_stream(
    spark: SparkSession, folder: str, name: str, max_batch_bytes: float = math.inf
) -> DataFrame:
    """Stream the Parquet files arriving in a directory, using the schema of the table ``name``.

    A micro-batch is capped at both 64 MB per core and ``max_batch_bytes``, unless a single file is larger.
    """
    batch_bytes = math.ceil(
        min(
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
            max_batch_bytes,
        )
    )
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(folder)
    )


def replay_table(
    spark: SparkSession, data_dir: str, name: str, folder: str, n_batches: int = 2
) -> DataFrame:
    """Replay a full table as a stream of about ``n_batches`` micro-batches to backfill the job in ``folder``.

    A table with enough files is read in place. A file cannot span micro-batches, so a table with too few is first
    rewritten as about ``n_batches`` files. The copy is kept in the job's directory, so a restart reads the same files.
    """
    df = read_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    if len(df.inputFiles()) < max(n_batches, 2):
        staging = VersionedFolder(spark, f"{folder}/replayed")
        if not staging.exists():
            with staging.replacement() as new_path:
                df.write.option(
                    "maxRecordsPerFile", math.ceil(df.count() / n_batches)
                ).parquet(new_path)
        path = staging.live_parts()[-1].path
    return read_folder_stream(
        spark, path, name, filesystem.size_in_bytes(spark, path) / n_batches
    )
