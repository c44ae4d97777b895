"""Helpers for materializing and caching intermediate results in ways that tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a local session may leave the setting out. It then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="larder-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, grouped by application for cleanup after it ends."""
    return f"{ensure_checkpoint_dir(spark)}/larder-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint. Use for aggregates that are reused by several steps."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Use for large tables whose readers benefit from column pruning."""
    path = scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within a ``with`` block. Lineage is preserved, so lost partitions can be recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
