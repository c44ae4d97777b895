"""Reader for the corpus tables, each stored as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from larder.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``embeddings``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, name))
