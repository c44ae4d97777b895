"""Readers for the input tables, each stored as a ``<name>.parquet`` file or directory."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from larder.schemas import SCHEMAS

STAR_TABLES = ("demand", "meal_info", "center_info")


class Star(NamedTuple):
    """The demand fact table and its two dimension tables."""

    demand: DataFrame
    meals: DataFrame
    centers: DataFrame


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_dimensions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the meal and centre dimension tables."""
    return read_table(spark, data_dir, "meal_info"), read_table(
        spark, data_dir, "center_info"
    )


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the demand fact table and its meal and centre dimensions."""
    return Star(*(read_table(spark, data_dir, name) for name in STAR_TABLES))
