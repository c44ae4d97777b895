"""Size checks and helpers for moving small datasets between the driver and executors."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    count,
    lit,
    octet_length,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 32 * 2**20

_SLOT_BYTES = 8


def fits_broadcast(n_rows: int, n_bytes: int) -> bool:
    """Return whether the row and byte counts are within the broadcast limits."""
    return n_rows <= BROADCAST_ROW_LIMIT and n_bytes <= BROADCAST_BYTE_LIMIT


def is_broadcastable(df: DataFrame, n_rows: int | None = None) -> bool:
    """Return whether the row count and estimated size of ``df`` are within the broadcast limits.

    This scans ``df``, unless ``n_rows`` is given and all columns have a fixed width.
    """
    payload_sizes = _field_payload_sizes(df, df.schema)
    payload_bytes = 0
    if payload_sizes or n_rows is None:
        n_rows, payload_bytes = df.agg(
            count("*"), F.sum(sum(payload_sizes, lit(0)))
        ).first()
    return fits_broadcast(
        n_rows, n_rows * _SLOT_BYTES * (len(df.columns) + 1) + (payload_bytes or 0)
    )


def broadcast_if_small(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the limits; otherwise return it unchanged for a shuffle join."""
    return broadcast(df) if is_broadcastable(df, n_rows) else df


def _field_payload_sizes(
    record: DataFrame | Column, schema: StructType
) -> list[Column]:
    sizes = (_payload_size(record[field.name], field.dataType) for field in schema)
    return [coalesce(size.cast("long"), lit(0)) for size in sizes if size is not None]


def _payload_size(value: Column, data_type: DataType) -> Column | None:
    """Return an expression for the bytes a value uses beyond its fixed slot, or None for a fixed-width type."""
    if isinstance(data_type, (StringType, BinaryType)):
        return octet_length(value)
    if isinstance(data_type, StructType):
        return sum(
            _field_payload_sizes(value, data_type), lit(_SLOT_BYTES * len(data_type))
        )
    if isinstance(data_type, ArrayType):

        def add_element_size(acc: Column, element: Column) -> Column:
            size = _payload_size(element, data_type.elementType)
            return acc + _SLOT_BYTES + (0 if size is None else coalesce(size, lit(0)))

        return aggregate(value, lit(0).cast("long"), add_element_size)
    return None


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver. Raise ``ValueError`` instead of truncating if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"Expected at most {limit:,} {description}, but there are more."
        )
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame backed by a local relation, so reading it does not start a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
