"""Column expressions for spans: structs of zero-based ``start`` (inclusive) and ``end`` (exclusive) offsets."""

from pyspark.sql import Column
from pyspark.sql.functions import array, struct, transform

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def span_of(start: Column, end: Column) -> Column:
    """Build a span struct from start and end offsets."""
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def byte_slices(data: Column, spans: Column) -> Column:
    """Return the slice of binary ``data`` for each span, in time linear in the input and output size."""

    def slice_spans(content: Column) -> Column:
        return transform(
            spans,
            lambda span: content.substr(span["start"] + 1, span["end"] - span["start"]),
        )

    # Bind the data to a lambda argument, which Spark never copies. A column would be copied from its row per span.
    return transform(array(data), slice_spans)[0]
