"""Tests for slicing binary columns by byte spans."""

import random

from pyspark.sql.functions import col, lit, sequence, transform

from larder.llm.spans import SPANS_SCHEMA, byte_slices, span_of


def test_byte_slices_handles_edge_cases(frame):
    rows = [
        (b"abcde", [(0, 2), (2, 2), (3, 9)]),
        (b"", [(0, 0)]),
        (b"a", []),
        (b"a", None),
        (None, [(0, 1)]),
    ]
    actual = (
        frame(f"data binary, spans {SPANS_SCHEMA}", rows)
        .select(byte_slices(col("data"), col("spans")))
        .collect()
    )
    assert [row[0] for row in actual] == [[b"ab", b"", b"de"], [b""], [], None, [None]]


def test_large_row_is_not_copied_per_span(frame):
    data = random.Random(1).randbytes(10_000_000)
    spans = transform(
        sequence(lit(0), lit(len(data) - 1), lit(100)),
        lambda offset: span_of(offset, offset + 2),
    )
    actual = (
        frame("data binary", [(data,)])
        .repartition(1)
        .select(byte_slices(col("data"), spans))
        .first()[0]
    )
    assert actual == [data[offset : offset + 2] for offset in range(0, len(data), 100)]
