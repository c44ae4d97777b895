"""Bundle many narrow columns into a few array columns for transfer to Python workers.

Spark recomputes the size of every field in an Arrow batch after each row, which costs more than writing the values.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array
from pyspark.sql.types import IntegralType, LongType


def bundle_columns(
    df: DataFrame, columns: Sequence[Column]
) -> tuple[list[Column], list[list[int]]]:
    """Return one array column per data type and its members' positions in ``columns``. Integer types share an array."""
    positions = defaultdict(list)
    for position, field in enumerate(df.select(*columns).schema):
        positions[
            LongType() if isinstance(field.dataType, IntegralType) else field.dataType
        ].append(position)
    return [
        array(*(columns[i] for i in indexes)) for indexes in positions.values()
    ], list(positions.values())


def unbundle_columns(
    bundles: Sequence[pa.ListArray], positions: Sequence[Sequence[int]]
) -> list[pa.Array]:
    """Restore a batch's individual columns in their original order, reversing ``bundle_columns``."""
    columns = {}
    for bundle, indexes in zip(bundles, positions, strict=True):
        values = bundle.flatten()
        row_starts = pa.array(np.arange(0, len(values), len(indexes)))
        columns |= {
            position: values[offset:].take(row_starts)
            for offset, position in enumerate(indexes)
        }
    return [columns[position] for position in sorted(columns)]
