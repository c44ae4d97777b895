"""Helpers for normalising column names and generating unique ones."""

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame


def normalize_names(names: Iterable[str]) -> list[str]:
    """Trim and lowercase names and replace inner spaces with underscores. Raise ``ValueError`` on collisions."""
    normalized = [name.strip().lower().replace(" ", "_") for name in names]
    duplicates = sorted(
        name for name, count in Counter(normalized).items() if count > 1
    )
    if duplicates:
        raise ValueError(
            f"Column names collide once cleaned: {', '.join(map(repr, duplicates))}."
        )
    return normalized


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalise all column names, so that ' Meal ID ' becomes ``meal_id``."""
    return df.toDF(*normalize_names(df.columns))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name = f"_{name}"
    return name
