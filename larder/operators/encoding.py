"""Standard scaling for numeric features and one-hot encoding for categorical features.

``Scaling`` and ``Vocabulary`` are fitted on training data and can then be applied to any DataFrame.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_repeat,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    size,
    spark_partition_id,
    stddev_pop,
    try_divide,
    when,
)

from larder.functions.numeric import finite_or_null
from larder.operators.profiling import numeric_columns
from larder.runtime.scratch import materialize_checkpoint
from larder.runtime.small_data import (
    broadcast_if_small,
    collect_bounded,
    is_broadcastable,
    create_local_dataframe,
)
from larder.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES


@dataclass(frozen=True)
class Scaling:
    """Mean and population standard deviation of each numeric feature; ``None`` if the training set is empty."""

    n_rows: int
    means: dict[str, float | None]
    deviations: dict[str, float | None]

    @classmethod
    def fit(
        cls, train_df: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES
    ) -> "Scaling":
        """Fit on ``columns``, which must be finite. A constant feature gets a standard deviation of 1."""
        means, stddevs = [], []
        for name in columns:
            # Comparing min and max detects a constant even when rounding error gives it a nonzero stddev.
            is_constant = F.min(name) == F.max(name)
            means.append(
                when(is_constant, F.min(name).cast("double")).otherwise(avg(name))
            )
            stddevs.append(when(is_constant, 1.0).otherwise(stddev_pop(name)))
        n_rows, *stats = train_df.agg(
            count("*"), array(*means), array(*stddevs)
        ).first()
        return cls(n_rows, *(dict(zip(columns, values)) for values in stats))

    @property
    def columns(self) -> list[str]:
        """Names of the scaled features, in feature vector order."""
        return list(self.means)

    def z_score(self, name: str) -> Column:
        """Return the standardised value of a feature, or null where it is missing or infinite."""
        mean, stddev = (
            lit(stat[name]).cast("double") for stat in (self.means, self.deviations)
        )
        return try_divide(finite_or_null(col(name)) - mean, stddev)


@dataclass(frozen=True)
class Vocabulary:
    """Distinct values of each categorical feature in the training data.

    Attributes:
        table: Distributed lookup table with ``column_name``, ``value`` as a string, ``n_rows`` and the
            zero-based ``position`` within the column. Numbers sort numerically and strings by code point.
        sizes: Cardinality of each column, in feature vector order.
    """

    table: DataFrame
    sizes: dict[str, int]

    @classmethod
    def fit(
        cls, train_df: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES
    ) -> "Vocabulary":
        """Build a vocabulary from the non-null values of integer and string ``columns``.

        Values are indexed using a distributed sort and per-partition offsets, so a column's values
        never have to fit in a single task.
        """
        is_numeric = col("column_name").isin(numeric_columns(train_df.select(*columns)))
        sorted_df = materialize_checkpoint(
            value_counts(train_df, columns)
            .orderBy(
                "column_name", when(is_numeric, col("value").try_cast("long")), "value"
            )
            .withColumns(
                {
                    "_partition": spark_partition_id(),
                    "_serial": monotonically_increasing_id(),
                }
            )
        )
        # Safe to collect: after sorting, there are about as many (column, partition) pairs as partitions.
        partition_stats = (
            sorted_df.groupBy("column_name", "_partition")
            .agg(F.min("_serial"), count("*"))
            .collect()
        )
        sizes, offsets = dict.fromkeys(columns, 0), {}
        for name, partition_id, min_row_id, n_values in sorted(partition_stats):
            offsets[f"{name}/{partition_id}"] = sizes[name] - min_row_id
            sizes[name] += n_values
        position = col("_serial") + _look_up(
            concat_ws("/", "column_name", "_partition"), offsets
        )
        return cls(
            sorted_df.select(
                "column_name", "value", "n_rows", position.cast("int").alias("position")
            ),
            sizes,
        )

    @property
    def n_slots(self) -> int:
        """Total number of categories across all columns."""
        return sum(self.sizes.values())

    def first_slots(self, n_numeric: int) -> dict[str, int]:
        """Return each column's start index in a vector that begins with ``n_numeric`` scaled features."""
        return dict(zip(self.sizes, accumulate(self.sizes.values(), initial=n_numeric)))


def value_counts(
    df: DataFrame, columns: Sequence[str], earliest: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` and the minimum of each ``earliest`` column per ``column_name`` and non-null ``value``.

    Rows are pre-aggregated by all ``columns``, so the grouping sets only expand the distinct combinations.
    """
    min_exprs = [F.min(name).alias(name) for name in earliest]
    counts_df = (
        df.groupBy(*columns)
        .agg(count("*").alias("n_rows"), *min_exprs)
        .groupingSets([[name] for name in columns], *columns)
        .agg(F.sum("n_rows").alias("n_rows"), *min_exprs)
    )
    return counts_df.select(
        coalesce(*(when(col(name).isNotNull(), name) for name in columns)).alias(
            "column_name"
        ),
        coalesce(*(col(name).cast("string") for name in columns)).alias("value"),
        "n_rows",
        *earliest,
    ).where(col("value").isNotNull())


def one_hot_features(
    train_df: DataFrame, limit: int, columns: Sequence[str] = CATEGORICAL_FEATURES
) -> dict[str, int]:
    """Collect the one-hot ``feature_names`` and row counts in vector order, for models that need them in memory."""
    numeric_cols = numeric_columns(train_df.select(*columns))
    counts = collect_bounded(
        value_counts(train_df, columns), limit, "categories (see max_slots)"
    )
    counts.sort(
        key=lambda row: (
            columns.index(row[0]),
            float(row[1]) if row[0] in numeric_cols else 0,
            row[1],
        )
    )
    return {f"{name}_{value}": n_rows for name, value, n_rows in counts}


def standard_scale(
    df: DataFrame, scaling: Scaling, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` followed by a ``z_<feature>`` column for each scaled feature."""
    return df.select(
        *keep_cols,
        *(scaling.z_score(name).alias(f"z_{name}") for name in scaling.columns),
    )


def one_hot_encode(
    df: DataFrame, vocabulary: Vocabulary, keep_cols: Sequence[str]
) -> DataFrame:
    """Return the size (``n_slots``) and active index (``hot_slot``) per input row and categorical feature.

    Null values and values unseen in training get a null ``hot_slot``, which represents an all-zero vector.
    """
    string_df = df.select(
        *keep_cols, *(col(name).cast("string") for name in vocabulary.sizes)
    )
    return (
        string_df.unpivot(
            list(keep_cols), list(vocabulary.sizes), "column_name", "value"
        )
        .join(
            broadcast_if_small(vocabulary.table, vocabulary.n_slots),
            ["column_name", "value"],
            "left",
        )
        .select(
            *keep_cols,
            "column_name",
            _look_up(col("column_name"), vocabulary.sizes).alias("n_slots"),
            col("position").alias("hot_slot"),
        )
    )


def assemble_features(
    df: DataFrame, scaling: Scaling, vocabulary: Vocabulary, keep_cols: Sequence[str]
) -> DataFrame:
    """Encode each row as a sparse vector, stored in ``width``, ``slots`` and ``slot_values``.

    Scaled features come first and are always stored explicitly. Each in-vocabulary category adds an entry of 1.
    """
    n_numeric = len(scaling.columns)
    # The per-column lookup tables are in memory together, so check their combined size before broadcasting.
    can_broadcast = is_broadcastable(vocabulary.table)
    active_indices = []
    for name, offset in vocabulary.first_slots(n_numeric).items():
        lookup_df = vocabulary.table.where(col("column_name") == name).select(
            col("value").try_cast(df.schema[name].dataType).alias(name),
            (col("position") + offset).alias(f"_slot_{name}"),
        )
        df = df.join(broadcast(lookup_df) if can_broadcast else lookup_df, name, "left")
        active_indices.append(coalesce(f"_slot_{name}", lit(-1)))

    z_scores = array(*map(scaling.z_score, scaling.columns))
    return df.withColumn("_hot", array_remove(array(*active_indices), -1)).select(
        *keep_cols,
        lit(n_numeric + vocabulary.n_slots).alias("width"),
        concat(lit(list(range(n_numeric))), "_hot").alias("slots"),
        concat(z_scores, array_repeat(lit(1.0), size("_hot"))).alias("slot_values"),
    )


def feature_names(scaling: Scaling, vocabulary: Vocabulary) -> DataFrame:
    """Return ``slot``, source ``column_name``, ``feature`` and training ``n_rows`` for each vector index."""
    numeric_df = create_local_dataframe(
        vocabulary.table.sparkSession,
        [
            (slot, name, name, scaling.n_rows)
            for slot, name in enumerate(scaling.columns)
        ],
        "slot int, column_name string, feature string, n_rows long",
    )
    offset = _look_up(col("column_name"), vocabulary.first_slots(len(scaling.columns)))
    categorical_df = vocabulary.table.select(
        (offset + col("position")).alias("slot"),
        "column_name",
        concat("column_name", lit("_"), "value").alias("feature"),
        "n_rows",
    )
    return numeric_df.unionByName(categorical_df)


def _look_up(key: Column, mapping: dict[str, int]) -> Column:
    return (
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))[key]
        if mapping
        else lit(0)
    )
