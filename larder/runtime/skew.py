"""Join and row-numbering helpers that keep partitions balanced when keys are skewed."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, spark_partition_id, xxhash64

from larder.operators.naming import unique_column_name
from larder.runtime.scratch import materialize_parquet
from larder.runtime.small_data import broadcast_if_small, is_broadcastable

# A key is hot if it appears in more than 1 / _HOT_ONE_IN of the rows, so there are fewer than _HOT_ONE_IN hot keys.
_HOT_ONE_IN = 50_000


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with one row per join key. ``how`` must be 'inner' or 'left'.

    The lookup's ``count_col`` holds the approximate row count per key and is dropped from the result. A small
    lookup is broadcast in full. For a large one, only the hot keys are broadcast, so rows with a hot or null
    key bypass the shuffle. Both inputs may be scanned more than once, so they should be cheap to read.
    """
    keys = list(keys)
    if is_broadcastable(lookup):
        return df.join(broadcast(lookup.drop(count_col)), keys, how)
    is_hot = (
        col(count_col) > (lookup.agg(F.sum(count_col)).first()[0] or 0) / _HOT_ONE_IN
    )
    hot_lookup = broadcast_if_small(lookup.where(is_hot).drop(count_col))
    has_key = reduce(operator.and_, (col(key).isNotNull() for key in keys))
    cold_rows = df.where(has_key).join(hot_lookup.select(keys), keys, "left_anti")
    joined = df.join(hot_lookup, keys).union(
        cold_rows.join(lookup.where(~is_hot).drop(count_col), keys, how)
    )
    return (
        joined.union(df.where(~has_key).join(hot_lookup, keys, how))
        if how == "left"
        else joined
    )


def with_row_discriminator(
    df: DataFrame, key: str, content: Sequence[str], name: str
) -> DataFrame:
    """Add a numeric column ``name`` that distinguishes rows with the same ``key``, including null keys.

    Rows with a unique key get 0 and are not shuffled. Other rows get a hash of the key and ``content`` columns
    combined with their row number among duplicates, so the set of values does not depend on partitioning.
    """
    right_key, hash_col, partition_col, offset_col = (
        unique_column_name(df, stem) for stem in ("key", "digest", "part", "before")
    )
    key_counts = df.groupBy(col(key).alias(right_key)).count()
    duplicate_keys = materialize_parquet(
        key_counts.where(col("count") > 1).select(right_key), "repeated-keys"
    )
    with_default = df.withColumn(name, lit(0).cast("long"))
    if not (n_duplicate_keys := duplicate_keys.count()):
        return with_default

    duplicate_keys = broadcast_if_small(duplicate_keys, n_duplicate_keys)
    join_condition = col(key).eqNullSafe(col(right_key))
    hashed = df.withColumns(
        {hash_col: xxhash64(key, *content), partition_col: spark_partition_id()}
    )
    duplicates = materialize_parquet(
        hashed.join(duplicate_keys, join_condition, "left_semi"), "copies"
    )

    # Number duplicates within their source partition, offset by their count in all earlier partitions.
    running_count = F.sum("count").over(
        Window.partitionBy(hash_col).orderBy(partition_col)
    )
    offsets = (
        duplicates.groupBy(hash_col, partition_col)
        .count()
        .select(
            hash_col, partition_col, (running_count - col("count")).alias(offset_col)
        )
    )
    row_number = col(offset_col) + F.row_number().over(
        Window.partitionBy(hash_col, partition_col).orderBy(partition_col)
    )
    numbered = duplicates.join(offsets, [hash_col, partition_col]).withColumn(
        name, col(hash_col).bitwiseXOR(row_number)
    )
    return with_default.join(duplicate_keys, join_condition, "left_anti").union(
        numbered.drop(hash_col, partition_col, offset_col)
    )
