"""Uniform random shuffling into exactly sized shards, using a communication matrix (Gustedt, 2003).

Each input Parquet file is a *sender* (large files count as several), and each shard has the same number of
*receiver* partitions. The row count from each sender to each receiver is sampled from the distribution induced by a
uniform permutation. Senders randomly assign rows according to these counts, the rows are exchanged once, and each
receiver permutes its rows. There is no global sort, and the full matrix is never materialized: each task derives
its matrix rows from the seed. A row's assignment depends on its position in its file, so task retries are
deterministic.
"""

import math
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    ceil,
    col,
    count,
    floor,
    least,
    lit,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from larder.operators.naming import unique_column_name
from larder.runtime.scratch import materialize_parquet

# This many low bits of a file's row index hold the position within a sender. The high bits identify the sender.
_POSITION_BITS = 20

# Approximate upper bound on input file bytes per receiver.
_RECEIVER_BYTES = 64 * 2**20


class _Senders(NamedTuple):
    """The key and row count of each sender, in file order, and the total size of all files."""

    keys: np.ndarray
    sizes: np.ndarray
    n_bytes: int


def draw_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, n_draws: int
) -> np.ndarray:
    """Sample ``n_draws`` items without replacement and return the count for each category of ``population``.

    Bernoulli sampling gives a uniform subset of roughly the right size, which is then reduced or extended in the
    same way. Unlike NumPy's own sampler, this is not limited to a billion items.
    """
    counts = np.zeros_like(population)
    while n_draws:
        sampled = rng.binomial(population, n_draws / population.sum())
        if sampled.sum() > n_draws:
            population = sampled
        else:
            counts = counts + sampled
            population = population - sampled
            n_draws = n_draws - sampled.sum()
    return counts


def sample_transfer_counts(
    sender: int, sender_sizes: np.ndarray, receiver_sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Sample the number of rows that one sender transfers to each receiver.

    The sender range is repeatedly bisected, and each split samples the left half's share of the receiver quotas.
    All senders use the same seed for a given split, so their counts sum to exactly ``receiver_sizes``.
    """
    low = 0
    high = len(sender_sizes)
    quotas = receiver_sizes
    while high - low > 1:
        mid = (low + high) // 2
        left_quotas = draw_hypergeometric(
            np.random.default_rng([seed, low, high]),
            quotas,
            sender_sizes[low:mid].sum(),
        )
        low, high, quotas = (
            (low, mid, left_quotas)
            if sender < mid
            else (mid, high, quotas - left_quotas)
        )
    return quotas


def _row_origin(df: DataFrame) -> Column:
    """Return a struct of a Parquet row's sender ``key`` and its position (``place``) within that sender."""
    metadata = df.metadataColumn("_metadata")
    key = xxhash64(
        metadata["file_path"], shiftright(metadata["row_index"], _POSITION_BITS)
    )
    return struct(
        key.alias("key"), (metadata["row_index"] % 2**_POSITION_BITS).alias("place")
    )


def _count_senders(df: DataFrame) -> _Senders | None:
    """Count the rows per sender without reading any data columns.

    Return None unless the rows come from Parquet files with no missing or duplicate row positions.
    """
    try:
        origins = df.select(
            df.metadataColumn("_metadata").alias("stored"),
            _row_origin(df).alias("origin"),
        )
    except AnalysisException:
        return None

    # Hashes of adjacent positions cancel under XOR, so a range without gaps or duplicates leaves only its endpoints.
    position = col("origin.place")
    row_count = count("*")
    checksum = bit_xor(xxhash64(position).bitwiseXOR(xxhash64(position + 1)))
    is_contiguous = checksum == xxhash64(lit(0).cast("long")).bitwiseXOR(
        xxhash64(row_count)
    )
    senders = (
        origins.groupBy("stored.file_path", "stored.file_size", "origin.key")
        .agg(
            F.min("stored.row_index").alias("first_row"),
            row_count.alias("size"),
            is_contiguous.alias("is_whole"),
        )
        .toArrow()
        .sort_by([("file_path", "ascending"), ("first_row", "ascending")])
    )
    if not senders["is_whole"].to_numpy().all():
        return None
    n_bytes = (
        senders["file_size"].to_numpy()[senders["first_row"].to_numpy() == 0].sum()
    )
    return _Senders(senders["key"].to_numpy(), senders["size"].to_numpy(), int(n_bytes))


def _assign_receiver(
    origin: Column, senders: _Senders, receiver_sizes: np.ndarray, seed: int
) -> Column:
    """Return a struct of a row's ``receiver``, its ``sender`` index and its position (``place``) in that sender."""

    @arrow_udf("struct<receiver: int, sender: int, place: int>")
    def assign_rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @lru_cache(maxsize=2)
        def get_receivers(sender: int) -> np.ndarray:
            counts = sample_transfer_counts(sender, senders.sizes, receiver_sizes, seed)
            sorted_receivers = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
            return np.random.default_rng([seed, sender, sender]).permutation(
                sorted_receivers
            )

        for origins in batches:
            keys, pos = (field.to_numpy() for field in origins.flatten())
            receivers, sender_ids = np.empty((2, len(origins)), np.int32)
            for key in dict.fromkeys(keys.tolist()):
                sender, mask = np.flatnonzero(senders.keys == key).item(), keys == key
                receivers[mask], sender_ids[mask] = (
                    get_receivers(sender)[pos[mask]],
                    sender,
                )
            yield pa.StructArray.from_arrays(
                [receivers, sender_ids, np.int32(pos)], ["receiver", "sender", "place"]
            )

    return assign_rows(origin)


def shuffle_into_shards(
    df: DataFrame, n_shards: int, seed: int = 42, is_stored: bool = False
) -> DataFrame:
    """Append a zero-based ``shard`` id and ``slot``, the row's consecutive zero-based position in its shard.

    Shard row counts differ by at most one, and every permutation of the rows is equally likely. Assignment ignores
    column values, so nulls, long texts and duplicates get no special handling, and identical rows may land in
    different shards. Existing ``shard`` or ``slot`` columns are replaced. With fewer rows than shards, the last
    shards are empty. The result is reproducible given the same seed, input files or partitions, and number of
    shuffle partitions.

    The input is first materialized to the shared directory. Set ``is_stored`` to skip that copy for a table read
    directly from Parquet. It is still materialized if it has another source, or missing or duplicate row positions.
    """
    if n_shards < 1 or seed < 0:
        raise ValueError(
            "Expected at least one shard, and a seed that is not negative."
        )
    senders = _count_senders(df) if is_stored else None
    if senders is None:
        df = materialize_parquet(df, "senders")
        senders = _count_senders(df)

    # Receiver r belongs to shard r % n_shards.
    n_tasks = max(
        senders.n_bytes / _RECEIVER_BYTES,
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    n_receivers = n_shards * math.ceil(n_tasks / n_shards)
    base_size, remainder = divmod(int(senders.sizes.sum()), n_receivers)
    receiver_sizes = base_size + (np.arange(n_receivers) < remainder)

    route_col = unique_column_name(df, "lot")
    receiver_col = unique_column_name(df, "receiver")
    shard = col(receiver_col) % n_shards
    n_preceding = floor(col(receiver_col) / n_shards)
    first_slot = n_preceding * base_size + least(
        n_preceding, ceil((remainder - shard) / n_shards)
    )
    row_num = row_number().over(
        Window.partitionBy(receiver_col).orderBy(
            xxhash64(lit(seed), route_col), route_col
        )
    )
    return (
        df.withColumn(
            route_col, _assign_receiver(_row_origin(df), senders, receiver_sizes, seed)
        )
        .drop("shard", "slot")
        .withColumn(receiver_col, col(route_col)["receiver"])
        .repartitionById(n_receivers, receiver_col)
        .withColumns({"shard": shard, "slot": first_slot + row_num - 1})
        .drop(route_col, receiver_col)
    )


def write_shards(
    df: DataFrame, path: str, n_shards: int, seed: int = 42, is_stored: bool = False
) -> None:
    """Shuffle rows and write one new directory per shard, with one file per receiver, numbered in slot order."""
    sorted_df = shuffle_into_shards(df, n_shards, seed, is_stored).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
