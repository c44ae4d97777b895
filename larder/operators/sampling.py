"""Reproducible random samples, splits and folds of exact sizes.

Each row gets a random sort key, ``ticket``: a seeded hash of its values and its index among identical
rows. The resulting order depends only on the table's content, so it is stable across repartitioning
and task retries. Splits and folds are contiguous ranges of that order within each class.
"""

import math
from collections.abc import Iterator, Mapping
from fractions import Fraction
from functools import reduce
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    sqrt,
    when,
    xxhash64,
)

from larder.runtime.scratch import materialize_checkpoint, materialize_parquet
from larder.runtime.small_data import (
    broadcast_if_small,
    collect_bounded,
    create_local_dataframe,
)
from larder.schemas import LABEL

SEED = 42
TEST_SIZE = 0.2
N_FOLDS = 3
SAMPLE_SIZE = 5000
MAX_CLASSES = 100
TICKET = "ticket"

_COPIES_PER_CHUNK = 10_000

# Above this row count, duplicates are prefiltered by digest to avoid grouping the whole table.
_DIGESTS_PER_TASK = 1_000_000
_BATCHES_SORTED_AT_ONCE = 50

# Maximum number of 64-bit masks in the bitmap that flags duplicate candidates.
_N_MASKS = 2**19

# The count of sort keys below a given value has a standard deviation of at most sqrt(n) / 2. This covers eight sigma.
_BAND_MARGIN = 4


class _FoldBoundary(NamedTuple):
    """The start of a fold within one class, given as the 1-based rank of its first sort key in that class."""

    label: int
    fold: int
    rank: int
    class_size: int

    def band(self, margin: float) -> tuple[int, int]:
        """Return the expected sort key bounds for ranks within ``margin * sqrt(n)`` of this boundary."""
        half_width = math.ceil(margin * math.sqrt(self.class_size))
        bounds = (
            (self.rank + sign * half_width) * 2**64 // self.class_size
            for sign in (-1, 1)
        )
        return tuple(max(0, min(bound, 2**64 - 1)) - 2**63 for bound in bounds)


def with_tickets(df: DataFrame, seed: int = SEED, key: str | None = None) -> DataFrame:
    """Append the random sort key ``ticket``. Identical rows get different sort keys.

    A mostly unique ``key`` column makes duplicate detection cheaper. It does not affect the sort keys, even if it
    contains nulls or duplicates.
    """
    unique_df, candidates_df = split_duplicate_candidates(
        df, [key] if key else df.columns
    )
    numbered = unique_df.withColumn("_copy", lit(1).cast("long")).union(
        _number_copies(candidates_df)
    )
    return numbered.select(
        *df.columns, xxhash64(lit(seed), *df.columns, "_copy").alias(TICKET)
    )


def split_duplicate_candidates(
    df: DataFrame, columns: list[str], source: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows known to be unique on ``columns`` and possible duplicates, shuffling only 8-byte digests.

    Each duplicate digest sets a bit in a bounded bitmap. Unique rows with a bit collision become candidates, as do
    all rows of a small table. If given, ``source`` is searched instead of ``df``. It must contain the ``columns`` of
    every row of ``df``, and its additional rows count as duplicates of the rows they match.
    """
    source = df if source is None else source
    if (n_tasks := math.ceil(source.count() / _DIGESTS_PER_TASK)) <= 1:
        return df.limit(0), df

    def mask_index(value: Column) -> Column:
        return pmod(shiftright(value, 6), lit(_N_MASKS)).alias("_mask_number")

    def bit_flag(value: Column) -> Column:
        return call_function(
            "shiftleft", lit(1).cast("long"), value.bitwiseAND(63).cast("int")
        )

    # Cast before hashing: the hash depends on the data type, which may be wider in the source.
    digest = xxhash64(
        *(col(name).cast(source.schema[name].dataType) for name in columns)
    )
    duplicates = _find_duplicate_digests(
        _range_partition_digests(source.select(digest.alias("digest")), n_tasks)
    )
    masks = duplicates.groupBy(mask_index(col("digest"))).agg(
        bit_or(bit_flag(col("digest"))).alias("_mask")
    )
    masks = broadcast_if_small(materialize_parquet(masks, "repeats"), _N_MASKS)
    marked = df.withColumn("_row_digest", digest).select(
        "*", mask_index(col("_row_digest"))
    )
    marked = marked.join(masks, "_mask_number", "left")
    is_candidate = (
        coalesce("_mask", lit(0)).bitwiseAND(bit_flag(col("_row_digest"))) != 0
    )
    return marked.where(~is_candidate).select(*df.columns), marked.where(
        is_candidate
    ).select(*df.columns)


def _range_partition_digests(df: DataFrame, n_tasks: int) -> DataFrame:
    """Range-partition the ``digest`` column, shuffling packed binary ``digests`` blocks instead of individual rows."""

    def pack_by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        boundaries = np.array(
            [task * 2**64 // n_tasks - 2**63 for task in range(1, n_tasks)], np.int64
        )
        while batch_group := list(islice(batches, _BATCHES_SORTED_AT_ONCE)):
            digests = np.sort(
                np.concatenate([batch["digest"].to_numpy() for batch in batch_group])
            )
            # Two occurrences are enough to detect a duplicate, so drop the rest before the shuffle to limit skew.
            digests = np.delete(digests, np.flatnonzero(digests[:-2] == digests[2:]))
            blocks = [
                block.tobytes()
                for block in np.split(digests, np.searchsorted(digests, boundaries))
            ]
            yield pa.record_batch(
                {"task": np.arange(n_tasks, dtype=np.int32), "digests": blocks}
            )

    return df.mapInArrow(pack_by_range, "task int, digests binary").repartitionById(
        n_tasks, col("task")
    )


def _find_duplicate_digests(partitioned_df: DataFrame) -> DataFrame:
    """Return each ``digest`` that occurs more than once in the output of ``_range_partition_digests``."""

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = b"".join(
            block for batch in batches for block in batch["digests"].to_pylist()
        )
        digests = np.sort(np.frombuffer(buffer, np.int64))
        yield pa.record_batch(
            {"digest": np.unique(digests[1:][digests[1:] == digests[:-1]])}
        )

    return partitioned_df.mapInArrow(find_duplicates, "digest long")


def _number_copies(df: DataFrame) -> DataFrame:
    """Append ``_copy``, a 1-based index within each group of identical rows.

    Duplicates are counted before the shuffle and exploded back into rows after it. Very large groups
    are exploded in chunks distributed across the cluster.
    """
    n_copies = col("_copies")
    one = lit(1).cast("long")
    counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    small_groups = counts.where(n_copies <= _COPIES_PER_CHUNK).select(
        *df.columns, explode(sequence(one, n_copies)).alias("_copy")
    )

    chunk_size = greatest(lit(_COPIES_PER_CHUNK), ceil(sqrt(n_copies)))
    chunk_end = least(col("_start") + chunk_size - 1, n_copies)
    large_groups = (
        counts.where(n_copies > _COPIES_PER_CHUNK)
        .withColumn("_start", explode(sequence(one, n_copies, chunk_size)))
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, *df.columns, "_start"
        )
        .select(*df.columns, explode(sequence("_start", chunk_end)).alias("_copy"))
    )
    return small_groups.union(large_groups)


def sample_rows(df: DataFrame, n: int = SAMPLE_SIZE, seed: int = SEED) -> DataFrame:
    """Sample exactly ``n`` rows without replacement, or return all rows if there are fewer.

    Rows are hashed to 8-byte digests, and each occurrence of a digest gets its own random sort key. The lowest ``n``
    keys are selected from only about twice as many candidates. Full rows are shuffled only for selected digests.
    """
    n_rows = df.count()
    if n_rows <= n:
        return df
    hashed = df.withColumn("_digest", xxhash64(*df.columns))
    copies = _number_copies(hashed.select("_digest")).withColumn(
        "_draw", xxhash64(lit(seed), "_digest", "_copy")
    )

    def select_lowest_keys(n_expected: int) -> DataFrame:
        cutoff = min(n_expected * 2**64 // n_rows, 2**64 - 1) - 2**63
        selected = materialize_checkpoint(
            copies.where(col("_draw") <= cutoff)
            .orderBy("_draw", "_digest", "_copy")
            .limit(n)
        )
        return (
            selected
            if n_expected >= n_rows or selected.count() == n
            else select_lowest_keys(8 * n_expected)
        )

    sampled_digests = broadcast_if_small(select_lowest_keys(2 * n + 50), n)

    # On a hash collision, the distinct rows take consecutive ranges of the digest's copy indices, in sort order.
    last_copy = F.sum("_copies").over(
        Window.partitionBy("_digest").orderBy(*df.columns)
    )
    return (
        hashed.join(sampled_digests, "_digest", "left_semi")
        .groupBy(*hashed.columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_last", last_copy)
        .join(sampled_digests, "_digest")
        .where(col("_copy").between(col("_last") - col("_copies") + 1, col("_last")))
        .select(*df.columns)
    )


def stratified_sample(
    df: DataFrame,
    n: int,
    label: str = LABEL,
    seed: int = SEED,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Sample like ``sample_rows``, preserving class proportions as closely as possible."""
    class_sizes = _count_rows_by_class(df, label, max_classes)
    if sum(class_sizes.values()) <= n:
        return df
    quotas = _allocate_proportionally(n, class_sizes)
    return reduce(
        DataFrame.union,
        (
            sample_rows(df.where(col(label) == c), quotas[c], seed)
            for c in sorted(quotas)
        ),
    )


def _count_rows_by_class(df: DataFrame, label: str, max_classes: int) -> dict[int, int]:
    class_sizes = dict(
        collect_bounded(df.groupBy(label).count(), max_classes, "classes")
    )
    if None in class_sizes:
        raise ValueError(f"Cannot stratify by {label}: it has null values.")
    return class_sizes


def _allocate_proportionally(n: int, class_sizes: Mapping[int, int]) -> dict[int, int]:
    n_rows = sum(class_sizes.values())
    sizes = {label: size * n // n_rows for label, size in class_sizes.items()}
    by_remainder = sorted(
        class_sizes, key=lambda label: (-(class_sizes[label] * n % n_rows), label)
    )
    for label in by_remainder[: n - sum(sizes.values())]:
        sizes[label] += 1
    return sizes


def compute_holdout_sizes(
    class_sizes: Mapping[int, int], test_size: float
) -> dict[int, int]:
    """Allocate a ``test_size`` fraction of all rows, rounded up, across classes by the largest remainder method.

    Ties are broken in favour of the lower label.
    """
    return _allocate_proportionally(
        math.ceil(Fraction(str(test_size)) * sum(class_sizes.values())), class_sizes
    )


def compute_fold_sizes(class_sizes: Mapping[int, int], k: int) -> dict[int, list[int]]:
    """Compute the ``k`` fold sizes of each class by round-robin allocation, continuing from the previous class.

    Fold sizes differ by at most one, both within each class and overall.
    """
    sizes, n_assigned = {}, 0
    for label, size in sorted(class_sizes.items()):
        sizes[label] = [
            len(range((fold - n_assigned) % k, size, k)) for fold in range(k)
        ]
        n_assigned += size
    return sizes


def assign_stratified_folds(
    df: DataFrame,
    label: str = LABEL,
    key: str = "id",
    k: int = N_FOLDS,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Append ``ticket`` and ``fold``, which is null for holdout rows and 0 to ``k - 1`` otherwise.

    The holdout set and the folds have exact sizes and preserve class proportions. To avoid sorting a
    whole class, only the fold boundary rows are looked up, and all other rows are compared with them
    by ``ticket``, with ``key`` as the tiebreaker. The query plan grows with the number of classes, so
    more than ``max_classes`` is treated as an incorrect ``label`` column and raises an error.
    """
    if k < 1 or not 0 <= test_size <= 1:
        raise ValueError("k must be at least 1, and test_size between 0 and 1.")
    keyed_df = materialize_parquet(with_tickets(df, seed, key), "tickets")
    class_sizes = _count_rows_by_class(keyed_df, label, max_classes)
    holdout_sizes = compute_holdout_sizes(class_sizes, test_size)
    fold_sizes = compute_fold_sizes(
        {value: size - holdout_sizes[value] for value, size in class_sizes.items()}, k
    )
    boundaries = [
        _FoldBoundary(value, fold, offset + 1, size)
        for value, size in class_sizes.items()
        for fold, offset in enumerate(
            accumulate(fold_sizes[value], initial=holdout_sizes[value])
        )
        if offset < size
    ]
    boundary_rows = (
        _find_boundary_rows(keyed_df, label, key, boundaries, _BAND_MARGIN)
        if boundaries
        else []
    )

    fold = lit(None).cast("int")
    for start in sorted(boundary_rows, key=lambda row: row["fold"]):
        # Null keys sort first. Comparing field by field avoids building a struct per row and fold on every read.
        tiebreak = (
            lit(True)
            if start[key] is None
            else col(key) >= lit(start[key]).cast(df.schema[key].dataType)
        )
        at_or_after_start = (col(TICKET) > start[TICKET]) | (
            (col(TICKET) == start[TICKET]) & tiebreak
        )
        fold = when(
            (col(label) == start[label]) & at_or_after_start, start["fold"]
        ).otherwise(fold)
    return keyed_df.withColumn("fold", fold)


def stratified_split(
    df: DataFrame,
    label: str = LABEL,
    key: str = "id",
    test_size: float = TEST_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Append ``split_name``, 'train' or 'test'. The test rows are the holdout set of ``assign_stratified_folds``."""
    folds_df = assign_stratified_folds(df, label, key, 1, test_size, seed)
    split_name = when(col("fold").isNull(), "test").otherwise("train")
    return folds_df.select(*df.columns, split_name.alias("split_name"))


def _find_boundary_rows(
    df: DataFrame, label: str, key: str, starts: list[_FoldBoundary], margin: float
) -> list[Row]:
    """Return the label, ``fold``, ``ticket`` and key of the row at each fold boundary.

    Sort keys are uniformly distributed, so each boundary row very likely lies in a known, narrow range. Rows below
    the range are counted, and only rows inside it are sorted. If a boundary is missed, retry with a wider margin.
    """
    bounds = {start: start.band(margin) for start in starts}
    is_below = (
        (col(label) == start.label) & (col(TICKET) < low)
        for start, (low, _) in bounds.items()
    )
    n_below = df.agg(*map(count_if, is_below)).first()
    targets = create_local_dataframe(
        df.sparkSession,
        [
            (start.label, start.fold, start.rank - offset, *bounds[start])
            for start, offset in zip(starts, n_below)
        ],
        f"`{label}` {df.schema[label].dataType.simpleString()}, fold int, _rank long, _low long, _high long",
    )
    rank_in_range = row_number().over(
        Window.partitionBy(label, "fold").orderBy(TICKET, key)
    )
    matches = (
        df.join(broadcast_if_small(targets, len(starts)), label)
        .where(col(TICKET).between(col("_low"), col("_high")))
        .withColumn("_found", rank_in_range == col("_rank"))
        .where("_found")
    )
    first_rows = collect_bounded(
        matches.select(label, "fold", TICKET, key), len(starts), "fold boundaries"
    )
    return (
        first_rows
        if len(first_rows) == len(starts)
        else _find_boundary_rows(df, label, key, starts, 8 * margin)
    )
