"""Pack training rows into compact arrays for algorithms that make multiple passes over large datasets."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col
from pyspark.sql.types import IntegralType

from larder.ml.bundling import bundle_columns, unbundle_columns
from larder.ml.preprocessing import get_slots
from larder.operators.sampling import TICKET
from larder.schemas import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES

N_NUMBERS = len(NUMERIC_FEATURES)

# Numeric feature columns produced by the first preprocessing stage.
NUMBER_COLUMNS = tuple(f"_number_{name}" for name in NUMERIC_FEATURES)

_DEALT_AT_ONCE = 250_000
_ROWS_PER_TASK = 1_000_000
_MAX_PACK_ROWS = 1_500_000

# To limit skew, runs are split into chunks of at most 1/N of the average rows a partition receives from one batch.
_PIECES_PER_TASK = 4

_GRID_CELLS = 4096


class Pack(NamedTuple):
    """A columnar block of rows, run-length encoded by label and categorical values.

    Attributes:
        numbers: Numeric feature values or bin indices, with shape (features, rows).
        tickets: Sampling key of each row, or None if the fit does not sample rows.
        starts: Start offset of each run.
        slots: One-hot slot per run and categorical feature, or the feature vector's size if no slot is active.
        labels: Label of each run.
    """

    numbers: np.ndarray
    tickets: np.ndarray | None
    starts: np.ndarray
    slots: np.ndarray
    labels: np.ndarray

    @classmethod
    def joined(cls, packs: Sequence["Pack"]) -> "Pack":
        """Concatenate packs in order without merging their runs."""
        numeric, sampling_keys, _, slots, labels = zip(*packs)
        starts = _start_offsets(np.concatenate([pack.sizes() for pack in packs]))
        sampling_keys = (
            None if sampling_keys[0] is None else np.concatenate(sampling_keys)
        )
        return cls(
            np.hstack(numeric),
            sampling_keys,
            starts,
            np.vstack(slots),
            np.concatenate(labels),
        )

    def sizes(self) -> np.ndarray:
        """Return the row count of each run."""
        return np.diff(self.starts, append=self.numbers.shape[1])

    def digests(self) -> np.ndarray:
        """Hash each run's label and categorical values."""
        hashes = np.zeros(len(self.starts), np.uint64)
        for column in (self.labels, *self.slots.T):
            hashes += column.astype(np.uint64)
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(32)
        return hashes

    def pieces(
        self, runs: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
    ) -> "Pack":
        """Build a pack from chunks of ``runs``, given their starting row ``offsets`` and ``sizes``."""
        starts = _start_offsets(sizes)
        rows = np.arange(sizes.sum()) + np.repeat(offsets - starts, sizes)
        sampling_keys = None if self.tickets is None else self.tickets.take(rows)
        return Pack(
            self.numbers.take(rows, axis=1),
            sampling_keys,
            starts,
            self.slots.take(runs, axis=0),
            self.labels[runs],
        )

    def merged(self) -> "Pack":
        """Sort runs by hash and merge adjacent runs with the same label and categorical values."""
        order = np.argsort(self.digests())
        numeric, sampling_keys, starts, slots, labels = self.pieces(
            order, self.starts[order], self.sizes()[order]
        )
        is_run_start = np.append(
            True, (slots[1:] != slots[:-1]).any(axis=1) | (labels[1:] != labels[:-1])
        )
        return Pack(
            numeric,
            sampling_keys,
            starts[is_run_start],
            slots[is_run_start],
            labels[is_run_start],
        )

    def dealt(self, n_partitions: int) -> Iterator[tuple[int, "Pack"]]:
        """Hash-partition runs into (partition ID, pack) pairs, spreading long runs over consecutive partitions."""
        sizes = self.sizes()
        max_size = math.ceil(self.numbers.shape[1] / n_partitions / _PIECES_PER_TASK)
        n_chunks = -(-sizes // max_size)
        runs = np.repeat(np.arange(len(sizes)), n_chunks)
        chunk_id = np.arange(len(runs)) - _start_offsets(n_chunks)[runs]
        offsets = self.starts[runs] + chunk_id * max_size
        sizes = np.minimum(sizes[runs] - chunk_id * max_size, max_size)
        partition_ids = (
            (self.digests() % np.uint64(n_partitions)).astype(np.intp)[runs] + chunk_id
        ) % n_partitions
        order = np.argsort(partition_ids)
        for indices in np.split(
            order, np.flatnonzero(np.diff(partition_ids[order])) + 1
        ):
            yield int(partition_ids[indices[0]]), self.pieces(
                runs[indices], offsets[indices], sizes[indices]
            )

    def sliced(self, max_rows: int) -> Iterator["Pack"]:
        """Split into packs of roughly equal size, each with at most ``max_rows`` rows."""
        n_rows = self.numbers.shape[1]
        n_slices = math.ceil(n_rows / max_rows)
        for start, end in pairwise(n_rows * i // n_slices for i in range(n_slices + 1)):
            runs = np.arange(
                np.searchsorted(self.starts, start, "right") - 1,
                np.searchsorted(self.starts, end),
            )
            offsets = np.maximum(self.starts[runs], start)
            yield self.pieces(runs, offsets, np.diff(offsets, append=end))


def _start_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def get_vocabulary(preprocessing: PipelineModel) -> list[str]:
    """Return the one-hot feature names in slot order."""
    return [slot.feature for slot in get_slots(preprocessing)[N_NUMBERS:]]


def input_columns(features_df: DataFrame) -> list[Column]:
    """Return the preprocessed numeric and categorical columns, casting non-integer categories to string in Spark."""
    int_columns = {
        field.name
        for field in features_df.schema
        if isinstance(field.dataType, IntegralType)
    }
    categorical = (
        col(name) if name in int_columns else col(name).cast("string")
        for name in CATEGORICAL_FEATURES
    )
    return [*map(col, NUMBER_COLUMNS), *categorical]


class _BinLookup:
    """Maps a value to its bin index, the number of thresholds below it.

    Uses a uniform lookup grid, falling back to binary search for cells that contain a threshold.
    """

    def __init__(self, cuts: Sequence[float]):
        self._cuts = np.asarray(cuts, float)
        self._lowest, self._highest = (
            (self._cuts[0], self._cuts[-1]) if len(cuts) else (0.0, 0.0)
        )
        self._span = max(self._highest / 2 - self._lowest / 2, np.finfo(float).tiny)
        n_cuts = np.bincount(self._cells(self._cuts), minlength=_GRID_CELLS + 1)
        self._below = _start_offsets(n_cuts).astype(np.min_scalar_type(len(cuts)))
        self._has_cut = n_cuts > 0

    def _cells(self, values: np.ndarray) -> np.ndarray:
        """Map values monotonically to grid cells. NaN maps to the highest cell, and halving prevents overflow."""
        clipped = np.fmax(np.fmin(values, self._highest), self._lowest)
        return ((clipped / 2 - self._lowest / 2) / self._span * _GRID_CELLS).astype(
            np.intp
        )

    def of(self, values: np.ndarray) -> np.ndarray:
        cells = self._cells(values)
        bins = self._below.take(cells)
        ambiguous_idx = np.flatnonzero(self._has_cut.take(cells))
        bins[ambiguous_idx] = np.searchsorted(self._cuts, values.take(ambiguous_idx))
        return bins


class Encoder:
    """Encodes ``input_columns`` as numeric arrays and one-hot slots. Numeric values are binned if ``cuts`` is set."""

    def __init__(
        self, vocabulary: Sequence[str], cuts: Sequence[np.ndarray] | None = None
    ):
        self._known = {
            feature: slot for slot, feature in enumerate(vocabulary, N_NUMBERS)
        }
        self._none = N_NUMBERS + len(vocabulary)
        self._bins = None if cuts is None else list(map(_BinLookup, cuts))

    def encode(self, inputs: Sequence[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
        """Return values of shape (numeric features, rows) and one-hot slots of shape (rows, categorical features)."""
        numeric = [
            column.to_numpy(zero_copy_only=False) for column in inputs[:N_NUMBERS]
        ]
        if self._bins:
            numeric = [
                bin_lookup.of(values) for bin_lookup, values in zip(self._bins, numeric)
            ]
        slots = []
        for name, column in zip(CATEGORICAL_FEATURES, inputs[N_NUMBERS:], strict=True):
            encoded = pc.dictionary_encode(column, null_encoding="encode")
            features = (
                None if value is None else f"{name}_{value}"
                for value in encoded.dictionary.to_pylist()
            )
            code_to_slot = [
                self._known.get(feature, self._none) for feature in features
            ]
            slots.append(
                np.array(code_to_slot, np.min_scalar_type(self._none + 1)).take(
                    encoded.indices.to_numpy()
                )
            )
        return np.stack(numeric), np.column_stack(slots)


@contextmanager
def packed(
    rows: DataFrame,
    n_rows: int,
    preprocessing: PipelineModel,
    cuts: Sequence[np.ndarray] | None = None,
    keep_tickets: bool = False,
    max_rows: int = _MAX_PACK_ROWS,
    max_joined: int = 1,
    cached_as: Callable[[Pack], tuple] = tuple,
) -> Iterator[RDD]:
    """Yield an RDD of ``Pack`` field tuples with up to ``max_rows`` rows each, persisted until the context exits.

    Rows are packed map-side, so only packs are shuffled. The shuffle co-locates rows with the same categorical values
    to produce long runs, and spreads skewed keys over several partitions. Up to ``max_joined`` shuffle partitions are
    coalesced into each cached partition, provided that at least one partition per core remains. ``cached_as`` can
    supply a different tuple encoding for each pack.
    """
    vocabulary = get_vocabulary(preprocessing)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = n_cores * math.ceil(n_rows / _ROWS_PER_TASK / max_joined / n_cores)
    n_shuffle_partitions = n_partitions * math.ceil(
        n_rows / _ROWS_PER_TASK / n_partitions
    )
    extra_columns = [LABEL, TICKET] if keep_tickets else [LABEL]
    features_df = preprocessing.stages[0].transform(rows)
    n_inputs = N_NUMBERS + len(CATEGORICAL_FEATURES)
    bundles, positions = bundle_columns(
        features_df, [*input_columns(features_df), *map(col, extra_columns)]
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Pack]:
        """Encode each batch on arrival so that only compact arrays are buffered before partitioning."""
        encoder = Encoder(vocabulary, cuts)
        for batch in batches:
            columns = unbundle_columns(batch.columns, positions)
            numeric, slots = encoder.encode(columns[:n_inputs])
            sampling_keys = (
                columns[-1].to_numpy().view(np.uint64) if keep_tickets else None
            )
            yield Pack(
                numeric,
                sampling_keys,
                np.arange(len(batch)),
                slots,
                columns[n_inputs].to_numpy().astype(np.int8),
            )

    def assign_partitions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pack_batch in _batch_packs(encode_batches(batches), _DEALT_AT_ONCE):
            partition_ids, shards = zip(
                *Pack.joined(pack_batch).merged().dealt(n_shuffle_partitions)
            )
            payloads = [pickle.dumps(tuple(shard)) for shard in shards]
            yield pa.record_batch(
                {"task": pa.array(partition_ids, pa.int32()), "pack": payloads}
            )

    def merge_partition(partition: Iterable[Row]) -> Iterator[tuple]:
        shards = (Pack(*pickle.loads(row["pack"])) for row in partition)
        for pack_batch in _batch_packs(shards, _MAX_PACK_ROWS):
            yield from map(cached_as, Pack.joined(pack_batch).merged().sliced(max_rows))

    shards_df = features_df.select(*bundles).mapInArrow(
        assign_partitions, "task int, pack binary"
    )
    packs = shards_df.repartitionById(
        n_shuffle_partitions, col("task")
    ).rdd.mapPartitions(merge_partition)
    if n_partitions < n_shuffle_partitions:
        packs = packs.coalesce(n_partitions)
    try:
        yield packs.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        packs.unpersist()


def _batch_packs(packs: Iterable[Pack], target_rows: int) -> Iterator[list[Pack]]:
    buffer, n_rows = [], 0
    for pack in packs:
        buffer.append(pack)
        n_rows += pack.numbers.shape[1]
        if n_rows >= target_rows:
            yield buffer
            buffer, n_rows = [], 0
    if n_rows:
        yield buffer
