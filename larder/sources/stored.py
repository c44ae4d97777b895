"""Versioned Parquet storage with atomic commits, safe against jobs that fail mid-write.

A stored result is a directory of numbered *parts*, such as ``00000003-00000003-<random>``. A part is
plain Parquet output that becomes visible once its ``_COMMITTED`` marker exists. The two numbers are its
version range: a part supersedes any parts within that range. Nothing is ever overwritten or deleted, so
readers see the snapshot either before or after a write. Only one job may use a directory at a time.
"""

import re
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from larder.operators.versions import latest_per_key, sum_per_key
from larder.runtime.concurrency import map_concurrently
from larder.runtime.small_data import is_broadcastable
from larder.sources import filesystem

_PART_NAME = re.compile(r"(\d+)-(\d+)-[0-9a-f]{32}")
_COMMIT_MARKER = "_COMMITTED"
_MAX_CONCURRENT_WRITES = 4


class Part(NamedTuple):
    """A committed directory and the inclusive version range it covers."""

    first: int
    last: int
    path: str


class VersionedFolder:
    """A directory of versioned parts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _all_parts(self) -> list[Part]:
        matches = map(
            _PART_NAME.fullmatch, filesystem.list_names(self.spark, self.path)
        )
        return [
            Part(int(match[1]), int(match[2]), f"{self.path}/{match[0]}")
            for match in matches
            if match
        ]

    def live_parts(self) -> list[Part]:
        """Return the committed parts that have not been superseded, oldest first."""
        live = []
        for part in sorted(
            self._all_parts(), key=lambda part: (-part.last, part.first, part.path)
        ):
            is_superseded = bool(live) and part.last >= live[-1].first
            if not is_superseded and filesystem.exists(
                self.spark, f"{part.path}/{_COMMIT_MARKER}"
            ):
                live.append(part)
        return live[::-1]

    def unused_paths(self) -> list[str]:
        """Return the paths of superseded and uncommitted parts, safe to delete while no job uses the directory."""
        return sorted(
            part.path for part in set(self._all_parts()) - set(self.live_parts())
        )

    def exists(self) -> bool:
        """Return whether any part has been committed."""
        return bool(self.live_parts())

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        live = self.live_parts()
        return live[-1].last + 1 if live else 0

    @contextmanager
    def new_part(self, first: int, last: int) -> Iterator[str]:
        """Yield a new part path to write to, and commit it if the block exits without an error."""
        path = f"{self.path}/{first:08d}-{last:08d}-{uuid.uuid4().hex}"
        yield path
        filesystem.create_marker(self.spark, f"{path}/{_COMMIT_MARKER}")

    def replacement(self) -> AbstractContextManager[str]:
        """Return a ``new_part`` context for a part that supersedes all earlier versions."""
        return self.new_part(0, self.next_version())


def publish_tables(
    folder: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Atomically publish named tables as a snapshot that replaces any earlier one, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    with VersionedFolder(spark, folder).replacement() as path:
        map_concurrently(
            spark,
            lambda name: tables[name].write.parquet(f"{path}/{name}"),
            tables,
            _MAX_CONCURRENT_WRITES,
        )
    return {
        name: spark.read.schema(df.schema).parquet(f"{path}/{name}")
        for name, df in tables.items()
    }


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from the latest snapshot published in ``folder``."""
    parts = VersionedFolder(spark, folder).live_parts()
    if not parts:
        raise FileNotFoundError(f"Nothing has been published in {folder}.")
    return spark.read.parquet(f"{parts[-1].path}/{name}")


class StoredTable(VersionedFolder):
    """A table that can be replaced or appended to.

    A writer lists the directory once and then tracks the live parts in memory, so the cost of an append does not
    grow with the number of previous appends.

    Args:
        max_parts: The part count above which compaction runs. ``None`` disables auto-compaction, which is
            required if versions can be appended out of order.
    """

    def __init__(self, spark: SparkSession, path: str, max_parts: int | None = 16):
        super().__init__(spark, path)
        self.max_parts = max_parts
        self._known_schema = None
        self._known_parts: list[Part] | None = None
        self._lock = threading.RLock()

    def read(self) -> DataFrame:
        """Read the committed rows."""
        parts = self.live_parts()
        if not parts:
            raise FileNotFoundError(f"No table is stored in {self.path}.")
        return self._combine(parts)

    def replace(self, df: DataFrame) -> None:
        """Replace the contents of the table with ``df``."""
        self._write(df, 0, self.next_version())

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append rows. An already committed ``version`` is skipped, which makes retries idempotent."""
        parts = self._own_parts()
        if version is None:
            version = parts[-1].last + 1 if parts else 0
        elif any(part.first <= version <= part.last for part in parts):
            return
        self._write(df, version, version)

        if self.max_parts and len(parts := self._own_parts()) > self.max_parts:
            # Size-tiered compaction: rewrite an old part only once the newer parts together reach its size.
            sizes = [filesystem.size_in_bytes(self.spark, part.path) for part in parts]
            eligible_indices = (
                index
                for index, size in enumerate(sizes[:-1])
                if size <= sum(sizes[index + 1 :])
            )
            self._compact(parts[next(eligible_indices, -2) :])

    def compact(self) -> None:
        """Compact the table into a single part that any Parquet reader can read directly."""
        self._compact(self.live_parts())

    def _compact(self, parts: Sequence[Part]) -> None:
        if len(parts) > 1:
            self._write(self._combine(parts), parts[0].first, parts[-1].last)

    def _own_parts(self) -> list[Part]:
        with self._lock:
            if self._known_parts is None:
                self._known_parts = self.live_parts()
            return self._known_parts

    def _write(self, df: DataFrame, first: int, last: int) -> None:
        with self.new_part(first, last) as path:
            df.write.parquet(path)
        with self._lock:
            retained_parts = [
                part for part in self._own_parts() if not first <= part.first <= last
            ]
            self._known_parts, self._known_schema = (
                sorted([*retained_parts, Part(first, last, path)]),
                df.schema,
            )

    def _scan(self, parts: Sequence[Part]) -> DataFrame:
        reader = (
            self.spark.read.schema(self._known_schema)
            if self._known_schema
            else self.spark.read
        )
        return reader.parquet(*(part.path for part in parts))

    def _combine(self, parts: Sequence[Part]) -> DataFrame:
        return self._scan(parts)


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, maintained by upserts.

    An upsert writes only the incoming rows, so its cost scales with batch size rather than table size. Parts are
    merged on read and during compaction.

    Args:
        merge: Reduces rows to one per key. It must give the same result when applied incrementally.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.merge = merge

    @classmethod
    def keeping_latest(
        cls,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[str],
        summed: Sequence[str] = (),
    ) -> "KeyedTable":
        """Open a table that keeps the latest record per key by ``order``, regardless of arrival order."""
        return cls(
            spark,
            path,
            keys,
            partial(latest_per_key, keys=keys, order=order, summed=summed),
        )

    @classmethod
    def adding_up(
        cls, spark: SparkSession, path: str, keys: Sequence[str]
    ) -> "KeyedTable":
        """Open a table of running totals per key, incremented by each upsert."""
        return cls(spark, path, keys, partial(sum_per_key, keys=keys))

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Merge rows into the table. An already committed ``version`` is skipped."""
        self.append(self.merge(df), version)

    def _combine(self, parts: Sequence[Part]) -> DataFrame:
        """Merge newer parts into the base part. If the changes are small, unchanged base rows skip the shuffle."""
        base_df = self._scan(parts[:1])
        if len(parts) == 1:
            return base_df
        changes_df = self._scan(parts[1:])
        base_size, *change_sizes = (
            filesystem.size_in_bytes(self.spark, part.path) for part in parts
        )
        if 2 * sum(change_sizes) > base_size or not is_broadcastable(
            changes_df.select(*self.keys)
        ):
            return self.merge(base_df.unionByName(changes_df))

        changed_keys_df = broadcast(
            changes_df.select(*(col(key).alias(f"_changed_{key}") for key in self.keys))
        )
        join_condition = [
            col(key).eqNullSafe(col(f"_changed_{key}")) for key in self.keys
        ]
        affected_df = base_df.join(
            changed_keys_df, join_condition, "left_semi"
        ).unionByName(changes_df)
        return base_df.join(changed_keys_df, join_condition, "left_anti").unionByName(
            self.merge(affected_df)
        )
