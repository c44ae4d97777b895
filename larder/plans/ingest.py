"""Ingest delivered demand files into one typed table, quarantining invalid files and lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from larder.operators.deliveries import (
    accepted_lines,
    parse_files,
    quarantined_lines,
    with_checksum,
)
from larder.operators.sampling import split_duplicate_candidates
from larder.operators.versions import DELIVERY_ORDER, latest_per_key
from larder.runtime.scratch import materialize_checkpoint
from larder.runtime.small_data import broadcast_if_small
from larder.schemas import DEMAND_COLUMNS, PARSED_LINE_SCHEMA
from larder.sources import filesystem
from larder.sources.stored import VersionedFolder


class DemandArchive(VersionedFolder):
    """A versioned archive of all data ingested from delivered files.

    Each load is parsed once and written as one part, partitioned into accepted lines, rejected
    lines and file metadata. The three partitions are committed together.
    """

    def load(self, files: DataFrame) -> None:
        """Parse and store the files that have not been ingested yet. Reloading the same files is a no-op."""
        if self.exists():
            file_key = struct("file_id", "file_name", "sha256").alias("_receipt")
            files = with_checksum(files).select("*", file_key)
            new_keys = materialize_checkpoint(
                files.select("_receipt").join(
                    self._read("header").select(file_key), "_receipt", "anti"
                )
            )
            if new_keys.isEmpty():
                return
            files = files.join(broadcast_if_small(new_keys), "_receipt", "left_semi")
        version = self.next_version()
        with self.new_part(version, version) as path:
            parse_files(files).write.partitionBy("outcome").parquet(path)

    def accepted(self) -> DataFrame:
        """Return all accepted lines, without deduplicating lines or files."""
        return accepted_lines(self._read("accepted"))

    def quarantined(self) -> DataFrame:
        """Return the rejected files and lines, with their text and rejection reason."""
        return quarantined_lines(
            self._read("header").unionByName(self._read("rejected"))
        )

    def offerings(self) -> DataFrame:
        """Return the latest delivered record per offering. Only lines that may share an id are sorted."""
        unique_df, candidates_df = split_duplicate_candidates(self.accepted(), ["id"])
        return unique_df.union(
            latest_per_key(candidates_df, ["id"], DELIVERY_ORDER)
        ).select(*DEMAND_COLUMNS)

    def _read(self, outcome: str) -> DataFrame:
        paths = (f"{part.path}/outcome={outcome}" for part in self.live_parts())
        existing_paths = [path for path in paths if filesystem.exists(self.spark, path)]
        return (
            self.spark.read.schema(PARSED_LINE_SCHEMA)
            .parquet(*existing_paths)
            .withColumn("outcome", lit(outcome))
        )


def ingest_files(files: DataFrame, folder: str) -> DataFrame:
    """Load files into the archive in ``folder`` and return all its accepted lines.

    ``files`` is the ``demand_files`` table, or a folder of CSV files read by ``read_delivered_files``.
    """
    archive = DemandArchive(files.sparkSession, folder)
    archive.load(files)
    return archive.accepted().drop("received_at")
