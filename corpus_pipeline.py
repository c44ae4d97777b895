"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>

Every stage takes ``(spark, docs, sf_dir)`` and returns the input of the next stage. Each result is materialized as
Parquet in the shared folder, so losing an executor never forces an earlier stage to be recomputed.

All stages process texts without truncation and return an empty DataFrame for empty input. Extra columns pass through
unchanged regardless of their names, except that the last stage overwrites ``shard`` and ``slot``.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from larder.llm.decontamination import drop_contaminated
from larder.llm.mixing import mix_sources
from larder.llm.quality import fit_quality_model, filter_by_quality
from larder.llm.queries import N_SHARDS, STANDARD_MIX
from larder.llm.sharding import shuffle_into_shards, write_shards
from larder.llm.simhash import drop_near_duplicates
from larder.llm.tables import read_corpus_table
from larder.runtime.scratch import materialize_parquet
from larder.runtime.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled subset.

    Null texts are scored as empty, identical texts get the same result, and the threshold is inclusive.
    Nulls in other columns have no effect. If no document is labelled, the result is empty.
    """
    return filter_by_quality(
        docs, fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (SimHash of 3-word shingles, linked at Hamming distance <= 2).

    The smallest id is kept (nulls last), and duplicate rows collapse to one. Null and empty texts form one cluster.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item.

    Null and empty texts are kept. Duplicate rows get the same result, and nulls in other columns have no effect.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target proportion in the standard mix.

    A null source is treated as a separate source, and null or empty texts count as zero words. Rows with a null or
    duplicate id are sampled independently.
    """
    return mix_sources(docs, STANDARD_MIX)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the documents into shards with equal row counts, adding ``shard`` and ``slot``.

    Column values are not inspected, so rows with nulls, empty texts and duplicate rows each get their own slot.
    """
    return shuffle_into_shards(docs, N_SHARDS, is_stored=True)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def _apply_stages(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Callable]]
) -> DataFrame:
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in stages:
        docs = materialize_parquet(stage(spark, docs, sf_dir), name)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in the data folder ``sf_dir``."""
    return _apply_stages(spark, sf_dir, STAGES)


def main() -> None:
    """Run the pipeline, with the last stage writing its shards directly to the output folder."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data",
        help="folder holding documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    mixed_df = _apply_stages(build_session("corpus-pipeline"), args.data, STAGES[:-1])
    write_shards(mixed_df, args.output, N_SHARDS, is_stored=True)


if __name__ == "__main__":
    main()
