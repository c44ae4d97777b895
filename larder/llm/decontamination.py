"""Benchmark decontamination: detect and drop documents with exact or approximate matches of benchmark items.

Each task indexes a block of the benchmark and runs the q-gram filter over its documents. A single-block benchmark
needs one corpus scan and no shuffle. A larger one needs one scan per block, plus a join to attach the matches.
"""

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    unhex,
    xxhash64,
)

from larder.llm.arrays import iter_strings
from larder.llm.qgram_filter import MatchRule, QGramIndex
from larder.operators.naming import unique_column_name
from larder.runtime.scratch import materialize_parquet
from larder.runtime.skew import skew_aware_join

BLOCK_BYTES = 2 * 2**20

# Bytes per item in a block, in addition to its text.
_ITEM_OVERHEAD = 32


def _matched_items(block: DataFrame, rule: MatchRule) -> Column:
    """Return an array column with the ids of this block's items that occur in the ``text`` column."""
    item_ids, item_texts = (
        block.select("item_id", "text").toArrow().to_pydict().values()
    )

    @arrow_udf("array<long>")
    def find_benchmark_items(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = QGramIndex(item_texts, rule)
        for texts in batches:
            matched_ids = [[] for _ in range(len(texts))]
            for row_index, item_index in index.matches(iter_strings(texts)):
                matched_ids[row_index].append(item_ids[item_index])
            yield pa.array(matched_ids, pa.list_(pa.int64()))

    return find_benchmark_items("text")


def with_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    output_col: str = "item_ids",
    rule: MatchRule = MatchRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``output_col`` with the sorted ids of the (``item_id``, ``text``) items found anywhere in a row's ``text``.

    All rows are preserved, including duplicates, and an existing ``output_col`` is replaced. Null or empty texts
    and items never match. An item with a null id is listed as null, and duplicate items are listed once.
    The application and each task hold about ``block_bytes`` of the benchmark in memory at a time.
    """
    items = (
        benchmark.where(col("text").isNotNull())
        .select(col("item_id").cast("long"), "text")
        .distinct()
    )
    n_bytes = items.agg(F.sum(octet_length("text") + _ITEM_OVERHEAD)).first()[0] or 0
    n_blocks = math.ceil(n_bytes / block_bytes)
    if n_blocks <= 1:
        return docs.withColumn(
            output_col, array_sort(array_distinct(_matched_items(items, rule)))
        )

    digest_col, ids_col, count_col = (
        unique_column_name(docs, stem) for stem in ("digest", "found", "uses")
    )
    keyed = docs.withColumn(digest_col, unhex(sha2(coalesce("text", lit("")), 256)))
    items = materialize_parquet(
        items.withColumn("block", pmod(xxhash64("item_id", "text"), n_blocks)),
        "benchmark",
    )

    def find_block_matches(block_id: int) -> DataFrame:
        scanned = keyed.select(
            digest_col,
            _matched_items(items.where(col("block") == block_id), rule).alias(ids_col),
        )
        return materialize_parquet(
            scanned.where(size(ids_col) > 0).groupBy(digest_col, ids_col).count(),
            "benchmark-matches",
        )

    matches = (
        reduce(DataFrame.union, map(find_block_matches, range(n_blocks)))
        .groupBy(digest_col)
        .agg(
            array_sort(array_distinct(flatten(collect_list(ids_col)))).alias(ids_col),
            F.max("count").alias(count_col),
        )
    )
    joined = skew_aware_join(
        keyed,
        materialize_parquet(matches, "contaminated"),
        [digest_col],
        count_col,
        "left",
    )
    return joined.withColumn(
        output_col, coalesce(ids_col, array().cast("array<long>"))
    ).drop(digest_col, ids_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows for which ``with_benchmark_items`` finds no match, preserving all columns."""
    ids_col = unique_column_name(docs, "items")
    return (
        with_benchmark_items(docs, benchmark, ids_col, rule, block_bytes)
        .where(size(ids_col) == 0)
        .drop(ids_col)
    )
