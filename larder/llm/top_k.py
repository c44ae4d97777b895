"""Exact nearest-neighbour search, pruned with multi-resolution segment statistics (Hwang, Han and Ahn, 2012).

Split two vectors into segments of length n. On each segment their squared distance is at least
n((mean - mean')^2 + (std - std')^2), and the bound tightens as the segments get shorter. Given the
vector norms, a lower bound on distance yields an upper bound on the inner product. A candidate is scored exactly
only if no resolution proves it worse than the query's current k-th best.

Queries and candidates are hash-partitioned into blocks of bounded size, and each pair of blocks is searched
independently. Neither side is broadcast or collected, and each block pair emits at most k rows per query.
"""

import math
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from larder.runtime.scratch import materialize_parquet

Metric = Literal["inner_product", "euclidean"]

SEGMENT_LENGTHS = (16, 4, 2)
BLOCK_BYTES = 8 * 2**20

_QUERY_BATCH_SIZE = 256
_CANDIDATE_BATCH_SIZE = 2048
_COMPONENT_BATCH_SIZE = 2**17

# Approximate cost of scoring one pair individually, relative to one pair in a matrix multiplication.
_SINGLE_PAIR_COST = 32

# Bounds are relaxed by this fraction of the squared norms, which far exceeds their rounding error.
_PRUNING_TOLERANCE = 1e-9


class _Block(NamedTuple):
    """Vectors sorted by id, with their squared norms and coarse-to-fine segment statistics."""

    ids: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    summaries: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table, dim: int) -> "_Block":
        table = table.sort_by("id")
        list_array = table["vector"].combine_chunks()
        values = list_array.flatten().to_numpy()
        vectors = np.zeros((len(list_array), dim), values.dtype)
        vectors[np.arange(dim) < list_array.value_lengths().to_numpy()[:, None]] = (
            values
        )
        sq_norms = np.square(vectors, dtype=float).sum(axis=1)
        return cls(
            table["id"].to_numpy(),
            vectors,
            sq_norms,
            [summarize_segments(vectors, n) for n in SEGMENT_LENGTHS],
        )

    def part(self, start: int, end: int) -> "_Block":
        ids, vectors, sq_norms = (column[start:end] for column in self[:3])
        return _Block(
            ids, vectors, sq_norms, [summary[start:end] for summary in self.summaries]
        )


def summarize_segments(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Return per-segment means and standard deviations, scaled to preserve norms and lower-bound distances."""
    segments = vectors.reshape(len(vectors), -1, segment_length)
    return math.sqrt(segment_length) * np.hstack(
        [segments.mean(axis=2), segments.std(axis=2)]
    )


def _prune_candidates(
    queries: _Block, candidates: _Block, thresholds: np.ndarray, metric: Metric
) -> tuple[np.ndarray, ...]:
    """Return the (query, candidate) indexes of the pairs that pass the bound check at every resolution."""
    sq_norm_sums = queries.squares[:, None] + candidates.squares
    min_product = (
        thresholds[:, None]
        if metric == "inner_product"
        else (thresholds[:, None] + sq_norm_sums) / 2
    )
    min_product = min_product - _PRUNING_TOLERANCE * sq_norm_sums
    keep_mask = queries.ids[:, None] != candidates.ids
    for query_stats, candidate_stats in zip(queries.summaries, candidates.summaries):
        if np.count_nonzero(keep_mask) * _SINGLE_PAIR_COST > keep_mask.size:
            keep_mask &= query_stats @ candidate_stats.T >= min_product
        else:
            pairs = np.nonzero(keep_mask)
            keep_mask[pairs] = (
                _score_pairs(query_stats, candidate_stats, pairs, "inner_product")
                >= min_product[pairs]
            )
    return np.nonzero(keep_mask)


def _score_pairs(
    queries: np.ndarray,
    candidates: np.ndarray,
    pairs: tuple[np.ndarray, ...],
    metric: Metric,
) -> np.ndarray:
    """Compute the score for each (query, candidate) pair of row indexes in ``pairs``."""
    scores = np.empty(len(pairs[0]), queries.dtype)
    batch_size = max(_COMPONENT_BATCH_SIZE // queries.shape[1], 1)
    for start in range(0, len(scores), batch_size):
        batch = slice(start, start + batch_size)
        left = queries.take(pairs[0][batch], axis=0)
        right = candidates.take(pairs[1][batch], axis=0)
        if metric == "euclidean":
            left, right = left - right, right - left
        scores[batch] = np.einsum("ij,ij->i", left, right)
    return scores


def _search(queries: _Block, candidates: _Block, k: int, metric: Metric) -> pa.Table:
    """Return the top ``k`` candidates per query. Early batches are small to establish a pruning threshold quickly.

    Later candidates have larger ids and lose ties, so the threshold is set just above the k-th best score. This
    avoids ranking a large group of duplicate vectors pair by pair.
    """
    max_norms = np.sqrt([queries.squares.max(), candidates.squares.max()])
    max_abs_score = (
        max_norms.prod() if metric == "inner_product" else max_norms.sum() ** 2
    )
    is_integral = queries.vectors.dtype == np.int64
    if is_integral and max_abs_score * (1 + _PRUNING_TOLERANCE) >= 2**63:
        raise OverflowError(
            "These vectors are too long for their scores to fit in 64 bits."
        )

    query_idx = np.empty(0, np.intp)
    ids = candidates.ids[:0]
    scores = np.empty(0, queries.vectors.dtype)
    thresholds = np.full(len(queries.ids), -np.inf)
    start = 0
    while start < len(candidates.ids):
        end = start + min(max(start, 4 * k), _CANDIDATE_BATCH_SIZE)
        batch, start = candidates.part(start, end), end
        pairs = _prune_candidates(queries, batch, thresholds, metric)
        exact_scores = _score_pairs(queries.vectors, batch.vectors, pairs, metric)
        keep_mask = exact_scores >= thresholds[pairs[0]]
        query_idx = np.append(query_idx, pairs[0][keep_mask])
        ids = np.append(ids, batch.ids[pairs[1][keep_mask]])
        scores = np.append(scores, exact_scores[keep_mask])

        order = np.lexsort((ids, -scores, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        kth = order[ranks == k - 1]
        top_k = order[ranks < k]
        thresholds[query_idx[kth]] = (
            scores[kth] + 1 if is_integral else np.nextafter(scores[kth], np.inf)
        )
        query_idx = query_idx[top_k]
        ids = ids[top_k]
        scores = scores[top_k]
    return pa.table(
        {"query_id": queries.ids[query_idx], "vec_id": ids, "score": scores}
    )


def _prepare_vectors(df: DataFrame, numeric_type: str) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: F.abs(value.cast("double")) < math.inf
    )
    valid_df = df.where(col("vec_id").isNotNull() & is_finite)
    vector = col("embedding").cast(f"array<{numeric_type}>")
    return materialize_parquet(
        valid_df.select(
            col("vec_id").cast("long").alias("id"), vector.alias("vector")
        ).distinct(),
        "vectors",
    )


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Metric = "inner_product",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as (``query_id``, ``rank``, ``vec_id``, ``score``) rows.

    Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. The score is the inner
    product or the negative squared distance, and is an exact long if both inputs hold integers. Ranks start at 1,
    ties go to the smaller id, and candidates with the query's own id are excluded. Rows with a null id, a null vector
    or a null or non-finite component are dropped. Rows are deduplicated, shorter vectors are zero-padded,
    and the result is empty if either input is empty.
    """
    if k < 1 or metric not in ("inner_product", "euclidean"):
        raise ValueError(
            "Expected k of at least 1, and the metric 'inner_product' or 'euclidean'."
        )
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, candidates = _prepare_vectors(queries, numeric_type), _prepare_vectors(
        candidates, numeric_type
    )
    (n_queries, query_dim), (n_candidates, candidate_dim) = (
        df.agg(count("*"), F.max(size("vector"))).first()
        for df in (queries, candidates)
    )
    dim = SEGMENT_LENGTHS[0] * math.ceil(
        max(query_dim or 1, candidate_dim or 1) / SEGMENT_LENGTHS[0]
    )

    rows_per_block = max(block_bytes // (8 * dim), 1)
    n_query_blocks = max(math.ceil(n_queries / rows_per_block), 1)
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_candidate_blocks = math.ceil(
        max(n_candidates / rows_per_block, n_cores / n_query_blocks)
    )
    n_cells = n_query_blocks * n_candidate_blocks
    n_tasks = min(
        n_cells,
        max(
            n_cores, int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ),
    )

    def replicate_to_cells(
        df: DataFrame, n_blocks: int, block_stride: int, replica_stride: int
    ) -> DataFrame:
        """Replicate each row to every grid cell that pairs its block with a block from the other input."""
        first_cell = pmod(xxhash64("id"), n_blocks) * block_stride
        cells = sequence(
            first_cell,
            first_cell + (n_cells // n_blocks - 1) * replica_stride,
            lit(replica_stride),
        )
        replicated = df.withColumn("cell", explode(cells)).withColumn(
            "task", (col("cell") % n_tasks).cast("int")
        )
        return replicated.repartitionById(n_tasks, "task")

    def search_cell(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        if not (query_rows.num_rows and candidate_rows.num_rows):
            score_type = pa.int64() if numeric_type == "long" else pa.float64()
            return pa.schema(
                {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
            ).empty_table()
        query_block = _Block.of(query_rows, dim)
        candidate_block = _Block.of(candidate_rows, dim)
        starts = range(0, len(query_block.ids), _QUERY_BATCH_SIZE)
        return pa.concat_tables(
            _search(
                query_block.part(i, i + _QUERY_BATCH_SIZE), candidate_block, k, metric
            )
            for i in starts
        )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        replicate_to_cells(queries, n_query_blocks, n_candidate_blocks, 1)
        .groupBy("task", "cell")
        .cogroup(
            replicate_to_cells(
                candidates, n_candidate_blocks, 1, n_candidate_blocks
            ).groupBy("task", "cell")
        )
        .applyInArrow(search_cell, f"query_id long, vec_id long, score {numeric_type}")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(col("rank") <= k)
    )
