"""Exact substring deduplication across a corpus, using partitioned suffix arrays.

A *window* is a substring of the minimum match length. Identical windows are adjacent in a suffix array, but a
corpus-wide array would not fit in memory, so windows are first partitioned into buckets by content:

1. A window's *core* is its minimizer, the half-length substring with the smallest hash. That hash is its *anchor*,
   so identical windows share an anchor. Consecutive windows that share a core form a *snippet*. Only snippet
   offsets and hashes are shuffled.
2. Snippet occurrences are counted. An anchor with one distinct snippet needs no sorting: all its windows are
   duplicates if the snippet occurs more than once, and none are otherwise.
3. The distinct snippets of all other anchors are fetched and suffix-sorted, with many anchors per array.
4. A skewed anchor with too many snippets for one array is split by extending the core, which preserves all matches.

Two snippets are treated as identical if both their anchor and digest match (128 bits in total).
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from larder.llm.arrays import RollingHash, iter_bytes, ranges, start_offsets, true_runs
from larder.llm.spans import SPANS_SCHEMA, byte_slices, span_of
from larder.llm.suffix_array import suffix_array
from larder.runtime.scratch import materialize_parquet
from larder.runtime.skew import skew_aware_join, with_row_discriminator
from larder.runtime.small_data import broadcast_if_small

WINDOW_BYTES = 400
ARRAY_SYMBOLS = 50_000

_WINDOW_BITS = 15
_SNIPPET_BATCH_SIZE = 50_000
_SNIPPET_KEY = ("anchor", "digest")
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def _split_into_snippets(
    text: bytes, window_size: int, core_size: int
) -> Iterator[np.ndarray]:
    """Yield a text's snippets as arrays with rows for anchor, digest, start, size and lead (the core's offset)."""
    n_cores = window_size - core_size + 1
    position_bits = np.uint64((2**_WINDOW_BITS + window_size).bit_length())
    for offset in range(0, len(text) - window_size + 1, 2**_WINDOW_BITS):
        chunk = text[offset : offset + 2**_WINDOW_BITS + window_size - 1]
        hashes = RollingHash(np.frombuffer(chunk, np.uint8)).windows(core_size)

        # Compute the sliding-window minimum by doubling. Each window's smallest key is its leftmost smallest hash.
        keys = hashes >> position_bits << position_bits | np.arange(
            len(hashes), dtype=np.uint64
        )
        span = 1
        while span < n_cores:
            step = min(span, n_cores - span)
            keys = np.minimum(keys[:-step], keys[step:])
            span = span + step

        bounds = np.concatenate(
            [[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]]
        )
        starts, ends = bounds[:-1], bounds[1:] + (window_size - 1)
        cores = (keys[starts] % 2**position_bits).view(np.int64)
        digests = [
            xxh3_64_intdigest(chunk[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        digests = np.array(digests, np.uint64).view(np.int64)
        yield np.array(
            [
                hashes[cores].view(np.int64),
                digests,
                offset + starts,
                ends - starts,
                cores - starts,
            ]
        )


def _extract_snippets(docs: DataFrame, window_size: int, core_size: int) -> DataFrame:
    def build_batch(
        source: pa.RecordBatch, rows: list[int], buffer: list[np.ndarray]
    ) -> pa.RecordBatch:
        row_ids = np.repeat(rows, [snippets.shape[1] for snippets in buffer])
        anchors, digests, *positions = np.hstack(buffer)
        columns = [
            source["doc_id"].take(row_ids),
            source["tag"].take(row_ids),
            anchors,
            digests,
            *np.int32(positions),
        ]
        return pa.record_batch(
            columns, ["doc_id", "tag", *_SNIPPET_KEY, "start", "size", "lead"]
        )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, buffer, n_buffered = [], [], 0
            for row, text in enumerate(iter_bytes(batch["text"])):
                for snippets in _split_into_snippets(text, window_size, core_size):
                    rows.append(row)
                    buffer.append(snippets)
                    if (
                        n_buffered := n_buffered + snippets.shape[1]
                    ) >= _SNIPPET_BATCH_SIZE:
                        yield build_batch(batch, rows, buffer)
                        rows, buffer, n_buffered = [], [], 0
            if buffer:
                yield build_batch(batch, rows, buffer)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, tag long, anchor long, digest long, start int, size int, lead int"
    return docs.mapInArrow(split_documents, schema)


def _find_repeated_windows(
    snippets: pa.Table, window_size: int, core_size: int
) -> pa.Table:
    """Use one suffix array to find the snippets with repeated windows and the ``spans`` those windows cover.

    Every window in a snippet contains the full core, so each distinct core is encoded as one symbol for sorting.
    """
    core_symbols, encoded_snippets = {}, []
    for content, core_start in zip(
        snippets["content"].to_pylist(), snippets["lead"].to_pylist()
    ):
        content = content.decode("latin-1")
        symbol = core_symbols.setdefault(
            content[core_start : core_start + core_size], chr(256 + len(core_symbols))
        )
        encoded_snippets.append(
            content[:core_start] + symbol + content[core_start + core_size :] + "\0"
        )
    symbols = "".join(encoded_snippets)
    width = window_size - core_size + 1
    lengths = np.array([len(snippet) for snippet in encoded_snippets])
    offsets = start_offsets(lengths)
    window_starts = ranges(offsets, lengths - width)
    is_window, is_repeated = np.zeros((2, len(symbols)), bool)
    is_window[window_starts] = True
    is_repeated[window_starts] = np.repeat(
        snippets["copies"].to_numpy() > 1, lengths - width
    )

    order = np.array(suffix_array(symbols))
    order = order[is_window[order]]
    sorted_windows = (symbols[start : start + width] for start in order.tolist())
    equals_next = np.fromiter(
        (left == right for left, right in pairwise(sorted_windows)), bool
    )
    is_repeated[order[:-1][equals_next]] = is_repeated[order[1:][equals_next]] = True

    starts, ends = true_runs(is_repeated)
    rows = np.searchsorted(offsets, starts, "right") - 1
    spans = {}
    for row, start, end in zip(
        rows.tolist(),
        (starts - offsets[rows]).tolist(),
        (ends - offsets[rows]).tolist(),
    ):
        spans.setdefault(row, []).append((start, end + window_size - 1))
    matches = snippets.select([*_SNIPPET_KEY, "copies"]).take(
        pa.array(spans, pa.int64())
    )
    return matches.append_column("spans", pa.array(spans.values(), _SPANS_TYPE))


def _shift_spans(spans_col: str, offset_col: str) -> Column:
    return transform(
        spans_col,
        lambda s: span_of(s["start"] + col(offset_col), s["end"] + col(offset_col)),
    )


def _extend_cores(snippets: DataFrame, window_size: int, core_size: int) -> DataFrame:
    """Split snippets into parts whose windows share a longer core of ``core_size`` bytes.

    The new core's offset in a window depends only on the old core's offset, so identical windows still share an anchor.
    """
    stride = window_size - core_size + 1
    core_start = col("lead")
    last_window = length("content") - window_size
    cores = sequence(
        core_start - floor(core_start / stride) * stride,
        last_window + stride - 1,
        lit(stride),
    )
    offset = greatest(col("core") - stride + 1, lit(0))
    content = col("content").substr(
        offset + 1, least("core", last_window) - offset + window_size
    )
    return snippets.withColumn("core", explode(cores.cast("array<int>"))).select(
        struct(*_SNIPPET_KEY, "copies").alias("whole"),
        offset.alias("offset"),
        xxhash64(col("content").substr(col("core") + 1, lit(core_size))).alias(
            "anchor"
        ),
        xxhash64(col("core") - offset, content).alias("digest"),
        (col("core") - offset).alias("lead"),
        content.alias("content"),
    )


def _find_snippet_repeats(
    snippets: DataFrame, window_size: int, core_size: int, array_size: int
) -> DataFrame:
    """Find repeats in distinct (anchor, digest, copies, lead, content) snippets as (anchor, digest, copies, spans)."""
    snippets = materialize_parquet(snippets, "distinct-snippets")
    load = F.sum(length("content") - core_size + 2).alias("load")
    loads = materialize_parquet(
        snippets.groupBy("anchor").agg(load, count("*").alias("n_snippets")),
        "anchor-loads",
    )
    is_skewed = (
        (col("load") > array_size)
        & (col("n_snippets") > 1)
        & lit(core_size < window_size)
    )
    n_symbols, n_skewed = loads.agg(
        F.sum(when(~is_skewed, col("load"))), count_if(is_skewed)
    ).first()
    skewed_anchors = broadcast_if_small(
        loads.where(is_skewed).select("anchor"), n_skewed
    )

    def find_bucket_repeats(bucket: pa.Table) -> pa.Table:
        return _find_repeated_windows(bucket, window_size, core_size)

    n_buckets = math.ceil((n_symbols or 1) / array_size)
    repeats = (
        snippets.join(skewed_anchors, "anchor", "left_anti")
        .withColumn("bucket", pmod(xxhash64("anchor"), n_buckets))
        # Suffix sorting is CPU-heavy for its input size, so AQE must not coalesce these partitions.
        .repartition(
            int(snippets.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "bucket",
        )
        .groupBy("bucket")
        .applyInArrow(
            find_bucket_repeats,
            f"anchor long, digest long, copies long, spans {SPANS_SCHEMA}",
        )
    )
    if n_skewed:
        next_core_size = window_size - (window_size - core_size) // 4
        parts = _extend_cores(
            snippets.join(skewed_anchors, "anchor", "left_semi"),
            window_size,
            next_core_size,
        )
        distinct_parts = parts.groupBy(*_SNIPPET_KEY, "lead", "content").agg(
            F.sum("whole.copies").alias("copies")
        )
        part_repeats = _find_snippet_repeats(
            distinct_parts, window_size, next_core_size, array_size
        )
        repeats = repeats.union(
            skew_aware_join(
                parts.select(*_SNIPPET_KEY, "whole", "offset"),
                part_repeats,
                _SNIPPET_KEY,
                "copies",
            )
            .groupBy("whole.anchor", "whole.digest", "whole.copies")
            .agg(flatten(collect_list(_shift_spans("spans", "offset"))))
        )
    return materialize_parquet(repeats, "repeats")


def _join_on_document(docs: DataFrame, per_document: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` to a table that has at most one row per (``doc_id``, ``tag``)."""
    right = materialize_parquet(
        per_document.withColumnsRenamed({"doc_id": "own_id", "tag": "own_tag"}),
        "per-document",
    )
    join_condition = col("doc_id").eqNullSafe(col("own_id")) & (
        col("tag") == col("own_tag")
    )
    return docs.join(broadcast_if_small(right), join_condition, how)


def _repeated_spans(docs: DataFrame, window_size: int, array_size: int) -> DataFrame:
    """Return (``doc_id``, ``tag``, ``spans``) with the sorted, merged byte ranges covered by repeated windows."""
    core_size = window_size - window_size // 2
    snippets = materialize_parquet(
        _extract_snippets(docs, window_size, core_size), "snippets"
    )
    anchors = snippets.groupBy("anchor").agg(
        count("*").alias("uses"), (F.min("digest") != F.max("digest")).alias("varies")
    )
    shared_anchors = materialize_parquet(
        anchors.where(col("uses") > 1), "shared-anchors"
    )
    candidates = materialize_parquet(
        skew_aware_join(snippets, shared_anchors, ["anchor"], "uses"), "candidates"
    )

    unresolved = candidates.where("varies")
    first_span = span_of(col("first.start"), col("first.start") + col("size")).alias(
        "span"
    )
    snippets_to_fetch = (
        unresolved.groupBy(*_SNIPPET_KEY, "size", "lead")
        .agg(
            count("*").alias("copies"),
            F.min(struct("doc_id", "tag", "start")).alias("first"),
        )
        .groupBy("first.doc_id", "first.tag")
        .agg(
            collect_list(struct(*_SNIPPET_KEY, "copies", "lead", first_span)).alias(
                "wanted"
            )
        )
    )
    contents = byte_slices(col("text"), col("wanted.span"))
    fetched = zip_with(
        "wanted",
        contents,
        lambda snippet, content: snippet.withField("content", content),
    )
    distinct = (
        _join_on_document(docs, snippets_to_fetch, "inner")
        .select(inline(fetched))
        .drop("span")
    )
    repeats = skew_aware_join(
        unresolved,
        _find_snippet_repeats(distinct, window_size, core_size, array_size),
        _SNIPPET_KEY,
        "copies",
    )
    spans = repeats.select(
        "doc_id", "tag", inline(_shift_spans("spans", "start"))
    ).union(
        candidates.where(~col("varies")).select(
            "doc_id", "tag", "start", col("start") + col("size")
        )
    )

    window_spec = Window.partitionBy("doc_id", "tag").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("is_new_run", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("run", count_if("is_new_run").over(window_spec))
        .groupBy("doc_id", "tag", "run")
        .agg(span_of(F.min("start"), F.max("end")).alias("span"))
        .groupBy("doc_id", "tag")
        .agg(array_sort(collect_list("span")).alias("spans"))
    )


def remove_repeated_substrings(
    docs: DataFrame, window: int = WINDOW_BYTES, array_symbols: int = ARRAY_SYMBOLS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes of ``text`` for each input row.

    A UTF-8 byte is removed if it lies in a ``window``-byte substring that also occurs elsewhere, in the same document
    or another. All occurrences are removed, including the first. Matches may overlap, never cross document
    boundaries, and are all computed on the original input. Spans are merged, zero-based (``start``, exclusive
    ``end``) ranges. ``kept`` is binary because a span may split a multibyte character. ``array_symbols`` is the
    target size of a suffix array.

    Null text is treated as empty, and text shorter than the window is unchanged. Rows with null or duplicate ids are
    separate documents, so duplicate rows all have their text removed. All other columns are ignored.
    """
    if window < 1 or array_symbols < 1:
        raise ValueError("window and array_symbols must be at least 1.")
    texts = docs.select(
        "doc_id", coalesce("text", lit("")).cast("binary").alias("text")
    )
    texts = with_row_discriminator(texts, "doc_id", ["text"], "tag")

    spans = coalesce("spans", array().cast(SPANS_SCHEMA))
    text = col("text")
    gap_starts = array_prepend(spans["end"], 0)
    gap_ends = array_append(spans["start"], length(text))
    gaps = byte_slices(text, zip_with(gap_starts, gap_ends, span_of)).cast(
        "array<string>"
    )
    return _join_on_document(
        texts, _repeated_spans(texts, window, array_symbols), "left"
    ).select(
        "doc_id",
        length(text).cast("long").alias("n_bytes"),
        spans.alias("spans"),
        array_join(gaps, "").cast("binary").alias("kept"),
    )
