"""Near-duplicate detection with SimHash fingerprints and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Two fingerprints within a small Hamming distance are closer still in at least one segment. Each segment is therefore
indexed, each fingerprint probes a small Hamming ball around its own segments, and candidates are verified on the
full fingerprint. Identical fingerprints are aggregated first, so duplicates share one index entry. Texts are read
once and only fingerprints are shuffled.
"""

import math
import re
from collections.abc import Iterable, Iterator
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    sequence,
    struct,
)
from xxhash import xxh64_intdigest

from larder.llm.arrays import iter_bytes
from larder.llm.components import component_roots
from larder.llm.membership import with_membership
from larder.operators.naming import unique_column_name
from larder.runtime.scratch import materialize_parquet
from larder.runtime.skew import skew_aware_join, with_row_discriminator
from larder.runtime.small_data import broadcast_if_small

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_BITS = 64

# Matches a chunk of up to 64 kB, extended to the next word boundary. Its word count fits in 16 bits.
_PIECE = re.compile(rb".{1,65536}\S*", re.DOTALL)


def _shingles(text: bytes, width: int) -> Iterator[Iterable[bytes]]:
    """Yield a text's shingles one chunk at a time, carrying trailing words over to the next chunk."""
    words, has_shingles = [], False
    for chunk in _PIECE.finditer(text):
        words += chunk[0].lower().split()
        if len(words) >= width:
            yield map(b" ".join, zip(*(words[offset:] for offset in range(width))))
            words, has_shingles = words[len(words) - width + 1 :], True
    if words and not has_shingles:
        yield [b" ".join(words)]


def _fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hashes)
    return np.packbits(2 * bit_counts > n_shingles).view(np.int64).item()


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's SimHash fingerprint as a long: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and every occurrence of a shingle counts. A
    text shorter than a shingle is treated as one shingle. Null texts and texts without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_fingerprint(text, shingle_words) for text in iter_bytes(texts)),
            pa.int64(),
        )

    return fingerprint(text)


def _mask(bits) -> Column:
    unsigned = sum(1 << bit for bit in bits)
    return lit(unsigned - (unsigned >> (_BITS - 1) << _BITS)).cast("long")


def _segments(max_distance: int, n_segments: int) -> list[tuple[range, int]]:
    """Return each segment's bits and search radius. Any pair within ``max_distance`` is within at least one radius."""
    radius, remainder = divmod(max_distance, n_segments)
    bounds = pairwise(_BITS * index // n_segments for index in range(n_segments + 1))
    segments = [
        (range(low, high), radius - (index > remainder))
        for index, (low, high) in enumerate(bounds)
    ]
    return [(bits, radius) for bits, radius in segments if radius >= 0]


def _expand_to_buckets(
    fingerprints: DataFrame, segments: list[tuple[range, int]]
) -> DataFrame:
    """Explode each fingerprint into the (``segment``, ``key``) buckets to probe within each segment's radius."""
    probes = [
        struct(_mask(bits).alias("segment"), _mask(flipped).alias("flips"))
        for bits, radius in segments
        for n_flips in range(radius + 1)
        for flipped in combinations(bits, n_flips)
    ]
    segment_key = col("fingerprint").bitwiseAND(col("segment"))
    return (
        fingerprints.select("fingerprint", inline(array(*probes)))
        .withColumn("key", segment_key.bitwiseXOR(col("flips")))
        # Hamming distance is symmetric, so only the higher key needs to probe the lower one.
        .where(col("key") <= segment_key)
        .drop("flips")
    )


def _expand_hamming_ball(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Pair each fingerprint with every ``other`` value within ``radius`` bits, exactly once."""
    ball = fingerprints.select(
        "fingerprint", col("fingerprint").alias("other"), lit(_BITS).alias("bit")
    )
    for _ in range(radius):
        # Flip bits from high to low. Bit -1 is a sentinel for no further flips.
        ball = ball.withColumn(
            "bit", explode(sequence(lit(-1), greatest(col("bit") - 1, lit(-1))))
        )
        ball = ball.withColumn(
            "other", expr("if(bit < 0, other, other ^ shiftleft(1L, bit))")
        )
    return ball.drop("bit")


def hamming_links(
    df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    n_segments: int | None = None,
    max_bucket: int | None = None,
) -> DataFrame:
    """Return all (``fingerprint``, ``other``) pairs within ``max_distance`` bits, given distinct fingerprints.

    A pair may appear more than once, in either order. ``n_segments`` defaults to the fewest segments that keep each
    search radius at most 1. Buckets larger than ``max_bucket`` skip pairwise comparison: their members probe their
    full Hamming ball instead, which is still exact. ``max_bucket`` defaults to the size of that ball, so the work
    per fingerprint is bounded regardless of skew.
    """
    n_segments = n_segments or max_distance // 2 + 1
    if not (0 <= max_distance < _BITS and 1 <= n_segments <= _BITS):
        raise ValueError(
            f"Expected a max_distance from 0 to {_BITS - 1}, and 1 to {_BITS} segments."
        )
    max_bucket = max_bucket or sum(
        math.comb(_BITS, n_flips) for n_flips in range(max_distance + 1)
    )
    segments = _segments(max_distance, n_segments)
    exact_segments = [(bits, 0) for bits, _ in segments]

    def find_indexed_links(members: DataFrame) -> DataFrame:
        index = _expand_to_buckets(members, exact_segments).withColumnRenamed(
            "fingerprint", "other"
        )
        distance = bit_count(col("fingerprint").bitwiseXOR(col("other")))
        candidates = _expand_to_buckets(members, segments).join(
            index.hint("shuffle_merge"), ["segment", "key"]
        )
        return candidates.where(distance.between(1, max_distance)).select(
            "fingerprint", "other"
        )

    entries = _expand_to_buckets(df, exact_segments)
    hot_keys = materialize_parquet(
        entries.groupBy("segment", "key").count().where(col("count") > max_bucket),
        "crowded",
    )
    if not (n_hot := hot_keys.count()):
        return find_indexed_links(df)
    skewed = entries.join(
        broadcast_if_small(hot_keys, n_hot), ["segment", "key"], "left_semi"
    ).select("fingerprint")
    skewed = skewed.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fingerprint"
    )
    ball = _expand_hamming_ball(skewed.distinct(), max_distance).where(
        col("fingerprint") != col("other")
    )
    skewed_links = ball.join(
        df.select(col("fingerprint").alias("other")), "other", "left_semi"
    )
    return find_indexed_links(df.join(skewed, "fingerprint", "left_anti")).unionByName(
        skewed_links
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Map each (``doc_id``, ``tag``, ``text``) to its ``row`` key, ``fingerprint`` and group's ``first`` row key."""
    row_key = struct(col("doc_id").isNull().alias("lacks_id"), "doc_id", "tag").alias(
        "row"
    )
    hashed = materialize_parquet(
        docs.select(row_key, simhash("text", shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    fingerprints = hashed.groupBy("fingerprint").agg(
        F.min("row").alias("first"), count("*").alias("copies")
    )
    fingerprints = materialize_parquet(fingerprints, "distinct-fingerprints")

    roots = component_roots(
        hamming_links(fingerprints.select("fingerprint"), max_distance)
    )
    linked = roots.union(roots.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    members = fingerprints.join(linked, "fingerprint", "left").where(
        col("root").isNotNull() | (col("copies") > 1)
    )
    members = materialize_parquet(
        members.withColumn("root", coalesce("root", "fingerprint")),
        "grouped-fingerprints",
    )
    group_stats = materialize_parquet(
        members.groupBy("root").agg(
            F.min("first").alias("first"), count("*").alias("size")
        ),
        "firsts",
    )
    groups = skew_aware_join(members.drop("first"), group_stats, ["root"], "size").drop(
        "root"
    )
    return skew_aware_join(
        hashed, groups, ["fingerprint"], "copies", "left"
    ).withColumn("first", coalesce("first", "row"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the ``fingerprint`` of the full ``text``, and ``component_id`` for each input row.

    Fingerprints within ``max_distance`` bits are linked. ``component_id`` is the smallest id in the document's
    connected component, including its own, and is null only if all those ids are null. Null texts and texts without
    words share fingerprint 0 and are linked like any other. All other columns are ignored.
    """
    groups = _assign_duplicate_groups(
        docs.select("doc_id", lit(0).alias("tag"), "text"), shingle_words, max_distance
    )
    return groups.select(
        "row.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``near_duplicate_groups``, preserving all columns.

    Null ids sort last, and exactly one row is kept on ties. Empty input returns an empty DataFrame.
    """
    tag_col = unique_column_name(docs, "tag")
    is_dup_col = unique_column_name(docs, "is_lost")
    tagged = with_row_discriminator(docs, "doc_id", ["text"], tag_col)
    groups = _assign_duplicate_groups(
        tagged.select("doc_id", col(tag_col).alias("tag"), "text"),
        shingle_words,
        max_distance,
    )
    duplicates = groups.where(col("row") != col("first")).select(
        "row.doc_id", "row.tag"
    )
    return (
        with_membership(tagged, tag_col, duplicates, is_dup_col)
        .where(~col(is_dup_col))
        .drop(tag_col, is_dup_col)
    )
