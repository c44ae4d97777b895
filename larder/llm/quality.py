"""A multiple-instance quality classifier that learns passage weights from document-level labels.

Each document is a bag of passages. Passage features cover character shapes, words and repetition, and a gated
attention network pools the passages to score the document. Training uses a bounded sample of the labelled
documents. Scoring reads each text in full and requires no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from larder.llm.arrays import (
    TextChunks,
    RollingHash,
    all_characters,
    iter_strings,
    chunk_texts,
    ranges,
    true_runs,
)
from larder.llm.gated_attention import AttentionNetwork, train
from larder.llm.training_sample import bounded_sample

PASSAGE_CHARS = 256
MIN_SCORE = 0.7
MAX_FIT_ROWS = 4000
MAX_FIT_BYTES = 12 * 2**20

_SYMBOL, _UNCASED, _LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SPACE, _LINE_END = range(8)
_N_SHAPES = 8
_BUCKET_BITS = 6
_N_FEATURES = _N_SHAPES**2 + 2 * 2**_BUCKET_BITS + 3

# Added to the standard deviation so that low-variance features are scaled by at most 1 / _MIN_SPREAD.
_MIN_SPREAD = 0.1

# Labels joined to their texts per sample row. Oversampling lets the minority class fill its quota too.
_LABELS_PER_ROW = 4


def _build_shape_table() -> np.ndarray:
    characters = all_characters()
    shapes = np.full(len(characters), _SYMBOL, np.uint8)
    shapes[np.strings.isalpha(characters)] = _UNCASED
    shapes[np.strings.islower(characters)] = _LOWER
    shapes[np.strings.isupper(characters)] = _UPPER
    shapes[np.strings.isdigit(characters)] = _DIGIT
    shapes[np.strings.isspace(characters)] = _SPACE
    shapes[list(b".,;:?'\"()-")] = _PUNCTUATION
    shapes[ord("\n")] = _LINE_END
    return shapes


def _extract_passage_features(
    chunks: TextChunks, shape_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split each chunk into passages of near-equal length and return each passage's row index and features."""
    codes, starts = chunks.joined(" ")
    chunk_lengths = np.diff(starts, append=len(codes))
    counts = -(-chunk_lengths // PASSAGE_CHARS)
    chunk_ids = np.repeat(np.arange(len(starts)), counts)
    ends = (
        starts[chunk_ids]
        + ranges(np.ones_like(counts), counts)
        * chunk_lengths[chunk_ids]
        // counts[chunk_ids]
    )
    lengths = np.diff(ends, prepend=1)
    passage_ids = np.repeat(np.arange(len(ends)), lengths)

    def count_by_passage(
        passages: np.ndarray, bins: np.ndarray | int = 0, n_bins: int = 1
    ) -> np.ndarray:
        return np.bincount(
            passages * n_bins + bins, minlength=len(ends) * n_bins
        ).reshape(-1, n_bins)

    shapes = shape_table.take(codes)
    shape_bigram_counts = count_by_passage(
        passage_ids, shapes[:-1] * _N_SHAPES + shapes[1:], _N_SHAPES**2
    )
    char_counts = count_by_passage(
        passage_ids, codes[1:] % 2**_BUCKET_BITS, 2**_BUCKET_BITS
    )

    word_starts, word_ends = true_runs(shapes[1:] < _SPACE)
    word_hashes = (RollingHash(codes[1:]).between(word_starts, word_ends) >> 32).astype(
        np.int64
    )
    word_passage_ids = passage_ids[word_starts]
    word_keys = word_passage_ids << 32 | word_hashes
    sorted_keys = np.sort(word_keys)
    word_counts = count_by_passage(
        word_passage_ids, word_hashes >> (32 - _BUCKET_BITS), 2**_BUCKET_BITS
    )
    adjacent_repeats, repeats = (
        count_by_passage(k[1:][k[1:] == k[:-1]] >> 32) for k in (word_keys, sorted_keys)
    )

    n_chars = lengths[:, None]
    n_words = count_by_passage(word_passage_ids) + 1
    frequencies = np.hstack(
        [shape_bigram_counts / n_chars, char_counts / n_chars, word_counts / n_words]
    )
    features = np.hstack(
        [
            np.sqrt(frequencies),
            adjacent_repeats / n_words,
            repeats / n_words,
            n_chars / PASSAGE_CHARS,
        ]
    )
    return chunks.rows[chunk_ids], features.astype(np.float32)


def _iter_passage_features(
    texts: Iterable[str], shape_table: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        _extract_passage_features(chunks, shape_table) for chunks in chunk_texts(texts)
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier with a fixed size of about 1 MB."""

    shape_table: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    network: AttentionNetwork

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality. Null text is scored as empty and never yields null."""

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            weighted_sums = np.zeros((len(texts), len(self.network.head)))
            total_weights = np.zeros(len(texts))
            for rows, features in _iter_passage_features(
                iter_strings(texts), self.shape_table
            ):
                encodings, weights = self.network.attend(
                    (features - self.centre) / self.spread
                )
                rows, row_offsets = np.unique(rows, return_index=True)
                weighted_sums[rows] += np.add.reduceat(
                    weights[:, None] * encodings, row_offsets
                )
                total_weights[rows] += np.add.reduceat(weights, row_offsets)
            return pa.array(
                self.network.probability(weighted_sums / total_weights[:, None]).round(
                    9
                )
            )

        return quality_score(text)

    def passage_weights(self, text: str) -> np.ndarray:
        """Return each passage's normalized attention weight, showing which passages drive the text's score."""
        batches = _iter_passage_features([text], self.shape_table)
        weights = np.concatenate(
            [
                self.network.attend((batch - self.centre) / self.spread)[1]
                for _, batch in batches
            ]
        )
        return weights / weights.sum()


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = MAX_FIT_ROWS,
    max_bytes: int = MAX_FIT_BYTES,
    n_steps: int = 800,
    seed: int = 42,
) -> QualityModel:
    """Fit on the ``text`` of documents whose ``doc_id`` has a ``label_col`` of 1 (good) or 0 in ``labels``.

    Training uses at most ``max_rows`` deduplicated, untruncated texts totalling at most ``max_bytes``. Other label
    values, null ids and all other columns are ignored. Without training examples, every text scores 0.5.
    """
    sampled_labels = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .where(col("label").isin(0, 1))
        .distinct()
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64(lit(seed), "doc_id"), "label")
        .limit(_LABELS_PER_ROW * max_rows)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = bounded_sample(labelled_docs, max_rows, max_bytes, seed)

    rng = np.random.default_rng(seed)
    shape_table = _build_shape_table()
    network = AttentionNetwork.random(_N_FEATURES, rng)
    if not examples:
        return QualityModel(
            shape_table, np.zeros(_N_FEATURES), np.ones(_N_FEATURES), network
        )

    classes, texts, weights = zip(*examples)
    rows, features = map(
        np.concatenate, zip(*_iter_passage_features(texts, shape_table))
    )
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + _MIN_SPREAD
    features -= mean
    features /= scale
    bags = np.split(features, np.flatnonzero(np.diff(rows)) + 1)
    train(network, bags, np.array(classes), np.array(weights), n_steps, rng)
    return QualityModel(shape_table, mean, scale, network)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose ``text`` scores at least ``min_score``, with all columns. Identical texts score the same."""
    return docs.where(model.score("text") >= min_score)
