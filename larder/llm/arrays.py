"""Executor-side array helpers for processing texts of any length in bounded-size chunks."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_CHARS = 2**18

# Added to each chunk's size to limit the number of very short texts in a batch.
_PIECE_OVERHEAD = 64

# 2^64 divided by the golden ratio. It is odd, so it has an inverse modulo 2^64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


class TextChunks(NamedTuple):
    """A batch of text chunks, each with its source row index and its offset in that row's text."""

    rows: np.ndarray
    offsets: np.ndarray
    texts: tuple[str, ...]

    def joined(self, separator: str) -> tuple[np.ndarray, np.ndarray]:
        """Join the chunks with ``separator`` around each, returning the code points and chunk start offsets."""
        strides = np.array([len(text) + len(separator) for text in self.texts])
        return code_points(separator.join(["", *self.texts, ""])), start_offsets(
            strides
        ) + len(separator)


def chunk_texts(texts: Iterable[str], overlap: int = 0) -> Iterator[TextChunks]:
    """Split long texts and pack short ones into batches of about ``PIECE_CHARS``. An empty text yields one chunk."""
    row_indices = []
    offsets = []
    chunks = []
    batch_chars = 0
    for row_index, text in enumerate(texts):
        for offset in range(0, max(len(text) - overlap, 1), PIECE_CHARS):
            row_indices.append(row_index)
            offsets.append(offset)
            chunks.append(text[offset : offset + PIECE_CHARS + overlap])
            batch_chars += len(chunks[-1]) + _PIECE_OVERHEAD
            if batch_chars >= PIECE_CHARS:
                yield TextChunks(
                    np.array(row_indices), np.array(offsets), tuple(chunks)
                )
                row_indices = []
                offsets = []
                chunks = []
                batch_chars = 0
    if chunks:
        yield TextChunks(np.array(row_indices), np.array(offsets), tuple(chunks))


def iter_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Iterate over texts as UTF-8 bytes, treating nulls as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def iter_strings(texts: pa.Array) -> Iterator[str]:
    """Iterate over texts as strings, treating nulls as empty and decoding invalid UTF-8 to replacement characters."""
    return (text.decode(errors="replace") for text in iter_bytes(texts))


def code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def all_characters() -> np.ndarray:
    """Return all Unicode characters indexed by code point, for building lookup tables."""
    return np.arange(0x110000, dtype=np.uint32).view("U1")


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths (an exclusive prefix sum)."""
    return np.cumsum(lengths) - lengths


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


class RollingHash:
    """A 64-bit polynomial rolling hash over arbitrary slices of a sequence. Only the high bits are well mixed."""

    def __init__(self, symbols: np.ndarray):
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(
            symbols * np.cumprod(np.full(len(symbols), _BASE, np.uint64)),
            out=self._sums[1:],
        )
        self._shifts = np.full(len(symbols) + 1, _INVERSE_BASE, np.uint64)
        self._shifts[0] = 1
        np.cumprod(self._shifts, out=self._shifts)

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hash of each ``symbols[start:end]``."""
        return (self._sums[ends] - self._sums[starts]) * self._shifts[starts]

    def windows(self, window_size: int) -> np.ndarray:
        """Return the hash of every sliding window of ``window_size`` symbols, in order."""
        return self.between(slice(-window_size), slice(window_size, None))
