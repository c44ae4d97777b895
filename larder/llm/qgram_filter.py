"""Approximate matching of text windows using the q-gram lemma (Rasmussen, Stoye and Myers, 2006).

An edit changes at most q of a window's q-grams. So a window of w characters that occurs with k edits shares
at least w + 1 - q(k + 1) q-grams with that occurrence, on at most k + 1 adjacent diagonals. Only the
diagonal bands that reach this threshold are aligned, and the filter has no false negatives.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from larder.llm.arrays import (
    RollingHash,
    code_points,
    chunk_texts,
    ranges,
    start_offsets,
)

# Text with more q-gram hits than this is split in half and searched recursively.
_MAX_HITS = 1_000_000
_ALIGNMENTS_AT_ONCE = 4096
_MAX_TABLE_BITS = 22


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching an item in a text. Matching is case-insensitive and collapses whitespace.

    A substring of ``window`` characters of the item, or the whole item if shorter, must occur with at most
    ``error_rate`` insertions, deletions and substitutions per character, capped so that at least one q-gram
    stays intact. Items shorter than ``min_chars`` never match, because they would occur by chance.
    """

    window: int = 80
    error_rate: float = 0.08
    q: int = 10
    min_chars: int = 30

    def __post_init__(self):
        if not (
            1 <= self.q <= self.min_chars <= self.window and 0 <= self.error_rate < 1
        ):
            raise ValueError(
                "Expected 1 <= q <= min_chars <= window, and an error_rate from 0 to under 1."
            )

    def max_edits(self, width: int) -> int:
        """Return the maximum edit distance allowed for a window of ``width`` characters."""
        return max(0, min(int(self.error_rate * width), width // self.q - 1))


def normalize(text: str) -> str:
    """Case-fold and trim the text, collapsing whitespace to single spaces."""
    return " ".join(text.casefold().split())


class QGramIndex:
    """An inverted index of item q-grams, used to find approximate matches of the items in texts."""

    def __init__(self, items: Sequence[str], rule: MatchRule):
        items = [
            item if len(item) >= rule.min_chars else ""
            for item in map(normalize, items)
        ]
        lengths = np.array([len(item) for item in items], np.int64)
        self._rule = rule
        self._codes = code_points("".join(items))
        self._item_of = np.repeat(np.arange(len(items), dtype=np.int32), lengths)
        self._widths = np.minimum(lengths, rule.window)
        self._first_window = start_offsets(lengths)
        self._last_window = self._first_window + lengths - self._widths
        self._budgets = np.array(
            [rule.max_edits(width) for width in self._widths.tolist()], np.int64
        )
        self._min_hits = self._widths + 1 - rule.q * (self._budgets + 1)

        # Bands are two steps wide and start one step apart, so every alignment lies entirely within one band.
        self._step = rule.max_edits(rule.window) + 1
        self._reach = rule.window + self._step

        positions = ranges(self._first_window, np.maximum(lengths - rule.q + 1, 0))
        hashes = RollingHash(self._codes).between(positions, positions + rule.q)
        sort_order = np.argsort(hashes)
        self._positions = positions[sort_order]
        self._hashes = hashes[sort_order]
        table_bits = min(len(positions).bit_length() + 4, _MAX_TABLE_BITS)
        self._shift = 64 - table_bits
        bucket_sizes = np.bincount(
            (self._hashes >> self._shift).view(np.int64), minlength=2**table_bits
        )
        self._is_filled = bucket_sizes > 0
        self._bucket_starts = np.append(0, np.cumsum(bucket_sizes)).astype(np.int32)

    def matches(self, texts: Iterable[str]) -> set[tuple[int, int]]:
        """Return all (text index, item index) pairs where the text contains the item."""
        matched_pairs = set()
        # No alignment can cross this separator, and a band's centre is at most half a separator from its chunk.
        separator = "\n" * (4 * self._step)
        for chunks in chunk_texts(map(normalize, texts), overlap=self._reach):
            codes, chunk_starts = chunks.joined(separator)
            for chunk_index, item_index in self._search(
                codes, chunk_starts - len(separator) // 2
            ):
                matched_pairs.add((int(chunks.rows[chunk_index]), item_index))
        return matched_pairs

    def _search(
        self, codes: np.ndarray, chunk_starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        hashes = RollingHash(codes).windows(self._rule.q)
        buckets = (hashes >> self._shift).view(np.int64)
        positions = np.flatnonzero(self._is_filled.take(buckets))
        bucket_starts = self._bucket_starts.take(buckets[positions])
        bucket_sizes = self._bucket_starts.take(buckets[positions] + 1) - bucket_starts
        if bucket_sizes.sum() > _MAX_HITS and len(codes) > 4 * self._reach:
            del hashes, buckets, positions, bucket_starts, bucket_sizes
            middle = len(codes) // 2
            yield from self._search(codes[: middle + self._reach], chunk_starts)
            yield from self._search(codes[middle:], chunk_starts - middle)
            return

        positions = np.repeat(positions, bucket_sizes)
        entries = ranges(bucket_starts, bucket_sizes)
        is_hit = self._hashes[entries] == hashes[positions]
        bands, first_hits, last_hits = self._dense_regions(
            positions[is_hit], self._positions[entries[is_hit]]
        )

        items = self._item_of[first_hits]
        diagonals = (bands - 1) * self._step - len(self._codes)
        chunk_ids = (
            np.searchsorted(chunk_starts, first_hits + diagonals + self._step, "right")
            - 1
        )
        min_starts = np.maximum(
            last_hits + self._rule.q - self._widths[items], self._first_window[items]
        )
        max_starts = np.minimum(first_hits, self._last_window[items])
        min_starts[1:] = np.where(
            bands[1:] == bands[:-1],
            np.maximum(min_starts[1:], max_starts[:-1] + 1),
            min_starts[1:],
        )
        regions = np.array(
            [chunk_ids * len(self._widths) + items, diagonals, min_starts, max_starts]
        )
        for pair in self._verify(codes, regions[:, min_starts <= max_starts]):
            yield divmod(pair, len(self._widths))

    def _dense_regions(
        self, text_positions: np.ndarray, item_positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the band and the first and last item positions of each run of hits that meets the q-gram threshold."""
        bands = (text_positions - item_positions + len(self._codes)) // self._step
        keys = np.sort(
            np.concatenate(
                [bands << 32 | item_positions, (bands + 1) << 32 | item_positions]
            )
        )
        keys = keys[np.diff(keys, prepend=-1) > 0]
        hits = keys & 0xFFFFFFFF
        items = self._item_of[hits]
        run_ends = np.arange(len(keys)) + self._min_hits[items] - 1
        is_dense = (run_ends < len(keys)) & (
            keys.take(run_ends, mode="clip") - keys
            <= self._widths[items] - self._rule.q
        )
        return keys[is_dense] >> 32, hits[is_dense], hits[run_ends[is_dense]]

    def _verify(self, codes: np.ndarray, regions: np.ndarray) -> Iterator[int]:
        """Align the candidate regions and yield the encoded (chunk, item) pairs that match.

        Each column of ``regions`` holds a pair, its band's first diagonal, and its minimum and maximum window start.
        One region per pair is tried first, which confirms exact copies; the rest are tried only for unmatched pairs.
        """
        batch = np.unique(regions[0], return_index=True)[1][:_ALIGNMENTS_AT_ONCE]
        while regions.size:
            pairs, diagonals, min_starts, max_starts = regions[:, batch]
            counts = max_starts - min_starts + 1
            confirmed = np.repeat(pairs, counts)[
                self._align(
                    codes, ranges(min_starts, counts), np.repeat(diagonals, counts)
                )
            ]
            yield from set(confirmed.tolist())
            regions = np.delete(regions, batch, axis=1)
            regions = regions[:, ~np.isin(regions[0], confirmed)]
            batch = np.arange(min(regions.shape[1], _ALIGNMENTS_AT_ONCE))

    def _align(
        self, codes: np.ndarray, window_starts: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Check whether each window aligns within its edit distance limit in the band starting at its diagonal."""
        items = self._item_of[window_starts]
        widths = self._widths[items]
        band_offsets = np.arange(2 * self._step)[:, None]
        # Out-of-bounds positions read a newline, which never appears in a normalised item.
        padded = np.pad(codes, 1, constant_values=ord("\n"))
        text_positions = window_starts + diagonals + band_offsets + 1
        edits = np.zeros(text_positions.shape, np.int64)
        for offset in range(widths.max()):
            item_codes = self._codes.take(window_starts + offset, mode="clip")
            next_edits = edits + (
                padded.take(text_positions + offset, mode="clip") != item_codes
            )
            np.minimum(next_edits[:-1], edits[1:] + 1, out=next_edits[:-1])
            edits = np.where(
                offset < widths,
                np.minimum.accumulate(next_edits - band_offsets) + band_offsets,
                edits,
            )
        return edits.min(axis=0) <= self._budgets[items]
