"""Tests for suffix arrays against a naive sort, and substring deduplication against brute-force window counts."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from larder.llm.substring_dedup import remove_repeated_substrings
from larder.llm.suffix_array import suffix_array
from larder.runtime import small_data
from tests.llm.made_up import generate_text, with_conflicting_columns

TEXT_SCHEMA = "doc_id long, text string"


def reference_substring_dedup(rows: list[tuple], window: int) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    results = Counter()
    for (doc_id, _), text in zip(rows, texts):
        mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                mask[start : start + window] = b"x" * window
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        results[
            doc_id,
            len(text),
            spans,
            bytes(byte for byte, is_removed in zip(text, mask) if not is_removed),
        ] += 1
    return results


def run_substring_dedup(frame, rows: list[tuple], *args) -> Counter:
    results = remove_repeated_substrings(
        with_conflicting_columns(frame(TEXT_SCHEMA, rows)), *args
    ).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in results
    )


@given(st.lists(st.tuples(st.text("abc", max_size=8), st.integers(1, 6)), max_size=6))
def test_suffix_array_matches_naive_sort(runs):
    text = "".join(pattern * count for pattern, count in runs)
    assert suffix_array(text) == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_suffix_array_sorts_repetitive_text_in_linear_time():
    assert suffix_array(b"ab" * 50_000) == [
        *range(99_998, -1, -2),
        *range(99_999, 0, -2),
    ]


def test_deduplication_handles_edge_cases_with_default_window(frame):
    rng = random.Random(1)
    cross_doc = generate_text(rng, 200, "cc")
    within_doc = generate_text(rng, 100)
    long_text = generate_text(rng, 12_000)
    duplicate_text = generate_text(rng, 100)
    ascii_text = generate_text(rng, 300)
    rows = [
        (1, generate_text(rng, 50) + cross_doc + "а"),
        (2, "è" + cross_doc + "б" + generate_text(rng, 50)),
        (3, f"<{within_doc}|{generate_text(rng, 20)}|{within_doc}>"),
        (4, f"[{ascii_text[:400]}] {ascii_text[500:899]}"),
        (5, f"({ascii_text[:400]})-{ascii_text[500:899]}"),
        (6, ascii_text[899:1200]),
        (7, "z" * 400),
        (8, "y" * 401),
        (9, long_text),
        (None, long_text[32_500:33_300]),
        (None, long_text[-400:]),
        (10, None),
        (11, ""),
        *[(12, duplicate_text), (13, "short")] * 2,
    ]
    assert run_substring_dedup(frame, rows) == reference_substring_dedup(rows, 400)


@pytest.mark.parametrize(
    ("window", "array_symbols", "may_broadcast"),
    [(12, 500, True), (41, 30, False), (1, 9, True)],
)
def test_splitting_skewed_anchors_preserves_all_matches(
    frame, monkeypatch, window, array_symbols, may_broadcast
):
    monkeypatch.setattr(
        small_data, "BROADCAST_ROW_LIMIT", 10**6 if may_broadcast else 0
    )
    rng = random.Random(window)

    def random_text(length: int) -> str:
        return "".join(rng.choices("ab", k=length))

    common = random_text(34)
    rows = [
        (
            n,
            random_text(rng.randrange(25))
            + common[rng.randrange(6) :]
            + random_text(rng.randrange(25)),
        )
        for n in range(120)
    ]
    assert run_substring_dedup(
        frame, rows, window, array_symbols
    ) == reference_substring_dedup(rows, window)


def test_long_near_duplicates_keep_only_differing_bytes(frame):
    rng = random.Random(2)
    passages = [rng.randbytes(2000).hex() for _ in range(500)]
    rows = [(1, "-".join(passages)), (2, "+".join(passages))]
    spans = tuple((4001 * n, 4001 * n + 4000) for n in range(500))
    assert run_substring_dedup(frame, rows) == Counter(
        [(1, 2_000_499, spans, b"-" * 499), (2, 2_000_499, spans, b"+" * 499)]
    )


def test_handles_empty_input_and_text_shorter_than_window(frame):
    assert run_substring_dedup(frame, []) == Counter()
    assert run_substring_dedup(frame, [(1, "short")]) == Counter([(1, 5, (), b"short")])
