"""Tests for decontamination against a full dynamic programming reference and on edge-case inputs."""

import random

import numpy as np
import pytest

from larder.llm import arrays, qgram_filter
from larder.llm.decontamination import drop_contaminated, with_benchmark_items
from larder.llm.qgram_filter import MatchRule, QGramIndex, normalize
from tests.comparison import to_sorted_rows
from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    generate_text,
    with_conflicting_columns,
)

TEXTS = "doc_id long, text string"
ITEMS = "item_id long, text string"


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between the pattern and any substring of the text."""
    chars = np.array(list(text), "U1")
    positions = np.arange(len(text) + 1)
    row = np.zeros_like(positions)
    for char in pattern:
        row = np.append(row[0] + 1, np.minimum(row[:-1] + (chars != char), row[1:] + 1))
        row = np.minimum.accumulate(row - positions) + positions
    return row.min()


def contains(text: str, item: str, rule: MatchRule) -> bool:
    text, item = normalize(text), normalize(item)
    width = min(len(item), rule.window)
    windows = (item[start : start + width] for start in range(len(item) - width + 1))
    return width >= rule.min_chars and any(
        substring_edit_distance(window, text) <= rule.max_edits(width)
        for window in windows
    )


def damaged(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply random character edits to the text to create a synthetic near-duplicate."""
    for _ in range(n_edits):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", "a", "b"])
            + text[position + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize(
    ("seed", "piece_chars", "max_hits"),
    [(0, 2**18, 10**6), (1, 16, 10**6), (2, 2**18, 50)],
)
def test_qgram_filter_has_no_false_negatives_or_false_positives(
    monkeypatch, seed, piece_chars, max_hits
):
    monkeypatch.setattr(arrays, "PIECE_CHARS", piece_chars)
    monkeypatch.setattr(qgram_filter, "_MAX_HITS", max_hits)
    rng = random.Random(seed)
    rule = MatchRule(window=20, error_rate=0.15, q=4, min_chars=10)

    def random_text(length_limit: int) -> str:
        return "".join(rng.choices("abc ", k=rng.randrange(length_limit)))

    items = [random_text(36) for _ in range(7)] + ["ab" * 12]
    texts = [
        random_text(20)
        + damaged(rng, rng.choice(items), rng.randrange(10))
        + random_text(20)
        for _ in range(100)
    ]
    expected = {
        (t, i)
        for t, text in enumerate(texts)
        for i, item in enumerate(items)
        if contains(text, item, rule)
    }
    assert 20 < len(expected) < 90
    assert QGramIndex(items, rule).matches(texts) == expected


@pytest.mark.parametrize("block_bytes", [2**20, 400])
def test_detects_contamination_in_edge_cases_across_block_sizes(frame, block_bytes):
    rng = random.Random(3)
    first, second, null_id_text = (generate_text(rng, 30) for _ in range(3))
    items = [
        (1, first),
        (1, first),
        (2, second),
        (None, null_id_text),
        (3, "too short"),
        (4, None),
        (5, ""),
    ]
    expected = [
        (None, null_id_text, [None]),
        (0, first.upper().replace(" ", " \n "), [1]),
        (1, f"{second} and {damaged(rng, first, 8)}", [1, 2]),
        (2, generate_text(rng, 100_000) + second[20:120], [2]),
        (3, first[:50] + generate_text(rng, 50), []),
        (4, "too short", []),
        (5, None, []),
        (6, "", []),
        (7, second, [2]),
        (7, second, [2]),
    ]
    docs_df = frame(TEXTS, [row[:2] for row in expected])
    benchmark_df = with_conflicting_columns(frame(ITEMS, items))
    assert (
        to_sorted_rows(
            with_benchmark_items(docs_df, benchmark_df, block_bytes=block_bytes)
        )
        == expected
    )

    clean_df = drop_contaminated(
        with_conflicting_columns(docs_df), benchmark_df, block_bytes=block_bytes
    )
    assert to_sorted_rows(clean_df) == [
        (doc_id, text, *CONFLICTING_COLUMN_NAMES)
        for doc_id, text, matches in expected
        if not matches
    ]


def test_matches_do_not_cross_document_boundaries():
    item = normalize(generate_text(random.Random(4), 30))[:80]
    assert QGramIndex([item], MatchRule()).matches([item[:40], item[40:], item]) == {
        (2, 0)
    }


def test_empty_tables(frame):
    text = generate_text(random.Random(5), 30)
    assert drop_contaminated(frame(TEXTS, [(1, text)]), frame(ITEMS, [])).count() == 1
    assert drop_contaminated(frame(TEXTS, []), frame(ITEMS, [(1, text)])).isEmpty()
