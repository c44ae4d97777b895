"""Tests for SimHash fingerprints, similarity edges and near-duplicate groups against brute-force references."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from larder.llm.components import component_roots
from larder.llm.simhash import (
    drop_near_duplicates,
    hamming_links,
    near_duplicate_groups,
)
from larder.runtime import small_data
from tests.comparison import to_sorted_rows
from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    generate_text,
    with_conflicting_columns,
)

TEXT_SCHEMA = "doc_id long, text string"


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_edges(fingerprints, max_distance: int) -> set[frozenset]:
    pairs = combinations(set(fingerprints), 2)
    return {
        frozenset(pair)
        for pair in pairs
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    }


def reference_components(nodes, edges) -> dict[int, set[int]]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "ÉTÉ two",
        "été two",
        "a\x0bb\xa0c\x1cd e",
    ]
    texts += [
        "ha " * 70_000 + "ho " * 70_001,
        generate_text(rng, 30_000),
        "far" + " " * 200_000 + "apart",
    ]
    for _ in range(4):
        words = generate_text(rng, 400).split()
        for _ in range(10):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    rows = list(zip(rng.sample(range(-20, 100), len(texts)), texts))
    return [
        *rows,
        rows[3],
        rows[4],
        rows[20],
        (None, texts[30]),
        (None, "nameless"),
        (None, "Nameless"),
    ]


@pytest.fixture(scope="module")
def expected(rows) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    component_by_node = reference_components(
        fingerprints, reference_edges(fingerprints, 2)
    )
    assert max(map(len, component_by_node.values())) > 2

    def get_min_doc_id(fingerprint: int) -> int | None:
        ids = [
            doc_id
            for (doc_id, _), other in zip(rows, fingerprints)
            if other in component_by_node[fingerprint]
        ]
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    return [
        (doc_id, fingerprint, get_min_doc_id(fingerprint))
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_near_duplicate_groups_match_brute_force(
    frame, rows, expected, monkeypatch, may_broadcast
):
    monkeypatch.setattr(
        small_data, "BROADCAST_ROW_LIMIT", 10**6 if may_broadcast else 0
    )
    groups_df = near_duplicate_groups(
        with_conflicting_columns(frame(TEXT_SCHEMA, rows))
    )
    assert to_sorted_rows(groups_df) == to_sorted_rows(
        frame("doc_id long, fingerprint long, component_id long", expected)
    )


def test_deduplication_keeps_one_row_per_group(frame, rows, expected):
    deduplicated = to_sorted_rows(
        drop_near_duplicates(with_conflicting_columns(frame(TEXT_SCHEMA, rows)))
    )
    assert sorted((row[0] for row in deduplicated), key=str) == sorted(
        {component for *_, component in expected}, key=str
    )
    assert all(
        row[:2] in rows and row[2:] == CONFLICTING_COLUMN_NAMES for row in deduplicated
    )


@pytest.mark.parametrize(
    ("max_distance", "n_segments", "max_bucket"),
    [(2, 2, None), (2, 2, 3), (5, 2, None), (3, 5, None)],
)
def test_hamming_links_match_brute_force_regardless_of_bucket_size(
    frame, max_distance, n_segments, max_bucket
):
    rng = random.Random(2)
    fingerprints = {0, -1, -(2**63), 2**63 - 1}
    for _ in range(250):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.add(to_signed_int64(rng.choice(sorted(fingerprints)) ^ flip_mask))
    edges_df = hamming_links(
        frame("fingerprint long", zip(fingerprints)),
        max_distance,
        n_segments,
        max_bucket,
    )
    assert set(map(frozenset, edges_df.collect())) == reference_edges(
        fingerprints, max_distance
    )


def test_connected_components_on_path_star_and_random_graphs(frame):
    rng = random.Random(3)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(100, 300)), (7, 7)]
    edges += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(80)]
    component_by_node = reference_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [
        (node, min(members))
        for node, members in sorted(component_by_node.items())
        if node != min(members)
    ]
    assert to_sorted_rows(component_roots(frame("a long, b long", edges))) == expected


def test_empty_input_returns_empty_output(frame):
    assert near_duplicate_groups(frame(TEXT_SCHEMA, [])).isEmpty()
    assert drop_near_duplicates(frame(TEXT_SCHEMA, [])).isEmpty()
