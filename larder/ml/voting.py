"""Executor-side batch scoring for Gini decision trees.

Each distinct split condition in the forest is evaluated once, producing a bitmap with one bit per row. The top levels
of each tree are then traversed per node, 64 rows at a time, and only the lower levels are traversed per row.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from larder.ml.gini import LEAF, Tree
from larder.ml.packing import N_NUMBERS

# Deeper levels have too many nodes for per-node traversal.
_TOP_LEVELS = 12

_TESTS_AT_ONCE = 128

# Number of lower levels to traverse before filtering out rows that have reached a leaf.
_LEVELS_AT_ONCE = 5


class _CompiledTree(NamedTuple):
    """A decision tree in a layout optimized for scoring.

    Attributes:
        top: For each top level, the indexes of its internal nodes within the level, and their split IDs.
        reached: The node reached by each path through the top levels. Bit k of a path is 1 if it goes right at level k.
        n_lower: The number of levels below the top levels.
        test: Each node's split ID. Leaves use split 0, which is false for every row.
        left: Each node's left child.
        share: Each node's probability of label 1.
    """

    top: list[tuple[np.ndarray, np.ndarray]]
    reached: np.ndarray
    n_lower: int
    test: np.ndarray
    left: np.ndarray
    share: np.ndarray


def compile_trees(trees: Sequence[Tree], columns: np.ndarray) -> dict[str, list[tuple]]:
    """Compile trees into the ``tests`` and ``routes`` arguments of ``mean_leaf_probability``, as plain tuples.

    ``columns`` maps each feature slot to its source column.
    """

    def encode_splits(tree: Tree) -> np.ndarray:
        code = np.where(tree.slot < N_NUMBERS, tree.cut, tree.slot)
        return np.where(
            tree.slot == LEAF, -1, columns[tree.slot].astype(np.int64) << 32 | code
        )

    split_keys = np.unique(
        np.concatenate([[-1], *(np.unique(encode_splits(tree)) for tree in trees)])
    )
    split_cols, codes = np.divmod(split_keys[1:], 2**32)
    tests = []
    for column in np.unique(split_cols):
        col_codes = codes[split_cols == column]
        tests += [
            (column, col_codes[start : start + _TESTS_AT_ONCE])
            for start in range(0, len(col_codes), _TESTS_AT_ONCE)
        ]
    routes = [
        tuple(
            _compile_tree(
                tree, np.searchsorted(split_keys, encode_splits(tree)).astype(np.int32)
            )
        )
        for tree in trees
    ]
    return {"tests": tests, "routes": routes}


def _compile_tree(tree: Tree, test: np.ndarray) -> _CompiledTree:
    top_levels = []
    node_by_path = np.zeros(2**_TOP_LEVELS, np.intp)
    depth = 0
    nodes = paths = np.zeros(1, np.intp)
    while len(internal_indexes := np.flatnonzero(tree.slot[nodes] != LEAF)):
        parents = nodes[internal_indexes]
        nodes = np.append(tree.left[parents], tree.left[parents] + 1)
        if depth < _TOP_LEVELS:
            top_levels.append((internal_indexes, test[parents]))
            paths = np.append(
                paths[internal_indexes], paths[internal_indexes] + 2**depth
            )
            node_by_path[paths] = nodes
        depth += 1
    probs = tree.counts[:, 1] / np.maximum(tree.counts.sum(axis=1), 1)
    return _CompiledTree(
        top_levels,
        node_by_path[: 2 ** len(top_levels)],
        depth - len(top_levels),
        test,
        tree.left,
        probs,
    )


def mean_leaf_probability(
    bins: np.ndarray, slots: np.ndarray, tests: Sequence[tuple], routes: Sequence[tuple]
) -> np.ndarray:
    """Return each encoded row's leaf probability of label 1, averaged over all trees."""
    split_bitmaps = _evaluate_splits([*bins, *slots.T], tests)
    row_major_bits = np.ascontiguousarray(split_bitmaps.T)
    row_indexes = np.arange(8 * split_bitmaps.shape[1])
    offsets = row_indexes // 8 * len(split_bitmaps)
    masks = (128 >> row_indexes % 8).astype(np.uint8)
    prob_sum = np.zeros(len(row_indexes))
    for tree in map(_CompiledTree._make, routes):
        nodes = tree.reached.take(
            _traverse_top_levels(tree, split_bitmaps.view(np.uint64))
        )
        for remaining_levels in range(tree.n_lower, 0, -_LEVELS_AT_ONCE):
            active_rows = np.flatnonzero(tree.test.take(nodes) != 0)
            active_nodes, active_offsets, active_masks = (
                values.take(active_rows) for values in (nodes, offsets, masks)
            )
            for _ in range(min(remaining_levels, _LEVELS_AT_ONCE)):
                goes_right = (
                    row_major_bits.take(active_offsets + tree.test.take(active_nodes))
                    & active_masks
                ) != 0
                active_nodes = (tree.left.take(active_nodes) + goes_right).astype(
                    np.intp
                )
            nodes[active_rows] = active_nodes
        prob_sum += tree.share.take(nodes)
    return prob_sum[: len(slots)] / len(routes)


def _evaluate_splits(
    columns: Sequence[np.ndarray], tests: Sequence[tuple]
) -> np.ndarray:
    """Return a bitmap per split condition, with one bit per row, padded to whole 64-bit words."""
    columns = [np.pad(values, (0, -len(values) % 64)) for values in columns]
    bitmaps = [np.zeros((1, len(columns[0]) // 8), np.uint8)]
    for column, codes in tests:
        values, compare = columns[column], (
            np.greater if column < N_NUMBERS else np.equal
        )
        bitmaps.append(
            np.packbits(compare(values, codes.astype(values.dtype)[:, None]), axis=1)
        )
    return np.concatenate(bitmaps)


def _traverse_top_levels(tree: _CompiledTree, split_bitmaps: np.ndarray) -> np.ndarray:
    """Return each row's bit-encoded path through the top levels of a tree."""
    node_masks = ~split_bitmaps[:1]
    branch_bits = np.zeros((len(tree.top), split_bitmaps.shape[1]), np.uint64)
    for level_bits, (internal_indexes, tests) in zip(branch_bits, tree.top):
        parent_masks = node_masks.take(internal_indexes, axis=0)
        node_masks = np.empty(
            (2 * len(internal_indexes), split_bitmaps.shape[1]), np.uint64
        )
        right_masks = np.bitwise_and(
            parent_masks,
            split_bitmaps.take(tests, axis=0),
            out=node_masks[len(internal_indexes) :],
        )
        np.bitwise_xor(
            parent_masks, right_masks, out=node_masks[: len(internal_indexes)]
        )
        np.bitwise_or.reduce(right_masks, out=level_bits)
    paths = np.zeros(64 * split_bitmaps.shape[1], np.uint16)
    for goes_right in np.unpackbits(branch_bits.view(np.uint8), axis=1)[::-1]:
        paths += paths
        paths += goes_right
    return paths
