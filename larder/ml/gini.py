"""Per-task steps for growing one tree level: build histograms of candidate splits and select splits by Gini gain."""

import math
from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

import numpy as np

from larder.ml.packing import N_NUMBERS, Pack

LEAF = -1

_MAX_LOOKUP_SIZE = 2**24

# Bitset word size. Row membership is tracked with one bit per row.
_WORD = 64

# Batch size for row-level operations, chosen to fit in the CPU cache.
_ROWS_AT_ONCE = 2**15

# Number of levels to traverse before dropping stopped groups from the active set.
_LEVELS_AT_ONCE = 4

# Inverse CDF lookup table that maps 16 random bits to a row's Poisson(1) bootstrap weight.
_COPIES = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


class TreeSettings(NamedTuple):
    """Settings shared by all trees in a fit. ``columns`` maps each feature slot to its zero-based source column."""

    columns: np.ndarray
    n_bins: int
    n_drawn: int
    max_depth: int
    min_leaf: int
    bootstrap: bool


class Tree(NamedTuple):
    """A decision tree stored as parallel arrays indexed by node.

    Attributes:
        slot: Feature slot that the node splits on.
        cut: Highest bin routed to the left child.
        left: Index of the left child. The right child is at ``left + 1``, and a leaf points to itself.
        counts: Row count per label.
    """

    slot: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    counts: np.ndarray

    def top(self, max_depth: int) -> "Tree":
        """Return the tree truncated to ``max_depth``. Nodes are in breadth-first order, so this keeps a prefix."""
        nodes = np.zeros(1, np.intp)
        for _ in range(max_depth):
            left_children = self.left[nodes[self.slot[nodes] != LEAF]]
            nodes = np.append(left_children, left_children + 1)
        if not len(nodes):
            return self
        tree = Tree(*(field[: nodes.max() + 1].copy() for field in self))
        tree.slot[nodes], tree.left[nodes] = LEAF, nodes
        return tree

    def pruned(self) -> "Tree":
        """Return a copy in which subtrees whose leaves all predict the same class are collapsed into leaves."""
        slot = self.slot.copy()
        left = self.left.copy()
        pred = self.counts[:, 1] > self.counts[:, 0]
        while True:
            split_nodes = np.flatnonzero(slot != LEAF)
            child = left[split_nodes]
            prunable = split_nodes[
                (slot[child] == LEAF)
                & (slot[child + 1] == LEAF)
                & (pred[child] == pred[child + 1])
            ]
            if not len(prunable):
                return self._replace(slot=slot, left=left)
            slot[prunable], left[prunable] = LEAF, prunable


class Branches:
    """Transition table that handles a tree's numeric and one-hot splits uniformly.

    A run is routed by how many of its two bounds exceed the node's threshold. At a numeric split, exactly one means
    that the run straddles the threshold, so it stays at that node, as it does at a leaf.
    """

    def __init__(self, tree: Tree, columns: np.ndarray):
        is_one_hot = tree.slot >= N_NUMBERS
        nodes = np.arange(len(tree.slot))
        left = tree.left.astype(np.intp)
        right = left + (tree.slot != LEAF)
        self._column = columns[tree.slot]
        self._limit = _downcast(np.where(is_one_hot, tree.slot, tree.cut))
        self._next = np.column_stack(
            [
                left,
                np.where(is_one_hot, right, nodes),
                np.where(is_one_hot, left, right),
            ]
        )

    def step(
        self, nodes: np.ndarray, bounds: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the next node for each run, given the runs' flat ``offsets`` into both ``WordPack.ends`` tables."""
        idx = offsets + _take_unchecked(self._column, nodes)
        thresholds = _take_unchecked(self._limit, nodes)
        lower = _take_unchecked(bounds[0], idx) > thresholds
        upper = _take_unchecked(bounds[1], idx) > thresholds
        return _take_unchecked(
            self._next, 3 * nodes + (lower.view(np.uint8) + upper.view(np.uint8))
        )


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values at indices known to be in bounds. ``wrap`` is NumPy's cheapest bounds-checking mode."""
    return values.take(indices, mode="wrap")


def gini_decrease(left: np.ndarray, right: np.ndarray, min_leaf: int = 1) -> np.ndarray:
    """Compute the row-weighted Gini gain from the children's label counts, or 0 if either is below ``min_leaf``."""
    n_left, n_right = (
        np.add(counts[..., 0], counts[..., 1], dtype=float) for counts in (left, right)
    )
    rate_diff = left[..., 1] / np.maximum(n_left, 1) - right[..., 1] / np.maximum(
        n_right, 1
    )
    gain = 2 * n_left * n_right / np.maximum(n_left + n_right, 1) * rate_diff**2
    return np.where(np.minimum(n_left, n_right) >= min_leaf, gain, 0)


class Level(NamedTuple):
    """Result of one pass: open-node label counts, splits, child label counts (``sides``) and the next open nodes."""

    totals: np.ndarray
    parents: np.ndarray
    slot: np.ndarray
    cut: np.ndarray
    sides: np.ndarray
    open: np.ndarray
    drawn: np.ndarray


class Sapling(NamedTuple):
    """Training state of a partially grown tree.

    Attributes:
        open: Nodes in the deepest level that may still be split.
        drawn: Feature slots sampled for each open node, in ascending order.
    """

    seed: tuple[int, ...]
    depth: int
    tree: Tree
    open: np.ndarray
    drawn: np.ndarray

    @classmethod
    def planted(cls, seed: tuple[int, ...], settings: TreeSettings) -> "Sapling":
        """Initialise a tree with only a root node."""
        root = Tree(*np.array([[LEAF], [0], [0]], np.int32), np.zeros((1, 2), np.int64))
        return cls(seed, 0, root, np.array([0]), _sample_slots((*seed, 1), 1, settings))

    @classmethod
    def from_plain(cls, serialised: tuple) -> "Sapling":
        """Deserialise a tuple produced by ``plain``."""
        state = cls(*serialised)
        *structure, counts = state.tree
        tree = Tree(*(field.astype(np.int32) for field in structure), counts)
        return state._replace(tree=tree, drawn=state.drawn.astype(np.int32))

    def plain(self) -> tuple:
        """Serialise to a tuple that any Python process can unpickle, downcasting integers to the smallest dtype."""
        *structure, counts = self.tree
        return tuple(
            self._replace(
                tree=(*map(_downcast, structure), counts), drawn=_downcast(self.drawn)
            )
        )

    def outline(self) -> "Sapling":
        """Return a copy without label counts, which dominate the size and are not needed to find the next splits."""
        return self._replace(tree=self.tree._replace(counts=None))

    def tally(self, samples: Iterable["Sample"], settings: TreeSettings) -> np.ndarray:
        """Build a flat label histogram: open nodes, then sampled slots, then the bins of sampled numeric features."""
        n_open = len(self.open)
        branches = Branches(self.tree, settings.columns)
        node_to_open_idx = np.full(len(self.tree.slot), -1)
        node_to_open_idx[self.open] = np.arange(n_open)
        n_numeric = (self.drawn[:, :N_NUMBERS] < N_NUMBERS).sum(axis=1)
        bin_offsets = (
            n_open
            + self.drawn.size
            + (np.cumsum(n_numeric) - n_numeric) * settings.n_bins
        )
        counts = np.zeros(
            2 * (n_open + self.drawn.size + n_numeric.sum() * settings.n_bins), np.int64
        )
        rank_lookup = _SlotRanks(self.drawn, len(settings.columns))

        for sample in samples:
            sample.descend(self.tree, branches, node_to_open_idx >= 0)
            pack = sample.words.pack
            open_idx = node_to_open_idx.take(sample.node)
            sizes = sample.sizes()
            labels = pack.labels.take(sample.run)
            np.add.at(counts, 2 * open_idx + labels, sizes)

            ranks = rank_lookup.of(open_idx, pack.slots.take(sample.run, axis=0))
            matches = np.flatnonzero(ranks != 0)
            groups = matches // ranks.shape[1]
            slot_offsets = 2 * (n_open + open_idx * settings.n_drawn - 1) + labels
            np.add.at(
                counts,
                slot_offsets.take(groups) + 2 * ranks.take(matches).astype(np.intp),
                sizes.take(groups),
            )

            parts = sample.parts
            n_features = n_numeric.take(open_idx)
            offsets = 2 * bin_offsets.take(open_idx) + labels
            for i in range(n_features.max(initial=0)):
                parts = parts.where((n_features > i).take(parts.group))
                sample.count_bins(
                    counts[2 * i * settings.n_bins :],
                    offsets,
                    self.drawn[:, i].take(open_idx),
                    parts,
                )
        return counts

    def next_level(self, counts: np.ndarray, settings: TreeSettings) -> Level:
        """Select the best splits from the ``tally`` of all rows, breaking ties by lowest slot, then threshold."""
        n_open = len(self.open)
        totals, right, bins = np.split(
            counts.astype(np.int64).reshape(-1, 2), [n_open, n_open + self.drawn.size]
        )
        right = right.reshape(n_open, -1, 2)
        cuts = np.zeros(self.drawn.shape, np.int32)
        below = bins.reshape(-1, settings.n_bins, 2).cumsum(axis=1)
        above = below[:, -1:] - below
        is_numeric = self.drawn < N_NUMBERS
        cuts[is_numeric] = gini_decrease(below, above, settings.min_leaf).argmax(axis=1)
        right[is_numeric] = above[np.arange(len(above)), cuts[is_numeric]]

        gain = gini_decrease(totals[:, None] - right, right, settings.min_leaf)
        split_idx = np.flatnonzero(
            (gain.max(axis=1) > 0) & (self.depth < settings.max_depth)
        )
        best = split_idx, gain[split_idx].argmax(axis=1)
        child_counts = np.stack(
            [totals[split_idx] - right[best], right[best]], axis=1
        ).reshape(-1, 2)
        children = np.arange(len(child_counts), dtype=np.int32) + len(self.tree.slot)

        depth = self.depth + 1
        can_split = child_counts.all(axis=1) & (
            child_counts.sum(axis=1) >= 2 * settings.min_leaf
        )
        next_open = children[can_split & (depth < settings.max_depth)]
        sampled_slots = _sample_slots((*self.seed, depth + 1), len(next_open), settings)
        return Level(
            totals,
            self.open[split_idx],
            self.drawn[best],
            cuts[best],
            child_counts,
            next_open,
            sampled_slots,
        )

    def grown(self, level: Level) -> "Sapling":
        """Return a new state with ``level`` appended to the tree."""
        children = np.arange(len(level.sides), dtype=np.int32) + len(self.tree.slot)
        new_leaves = Tree(
            np.full_like(children, LEAF), np.zeros_like(children), children, level.sides
        )
        tree = Tree(*map(np.concatenate, zip(self.tree, new_leaves)))
        parents = level.parents
        tree.counts[self.open] = level.totals
        tree.slot[parents], tree.cut[parents], tree.left[parents] = (
            level.slot,
            level.cut,
            children[::2],
        )
        return Sapling(self.seed, self.depth + 1, tree, level.open, level.drawn)


def _downcast(values: np.ndarray) -> np.ndarray:
    bounds = values.min(initial=0), values.max(initial=0)
    return values.astype(np.result_type(*map(np.min_scalar_type, bounds)))


class Parts(NamedTuple):
    """Row subsets, each stored as a bitset ``word`` index, a ``mask`` over that word and its ``group`` ID."""

    word: np.ndarray
    mask: np.ndarray
    group: np.ndarray

    def where(self, condition: np.ndarray) -> "Parts":
        """Filter the parts by a boolean array."""
        (indices,) = condition.nonzero()
        return (
            self
            if len(indices) == len(condition)
            else Parts(*(_take_unchecked(field, indices) for field in self))
        )


class WordPack:
    """A pack aligned to bitset words, shared by all trees.

    Attributes:
        runs: The bitmasks covering each run.
        ends: Bounds per run and source column: (min bin, max bin) if numeric, or (slot, slot + 1) if categorical.
    """

    def __init__(self, pack: Pack):
        self.pack = pack
        self.n_rows = pack.numbers.shape[1]
        self._bins = np.pad(pack.numbers, [(0, 0), (0, -self.n_rows % _WORD)]).reshape(
            -1, _WORD
        )
        part_starts = np.union1d(pack.starts, np.arange(0, self.n_rows, _WORD))
        n_unused = (_WORD - np.diff(part_starts, append=self.n_rows)).astype(np.uint64)
        masks = (~np.uint64(0) >> n_unused) << (part_starts % _WORD).astype(np.uint64)
        self.runs = Parts(
            part_starts // _WORD,
            masks,
            np.searchsorted(pack.starts, part_starts, "right") - 1,
        )
        min_bins, max_bins = (
            ufunc.reduceat(pack.numbers, pack.starts, axis=1).T
            for ufunc in (np.minimum, np.maximum)
        )
        bounds = np.hstack([min_bins, pack.slots]), np.hstack(
            [max_bins, pack.slots + 1]
        )
        self.ends = _downcast(np.ascontiguousarray(bounds))

    def bins(self, features: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the bin indices of each word's rows for the corresponding numeric feature in ``features``."""
        return self._bins.take(
            features * (len(self._bins) // N_NUMBERS) + words, axis=0
        )


class Sample:
    """One tree's sample of a pack, tracking which node each row has reached.

    Rows with the same ``run`` and ``node`` form a group, which is routed as a unit until the run straddles a split
    threshold. Groups are split and counted with word-level bit operations. Individual rows are read only to build
    bin histograms.
    """

    def __init__(self, words: WordPack, seed: tuple[int, ...], bootstrap: bool):
        self._copies = np.zeros((math.ceil(words.n_rows / _WORD), _WORD), np.uint8)
        self._copies.ravel()[: words.n_rows] = (
            _bootstrap_counts(words.pack.tickets, seed) if bootstrap else 1
        )
        self._digits = [
            _to_bitmasks(self._copies & (1 << bit))
            for bit in range(int(self._copies.max() | 1).bit_length())
        ]
        in_bag_mask = words.runs.mask & reduce(np.bitwise_or, self._digits).take(
            words.runs.word
        )
        self.words = words
        self.parts = words.runs._replace(mask=in_bag_mask).where(in_bag_mask != 0)
        self.run = np.arange(len(words.pack.starts))
        self.node = np.zeros_like(self.run)

    def sizes(self) -> np.ndarray:
        """Return the bootstrap-weighted row count of each group."""
        (word, mask, group), sizes = self.parts, np.zeros(len(self.run), np.int64)
        popcounts = (
            np.bitwise_count(bit_plane.take(word) & mask).astype(np.int16)
            for bit_plane in self._digits
        )
        np.add.at(
            sizes,
            group,
            sum(n << bit for bit, n in enumerate(popcounts)).astype(np.int64),
        )
        return sizes

    def count_bins(
        self,
        counts: np.ndarray,
        offsets: np.ndarray,
        features: np.ndarray,
        parts: Parts,
    ) -> None:
        """Add weighted bin counts to ``counts`` with a stride of 2. ``offsets`` and ``features`` are per group."""
        features, offsets, step = (
            features.take(parts.group),
            offsets.take(parts.group),
            _ROWS_AT_ONCE // _WORD,
        )
        for batch in (
            slice(start, start + step) for start in range(0, len(offsets), step)
        ):
            rows = np.flatnonzero(
                np.unpackbits(parts.mask[batch].view(np.uint8), bitorder="little").view(
                    bool
                )
            )
            indices = (
                self.words.bins(features[batch], parts.word[batch])
                .take(rows)
                .astype(np.intp)
            )
            indices += indices
            indices += np.repeat(offsets[batch], np.bitwise_count(parts.mask[batch]))
            np.add.at(
                counts,
                indices,
                self._copies.take(parts.word[batch], axis=0)
                .take(rows)
                .astype(np.int64),
            )

    def descend(self, tree: Tree, branches: Branches, is_open: np.ndarray) -> None:
        """Route all groups to their leaves and keep only those in open leaves."""
        parts, leaf_parts = self.parts, []
        while (
            group_needs_split := self._move_groups(
                tree, branches, self._groups_of(parts)
            )
        ).any():
            part_needs_split = group_needs_split.take(parts.group)
            leaf_parts.append(parts.where(~part_needs_split))
            parts = self._divided(
                tree, np.flatnonzero(group_needs_split), parts.where(part_needs_split)
            )

        parts = Parts(*map(np.concatenate, zip(*leaf_parts, parts)))
        parts = parts.where(is_open.take(self.node).take(parts.group))
        open_groups = self._groups_of(parts)
        new_group_ids = np.empty_like(self.run)
        new_group_ids[open_groups] = np.arange(len(open_groups))
        self.parts = parts._replace(group=new_group_ids.take(parts.group))
        self.run, self.node = self.run.take(open_groups), self.node.take(open_groups)

    def _groups_of(self, parts: Parts) -> np.ndarray:
        has_rows = np.zeros(len(self.run), bool)
        has_rows[parts.group] = True
        return np.flatnonzero(has_rows)

    def _move_groups(
        self, tree: Tree, branches: Branches, active: np.ndarray
    ) -> np.ndarray:
        """Route whole groups as deep as possible and return a mask of those whose run straddles a threshold."""
        needs_split = np.zeros(len(self.node), bool)
        bounds = self.words.ends
        groups = active
        nodes = self.node.take(active)
        offsets = self.run.take(active) * bounds.shape[2]
        while len(active):
            for _ in range(_LEVELS_AT_ONCE):
                prev_nodes = nodes
                nodes = branches.step(nodes, bounds, offsets)
                if not (has_moved := nodes != prev_nodes).any():
                    break
            self.node[active], moved_idx = nodes, np.flatnonzero(has_moved)
            active = active.take(moved_idx)
            nodes = nodes.take(moved_idx)
            offsets = offsets.take(moved_idx)
        needs_split[groups] = tree.slot.take(self.node.take(groups)) != LEAF
        return needs_split

    def _divided(self, tree: Tree, groups: np.ndarray, parts: Parts) -> Parts:
        """Split the ``parts`` of ``groups`` at their nodes' thresholds. Rows routed right form new groups."""
        nodes = _take_unchecked(self.node, parts.group)
        bins = self.words.bins(_take_unchecked(tree.slot, nodes), parts.word)
        right = parts.mask & _to_bitmasks(
            bins > _take_unchecked(tree.cut, nodes).astype(bins.dtype)[:, None]
        )
        right_groups = np.empty_like(self.node)
        right_groups[groups] = len(self.node) + np.arange(len(groups))
        self.node[groups] = left = tree.left.take(self.node.take(groups))
        self.node, self.run = np.append(self.node, left + 1), np.append(
            self.run, self.run.take(groups)
        )
        children = (parts.word, parts.mask ^ right, parts.group), (
            parts.word,
            right,
            right_groups.take(parts.group),
        )
        child_parts = Parts(*map(np.concatenate, zip(*children)))
        return child_parts.where(child_parts.mask != 0)


def _to_bitmasks(flags: np.ndarray) -> np.ndarray:
    """Pack each word's flags into a 64-bit mask."""
    return np.packbits(flags, bitorder="little").view("<u8")


class _SlotRanks:
    """Maps a slot to its one-based rank among a node's sampled slots, or 0 if it was not sampled.

    Uses a dense lookup table if it is small enough, and binary search otherwise.
    """

    def __init__(self, drawn: np.ndarray, n_slots: int):
        self._width = n_slots + 1
        self._n_drawn = drawn.shape[1]
        self._table = None
        self._keys = np.arange(len(drawn))[:, None] * self._width + drawn
        if (size := len(drawn) * self._width) <= _MAX_LOOKUP_SIZE:
            self._table = np.zeros(size, np.min_scalar_type(self._n_drawn))
            self._table[self._keys] = np.arange(1, self._n_drawn + 1)

    def of(self, open_idx: np.ndarray, slots: np.ndarray) -> np.ndarray:
        lookup_keys = (open_idx * self._width)[:, None] + slots
        if self._table is not None:
            return self._table.take(lookup_keys)
        indices = np.searchsorted(self._keys.ravel(), lookup_keys)
        return np.where(
            self._keys.take(indices, mode="clip") == lookup_keys,
            indices % self._n_drawn + 1,
            0,
        )


def _bootstrap_counts(sampling_keys: np.ndarray, seed: tuple[int, ...]) -> np.ndarray:
    """Derive bootstrap weights by multiply-shift hashing each row's sampling key, independently of partitioning."""
    multiplier = np.random.SeedSequence(seed).generate_state(1, np.uint64)[
        0
    ] | np.uint64(1)
    weights = np.empty(len(sampling_keys), np.uint8)
    for start in range(0, len(sampling_keys), _ROWS_AT_ONCE):
        hashes = sampling_keys[start : start + _ROWS_AT_ONCE] * multiplier
        hashes >>= np.uint64(48)
        _COPIES.take(
            hashes.view(np.int64),
            out=weights[start : start + _ROWS_AT_ONCE],
            mode="wrap",
        )
    return weights


def _sample_slots(
    seed: tuple[int, ...], n_nodes: int, settings: TreeSettings
) -> np.ndarray:
    """Sample feature slots for each node without replacement, using Floyd's algorithm."""
    n_slots = len(settings.columns)
    rng = np.random.default_rng(seed)
    if settings.n_drawn == n_slots:
        return np.tile(np.arange(n_slots, dtype=np.int32), (n_nodes, 1))
    sampled_slots = np.empty((settings.n_drawn, n_nodes), np.int32)
    for i, max_slot in enumerate(range(n_slots - settings.n_drawn, n_slots)):
        candidates = rng.integers(0, max_slot + 1, n_nodes)
        sampled_slots[i] = np.where(
            (sampled_slots[:i] == candidates).any(axis=0), max_slot, candidates
        )
    return np.sort(np.ascontiguousarray(sampled_slots.T), axis=1)
