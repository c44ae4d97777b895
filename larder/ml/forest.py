"""Train decision trees and random forests with Gini impurity on large training sets.

Spark ML stores one integer per row and feature, plus two per row and tree, and scans every sampled feature of every
row. Here a row takes 13 bytes regardless of the number of features and trees, and categories are counted once per run
(consecutive rows with the same label and categorical values).
"""

import math
import threading
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.linalg import DenseVector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from larder.ml.array_model import ArrayModel, Arrays
from larder.ml.gini import (
    LEAF,
    Level,
    Sample,
    Sapling,
    Tree,
    TreeSettings,
    WordPack,
    gini_decrease,
)
from larder.ml.packing import (
    N_NUMBERS,
    NUMBER_COLUMNS,
    Encoder,
    Pack,
    packed,
    get_vocabulary,
)
from larder.ml.preprocessing import get_slots
from larder.ml.voting import compile_trees, mean_leaf_probability
from larder.operators.sampling import TICKET
from larder.runtime.small_data import BROADCAST_ROW_LIMIT, fits_broadcast
from larder.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES

TreeEstimator = DecisionTreeClassifier | RandomForestClassifier | RandomForestRegressor

# Worst-case size of a packed row, reached when its run has length 1.
_MAX_ROW_BYTES = 70

# As in Spark ML, split thresholds are quantiles of a sample of this many rows, or max_bins**2 rows if that is larger.
_MIN_QUANTILE_ROWS = 10_000

# An open node's histogram takes about 1 KB in the task that aggregates it.
_OPEN_NODES_PER_TASK = 100_000

# At every level, a task pays a fixed cost to set up each tree and emit its histogram. Coalesce shuffle partitions so
# that this overhead is amortised over several million rows.
_SHARES_PER_TASK = 4


class ForestModel(ArrayModel):
    """Averages the leaf probability of label 1 over one or more trees. Mirrors Spark ML's forest model accessors."""

    @classmethod
    def of(
        cls,
        trees: Sequence[Tree],
        settings: TreeSettings,
        vocabulary: list[str],
        cuts: Sequence[np.ndarray],
    ) -> "ForestModel":
        """Build a model from trained trees."""
        arrays = _trees_to_arrays(trees, settings.columns)
        thresholds = [edges.tolist() for edges in cuts]
        return cls(
            {
                "max_depth": settings.max_depth,
                "vocabulary": vocabulary,
                "cuts": thresholds,
            },
            arrays,
        )

    def top(self, max_depth: int) -> "ForestModel":
        """Return the classification forest truncated to ``max_depth``, equivalent to refitting with that limit."""
        arrays = _trees_to_arrays(
            [tree.top(max_depth).pruned() for tree in _arrays_to_trees(self.arrays)],
            self.arrays["columns"],
        )
        return ForestModel(self.settings | {"max_depth": max_depth}, arrays)

    @property
    def getNumTrees(self) -> int:
        return len(self.arrays["roots"]) - 1

    def getMaxDepth(self) -> int:
        return self.settings["max_depth"]

    @property
    def featureImportances(self) -> DenseVector:
        importances = np.zeros(len(self.arrays["columns"]))
        for tree in _arrays_to_trees(self.arrays):
            if len(split_nodes := np.flatnonzero(tree.slot != LEAF)):
                gain = gini_decrease(
                    tree.counts[tree.left[split_nodes]],
                    tree.counts[tree.left[split_nodes] + 1],
                )
                np.add.at(importances, tree.slot[split_nodes], gain / gain.sum())
        return DenseVector(importances / (importances.sum() or 1))

    def nodes(self) -> Iterator[tuple[int, int | None, float | None, int, int]]:
        """Yield (node ID, feature slot, threshold, row count, positive count) for each node of a single-tree model.

        Node k has children 2k and 2k + 1.
        """
        (tree,) = _arrays_to_trees(self.arrays)
        stack = [(1, 0)]
        while stack:
            node_id, node = stack.pop()
            slot = threshold = None
            if tree.slot[node] != LEAF:
                slot = int(tree.slot[node])
                threshold = (
                    self.settings["cuts"][slot][tree.cut[node]]
                    if slot < N_NUMBERS
                    else 0.5
                )
                stack += [
                    (2 * node_id, tree.left[node]),
                    (2 * node_id + 1, tree.left[node] + 1),
                ]
            yield node_id, slot, threshold, int(tree.counts[node].sum()), int(
                tree.counts[node, 1]
            )

    def scoring_form(self) -> Mapping:
        return compile_trees(_arrays_to_trees(self.arrays), self.arrays["columns"])

    @staticmethod
    def probabilities(
        settings: dict, compiled_trees: Mapping, inputs: Sequence[pa.Array]
    ) -> np.ndarray:
        return mean_leaf_probability(
            *Encoder(settings["vocabulary"], settings["cuts"]).encode(inputs),
            **compiled_trees,
        )


def _trees_to_arrays(trees: Sequence[Tree], columns: np.ndarray) -> Arrays:
    arrays = dict(zip(Tree._fields, map(np.concatenate, zip(*trees))))
    return arrays | {
        "columns": columns,
        "roots": np.cumsum([0, *(len(tree.slot) for tree in trees)]),
    }


def _arrays_to_trees(arrays: Arrays) -> list[Tree]:
    return [
        Tree(*(arrays[name][start:end] for name in Tree._fields))
        for start, end in pairwise(arrays["roots"])
    ]


class BinnedRows(ExitStack):
    """Cache of one training set's split thresholds and packs, populated by the first fit and released on ``close``."""

    def __init__(self, keep_tickets: bool = True):
        super().__init__()
        self._keep_tickets = keep_tickets
        self._lock = threading.Lock()
        self._by_max_bins = {}

    def get(
        self, rows: DataFrame, n_rows: int, preprocessing: PipelineModel, max_bins: int
    ) -> tuple[list[np.ndarray], RDD]:
        """Return the split thresholds and packs for ``max_bins``, computing them on a cache miss."""
        with self._lock:
            if max_bins not in self._by_max_bins:
                cuts = _cut_points(rows, n_rows, preprocessing, max_bins)
                packs = packed(
                    rows,
                    n_rows,
                    preprocessing,
                    cuts,
                    self._keep_tickets,
                    max_joined=_SHARES_PER_TASK,
                )
                self._by_max_bins[max_bins] = cuts, self.enter_context(packs)
                self.callback(self._by_max_bins.pop, max_bins)
            return self._by_max_bins[max_bins]


def fit_trees(
    rows: DataFrame,
    n_rows: int,
    preprocessing: PipelineModel,
    estimators: Sequence[TreeEstimator],
    shared: BinnedRows | None = None,
) -> list[ForestModel]:
    """Fit one model per estimator. The estimators may differ only in seed and number of trees.

    Counts are integers and all sampling is determined by the seeds and per-row sampling keys (``TICKET``), so results
    do not depend on the cluster. Pass the same ``shared`` cache to fits with the same rows and preprocessing to pack
    the rows only once.
    """
    first = estimators[0]
    source_columns = NUMERIC_FEATURES + CATEGORICAL_FEATURES
    is_forest = not isinstance(first, DecisionTreeClassifier)
    tree_counts = [
        estimator.getNumTrees() if is_forest else 1 for estimator in estimators
    ]
    columns = np.array(
        [source_columns.index(slot.column_name) for slot in get_slots(preprocessing)]
    )
    grow_trees = (
        _grow_by_tree
        if fits_broadcast(n_rows, n_rows * _MAX_ROW_BYTES)
        else _grow_by_level
    )
    with BinnedRows(keep_tickets=sum(tree_counts) > 1) as local_cache:
        cuts, packs = (shared or local_cache).get(
            rows, n_rows, preprocessing, first.getMaxBins()
        )
        settings = TreeSettings(
            columns,
            n_bins=max(map(len, cuts)) + 1,
            n_drawn=math.ceil(math.sqrt(len(columns))) if is_forest else len(columns),
            max_depth=first.getMaxDepth(),
            min_leaf=first.getMinInstancesPerNode(),
            bootstrap=sum(tree_counts) > 1,
        )
        saplings = [
            Sapling.planted(
                (tree_id, *divmod(estimator.getSeed() % 2**64, 2**32)), settings
            )
            for estimator, n_trees in zip(estimators, tree_counts)
            for tree_id in range(n_trees)
        ]
        trees = iter(grow_trees(packs, saplings, settings))
    if not isinstance(first, RandomForestRegressor):
        trees = map(Tree.pruned, trees)
    vocabulary = get_vocabulary(preprocessing)
    return [
        ForestModel.of(list(islice(trees, n_trees)), settings, vocabulary, cuts)
        for n_trees in tree_counts
    ]


def _cut_points(
    rows: DataFrame, n_rows: int, preprocessing: PipelineModel, max_bins: int
) -> list[np.ndarray]:
    """Compute up to ``max_bins - 1`` split thresholds per numeric feature, each midway between two sampled values."""
    sample_size = min(max(max_bins**2, _MIN_QUANTILE_ROWS), BROADCAST_ROW_LIMIT)
    sample_df = rows.where(pmod(xxhash64(TICKET), lit(n_rows)) < sample_size)
    cuts = []
    for column in (
        preprocessing.stages[0]
        .transform(sample_df)
        .select(*NUMBER_COLUMNS)
        .toArrow()
        .columns
    ):
        values, counts = np.unique(column.to_numpy(), return_counts=True)
        thresholds = values[:-1] / 2 + values[1:] / 2
        if len(thresholds) >= max_bins:
            ranks = np.arange(1, max_bins) * counts.sum() / max_bins
            nearest = np.searchsorted(np.cumsum(counts) - counts / 2, ranks) - 1
            thresholds = np.unique(thresholds.take(nearest, mode="clip"))
        cuts.append(thresholds)
    return cuts


def _grow_by_level(
    packs: RDD, saplings: list[Sapling], settings: TreeSettings
) -> list[Tree]:
    """Grow all trees breadth-first, sharing one pass over the data per level."""
    forest = dict(enumerate(saplings))
    while active_trees := {
        tree_id: state for tree_id, state in forest.items() if len(state.open)
    }:
        forest.update(_next_level(packs, active_trees, settings))
    return [state.tree for state in forest.values()]


def _next_level(
    packs: RDD, saplings: dict[int, Sapling], settings: TreeSettings
) -> dict[int, Sapling]:
    """Grow each tree by one level.

    Histograms are computed per partition, and their non-zero counts are shuffled and summed by tree. Only the new
    splits are collected to the driver.
    """
    bc_states = packs.context.broadcast(
        {tree_id: state.outline().plain() for tree_id, state in saplings.items()}
    )

    def build_histograms(partition: Iterable[tuple]) -> Iterator[tuple[int, tuple]]:
        word_packs = _to_word_packs(partition)
        for tree_id, serialised in bc_states.value.items():
            state = Sapling.from_plain(serialised)
            counts = state.tally(
                (Sample(pack, state.seed, settings.bootstrap) for pack in word_packs),
                settings,
            )
            mask = counts != 0
            yield tree_id, (
                len(counts),
                np.packbits(mask),
                counts[mask].astype(np.min_scalar_type(counts.max())),
            )

    def find_best_splits(
        histograms: Iterable[tuple[int, tuple]],
    ) -> Iterator[tuple[int, tuple]]:
        totals = {}
        for tree_id, (size, mask, counts) in histograms:
            if tree_id not in totals:
                totals[tree_id] = np.zeros(size, np.int64)
            totals[tree_id][
                np.flatnonzero(np.unpackbits(mask).view(bool))
            ] += counts.astype(np.int64)
        for tree_id, counts in totals.items():
            yield tree_id, tuple(
                Sapling.from_plain(bc_states.value[tree_id]).next_level(
                    counts, settings
                )
            )

    n_open = sum(len(state.open) for state in saplings.values())
    n_tasks = min(
        len(saplings),
        max(packs.context.defaultParallelism, n_open // _OPEN_NODES_PER_TASK),
    )
    levels_rdd = (
        packs.mapPartitions(build_histograms)
        .partitionBy(n_tasks)
        .mapPartitions(find_best_splits)
    )
    try:
        return {
            tree_id: saplings[tree_id].grown(Level(*fields))
            for tree_id, fields in levels_rdd.collect()
        }
    finally:
        bc_states.destroy()


def _grow_by_tree(
    packs: RDD, saplings: list[Sapling], settings: TreeSettings
) -> list[Tree]:
    """Broadcast a small training set and grow each tree within a single task.

    Produces the same trees as ``_grow_by_level`` without a shuffle per level.
    """
    sc = packs.context
    bc_packs = sc.broadcast(packs.collect())

    def grow_trees(partition: Iterable[tuple]) -> Iterator[tuple]:
        word_packs = _to_word_packs(bc_packs.value)
        for state in map(Sapling.from_plain, partition):
            samples = [
                Sample(pack, state.seed, settings.bootstrap) for pack in word_packs
            ]
            while len(state.open):
                state = state.grown(
                    state.next_level(state.tally(samples, settings), settings)
                )
            yield tuple(state.tree)

    n_tasks = min(len(saplings), 2 * sc.defaultParallelism)
    trees_rdd = sc.parallelize(
        [state.plain() for state in saplings], n_tasks
    ).mapPartitions(grow_trees)
    try:
        return [Tree(*fields) for fields in trees_rdd.collect()]
    finally:
        bc_packs.destroy()


def _to_word_packs(packs: Iterable[tuple]) -> list[WordPack]:
    return [WordPack(Pack(*fields)) for fields in packs]
