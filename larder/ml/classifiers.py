"""Spark ML estimator factories for the three classifier types.

Factories are used instead of estimator instances because hyperparameters depend on the number of training rows,
which varies across folds.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.regression import RandomForestRegressor

from larder.operators.sampling import SEED
from larder.schemas import LABEL

# Trees discretize each numeric feature into at most this many quantile bins.
MAX_BINS = 128

# Beyond this depth, tree size is driven by row count rather than the depth limit. Such forests are trained as several
# independent blocks, because each Spark ML fit is coordinated by a single thread.
_SHALLOW_DEPTH = 12
_DEEP_BLOCKS = 8

# Estimator factory for a whole model or a subset of a forest's trees.
Block = Callable[[], Estimator]


@dataclass(frozen=True)
class Classifier:
    """Training configuration for one model.

    Attributes:
        name: The model's name in reports.
        blocks: Returns the estimator factories for a given training row count. Their probabilities are averaged.
        min_tasks: Minimum number of partitions used to fit a block.
        max_fit_rows: Maximum number of rows to fit on, taken as a stratified sample of the training rows.
            ``None`` uses all rows.
        packable: Whether the estimators use only settings supported when fitting on packed rows.
    """

    name: str
    blocks: Callable[[int], list[Block]]
    min_tasks: int
    max_fit_rows: int | None = None
    packable: bool = False


def logistic_regression(c: float = 1.0, max_iter: int = 1000) -> Classifier:
    """Configure logistic regression minimising ``c * sum(log_loss) + ||w||^2 / 2``, with an unpenalised intercept."""

    def build_blocks(n_rows: int) -> list[Block]:
        # Spark ML averages the loss, so the penalty is divided by the number of rows to match.
        penalty = 1 / (c * n_rows)
        return [
            partial(
                LogisticRegression,
                labelCol=LABEL,
                regParam=penalty,
                standardization=False,
                maxIter=max_iter,
            )
        ]

    return Classifier("Logistic Regression", build_blocks, min_tasks=4, packable=True)


def decision_tree(
    max_depth: int = 10, min_leaf: int = 10, max_bins: int = MAX_BINS, seed: int = SEED
) -> Classifier:
    """Configure a Gini decision tree with up to ``max_bins - 1`` quantile split candidates per numeric feature."""

    def build_blocks(n_rows: int) -> list[Block]:
        return [
            partial(
                DecisionTreeClassifier,
                impurity="gini",
                **_tree_settings(max_depth, min_leaf, max_bins, seed),
            )
        ]

    return Classifier("Decision Tree", build_blocks, min_tasks=8, packable=True)


def random_forest(
    n_trees: int = 100,
    max_depth: int = 30,
    min_leaf: int = 1,
    max_bins: int = MAX_BINS,
    seed: int = SEED,
    smaller_sizes: Sequence[int] = (),
    max_fit_rows: int | None = None,
) -> Classifier:
    """Configure a forest of Gini trees on bootstrap samples. Each split samples sqrt(n) of the n encoded features.

    Args:
        max_depth: Maximum tree depth. Spark ML supports at most 30.
        smaller_sizes: Tree counts at which to force a block boundary, so that the first N trees can also be
            scored as a smaller forest.
        max_fit_rows: Optional cap on training rows, and therefore model size, for forests deeper than 12. Shallower
            forests are bounded by their depth and always use every training row.
    """
    is_deep = max_depth > _SHALLOW_DEPTH
    n_blocks = _DEEP_BLOCKS if is_deep else 1
    boundaries = sorted(
        {
            *smaller_sizes,
            *(n_trees * block // n_blocks for block in range(n_blocks + 1)),
        }
    )

    def build_blocks(n_rows: int) -> list[Block]:
        return [
            partial(
                _deep_block(start) if is_deep else _shallow_block(start),
                numTrees=end - start,
                featureSubsetStrategy="sqrt",
                **_tree_settings(max_depth, min_leaf, max_bins, seed + (start << 32)),
            )
            for start, end in pairwise(boundaries)
        ]

    if is_deep:
        return Classifier(
            "Random Forest",
            build_blocks,
            min_tasks=2,
            max_fit_rows=max_fit_rows,
            packable=True,
        )
    return Classifier("Random Forest", build_blocks, min_tasks=8, packable=True)


def scoring_forest() -> Classifier:
    """Return the depth-limited forest used when a model is needed without a hyperparameter search."""
    return random_forest(n_trees=100, max_depth=10, min_leaf=5)


def untuned_classifiers(
    max_bins: int = MAX_BINS, max_fit_rows: int | None = None
) -> list[Classifier]:
    """Return the three baseline classifiers compared during training."""
    forest = random_forest(max_bins=max_bins, max_fit_rows=max_fit_rows)
    return [logistic_regression(), decision_tree(max_bins=max_bins), forest]


def _tree_settings(max_depth: int, min_leaf: int, max_bins: int, seed: int) -> dict:
    return {
        "labelCol": LABEL,
        "maxDepth": max_depth,
        "minInstancesPerNode": min_leaf,
        "maxBins": max_bins,
        "seed": seed,
        # Cache each row's node id so that the cost per level does not grow with depth. Spark ML truncates the
        # cache's lineage with reliable checkpoints.
        "cacheNodeIds": True,
        "checkpointInterval": 4 if max_depth > _SHALLOW_DEPTH else -1,
    }


def _shallow_block(first_tree: int) -> Block:
    """Return a classification forest factory. Only the first block keeps Spark ML's default output column names."""
    suffix = f"_from_{first_tree}" if first_tree else ""
    output_cols = {
        f"{name}Col": name + suffix
        for name in ("rawPrediction", "probability", "prediction")
    }
    return partial(RandomForestClassifier, impurity="gini", **output_cols)


def _deep_block(first_tree: int) -> Block:
    """Return a factory that fits Gini trees as a regression on the 0/1 label, whose variance is half its Gini impurity.

    The splits are therefore identical, and the prediction is the leaf fraction of label 1 averaged over trees. Spark
    broadcasts a regression forest once per executor, whereas every task would deserialize a classification forest.
    """
    return partial(
        RandomForestRegressor,
        impurity="variance",
        predictionCol=f"share_from_{first_tree}",
    )
