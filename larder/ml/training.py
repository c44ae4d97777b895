"""Fit classifiers and their preprocessing stages on the same training data."""

import logging
import math
import threading
from collections.abc import Sequence
from functools import partial

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.sql import DataFrame

from larder.ml.classifiers import Block, Classifier
from larder.ml.forest import BinnedRows, ForestModel, TreeEstimator, fit_trees
from larder.ml.logistic import MAX_NEWTON_SLOTS, fit_logistic
from larder.ml.prediction import predict
from larder.ml.preprocessing import FEATURES, preprocessing_stages
from larder.operators.encoding import Scaling, one_hot_features
from larder.operators.features import model_rows
from larder.operators.sampling import TICKET, stratified_sample, with_tickets
from larder.runtime.concurrency import map_concurrently
from larder.runtime.scratch import persisted, materialize_parquet
from larder.schemas import LABEL, PROMOTION_FLAGS

logger = logging.getLogger(__name__)

# Fits run concurrently when a single fit would leave cores idle. Concurrency is capped because each fit
# holds a copy of its training data on the cluster and its in-progress model on the driver.
MAX_CONCURRENT_FITS = 8
_QUEUED_TASKS_PER_CORE = 2
_fit_semaphore = threading.BoundedSemaphore(MAX_CONCURRENT_FITS)

# Models store state for every feature vector slot, so the slot count is capped by default to bound model size.
MAX_SLOTS = 1_000_000

# Spark ML estimators start fastest but need far more time and space per row. Larger datasets are fitted on packed rows.
MAX_UNPACKED_ROWS = 100_000

# Trees compute split thresholds for continuous features from a 10,000-row sample, which could miss a category
# below this frequency. Only these rare features are marked as binary, because binary features train more slowly.
_RARE_SHARE = 0.002

# Tree training uses about 2 kB per row, so this gives partitions of about 250 MB.
_MAX_ROWS_PER_TASK = 125_000

# Packed rows use 13 to 40 bytes each. With fewer rows per core, cores are often idle between training passes.
_PACKED_ROWS_PER_TASK = 1_000_000

# Sorting by these columns sends adjacent rows to the same tree nodes, keeping their counters in the CPU cache.
_SIMILAR_ROWS_TOGETHER = (*PROMOTION_FLAGS, "meal_id", "center_id")


class TrainingSet:
    """Training data, with scaling and a category vocabulary fitted only on that data.

    Args:
        df: Usable, labeled rows with their sampling keys (``TICKET``). Read several times, so should be materialized.
        standardize: If False, numeric features are left unscaled. Tree models are unaffected by scaling.
        max_slots: Maximum number of categories, across all columns, to hold on the driver.
    """

    def __init__(
        self, df: DataFrame, standardize: bool = True, max_slots: int = MAX_SLOTS
    ):
        self.spark = df.sparkSession
        self.rows = df
        fit_steps = (lambda: Scaling.fit(df), lambda: one_hot_features(df, max_slots))
        scaling, one_hot_counts = map_concurrently(
            self.spark, lambda step: step(), fit_steps, len(fit_steps)
        )
        if not scaling.n_rows:
            raise ValueError("There are no usable rows to train on.")
        self.n_rows = scaling.n_rows
        self.preprocessing = preprocessing_stages(
            scaling if standardize else None, list(one_hot_counts)
        )

        slot_counts = [self.n_rows] * len(scaling.columns) + list(
            one_hot_counts.values()
        )
        rare_slots = [
            {"idx": slot}
            for slot, n_rows in enumerate(slot_counts)
            if n_rows < _RARE_SHARE * self.n_rows
        ]
        self._n_slots = len(slot_counts)
        self._slot_metadata = {
            "ml_attr": {
                "num_attrs": len(slot_counts),
                "attrs": {"binary": rare_slots} if rare_slots else {},
            }
        }
        self._forests: dict[tuple, list[ForestModel]] = {}
        self._forests_lock = threading.Lock()

    @classmethod
    def of_all(
        cls, labeled: DataFrame, standardize: bool = True, max_slots: int = MAX_SLOTS
    ) -> "TrainingSet":
        """Build a training set from all usable rows of labeled demand, with no holdout."""
        return cls(
            materialize_parquet(
                with_tickets(model_rows(labeled), key="id"), "training-rows"
            ),
            standardize,
            max_slots,
        )

    @property
    def is_large(self) -> bool:
        """Whether the dataset is large enough to use packed rows for classifiers that support them."""
        return self.n_rows > MAX_UNPACKED_ROWS

    @property
    def concurrency(self) -> int:
        """The number of fits to run concurrently for a dataset of this size."""
        return _concurrency(self.rows, self.n_rows)

    def n_fitted(self, classifier: Classifier) -> int:
        """Return the number of rows used to fit this classifier."""
        return min(self.n_rows, classifier.max_fit_rows or self.n_rows)

    def n_tasks(self, classifier: Classifier) -> int:
        """Return the training partition count. It affects random sampling, so it must not depend on the cluster."""
        return max(
            classifier.min_tasks,
            math.ceil(self.n_fitted(classifier) / _MAX_ROWS_PER_TASK),
        )

    def fit(
        self, classifier: Classifier, shared: BinnedRows | None = None
    ) -> PipelineModel:
        """Fit the classifier and return it with the preprocessing stages as one Spark ML pipeline.

        Single trees and deep forests fitted on this set with the same ``shared`` cache pack the rows only once.
        """
        n_fitted = self.n_fitted(classifier)
        logger.info(
            "Fitting %s on %d of %d training rows.",
            classifier.name,
            n_fitted,
            self.n_rows,
        )
        df = (
            self.rows
            if n_fitted == self.n_rows
            else stratified_sample(self.rows, n_fitted)
        )
        is_packed = classifier.packable and self.is_large
        fit_blocks = (
            partial(self._fit_packed, shared=shared) if is_packed else self._fit_vectors
        )
        return PipelineModel(
            [*self.preprocessing, *fit_blocks(classifier, df, n_fitted)]
        )

    def _fit_packed(
        self,
        classifier: Classifier,
        df: DataFrame,
        n_fitted: int,
        shared: BinnedRows | None,
    ) -> list[Model]:
        """Fit the classifier's blocks on packed rows where possible, falling back to per-row feature vectors."""
        preprocessing = PipelineModel(self.preprocessing)
        estimators = [
            make_estimator() for make_estimator in classifier.blocks(n_fitted)
        ]
        if isinstance(estimators[0], RandomForestClassifier) and df is self.rows:
            return self._fit_shallow_forest(preprocessing, estimators)
        if isinstance(estimators[0], TreeEstimator):
            materialized = (
                df if df is self.rows else materialize_parquet(df, "drawn-rows")
            )
            with _fit_semaphore:
                return fit_trees(
                    materialized,
                    n_fitted,
                    preprocessing,
                    estimators,
                    shared if df is self.rows else None,
                )
        if (
            isinstance(estimators[0], LogisticRegression)
            and self._n_slots <= MAX_NEWTON_SLOTS
        ):
            with _fit_semaphore:
                return [
                    fit_logistic(df, n_fitted, preprocessing, estimator)
                    for estimator in estimators
                ]
        return self._fit_vectors(classifier, df, n_fitted)

    def _fit_shallow_forest(
        self, preprocessing: PipelineModel, estimators: Sequence[TreeEstimator]
    ) -> list[Model]:
        """Fit a forest, or prune a cached deeper forest whose other hyperparameters match.

        Pruning is equivalent to refitting because random sampling does not depend on the maximum depth.
        """
        max_depth = estimators[0].getMaxDepth()
        cache_key = tuple(
            (
                estimator.getNumTrees(),
                estimator.getSeed(),
                estimator.getMinInstancesPerNode(),
                estimator.getMaxBins(),
            )
            for estimator in estimators
        )
        with self._forests_lock:
            if (cached_blocks := self._forests.get(cache_key)) and cached_blocks[
                0
            ].getMaxDepth() > max_depth:
                return [block.top(max_depth) for block in cached_blocks]
            with _fit_semaphore:
                self._forests = {
                    cache_key: fit_trees(
                        self.rows, self.n_rows, preprocessing, estimators
                    )
                }
            return self._forests[cache_key]

    def _fit_vectors(
        self, classifier: Classifier, df: DataFrame, n_fitted: int
    ) -> list[Model]:
        """Fit the classifier's blocks as built-in Spark ML models.

        Spark ML samples bootstrap weights by partition and row position. Partitioning and sorting by
        row content keeps the fit deterministic, even when a lost partition is recomputed.
        """
        partitioned = df.repartition(self.n_tasks(classifier), TICKET)
        encoded = (
            PipelineModel(self.preprocessing)
            .transform(
                partitioned.sortWithinPartitions(*_SIMILAR_ROWS_TOGETHER, TICKET, "id")
            )
            .select(FEATURES, LABEL)
            .withMetadata(FEATURES, self._slot_metadata)
        )

        def fit_block(make_estimator: Block) -> Model:
            with _fit_semaphore:
                return make_estimator().fit(encoded)

        concurrency = _fit_parallelism(df, math.ceil(n_fitted / _MAX_ROWS_PER_TASK))
        with persisted(encoded):
            return map_concurrently(
                self.spark, fit_block, classifier.blocks(n_fitted), concurrency
            )

    def fit_predict(
        self, classifier: Classifier, df: DataFrame, shared: BinnedRows | None = None
    ) -> DataFrame:
        """Fit the classifier, then score ``df`` in one pass without a shuffle."""
        return predict(self.fit(classifier, shared), df)


def _concurrency(df: DataFrame, n_rows: int) -> int:
    rows_per_task = (
        _PACKED_ROWS_PER_TASK if n_rows > MAX_UNPACKED_ROWS else _MAX_ROWS_PER_TASK
    )
    return _fit_parallelism(df, math.ceil(n_rows / rows_per_task))


def _fit_parallelism(df: DataFrame, tasks_per_fit: int) -> int:
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return min(
        math.ceil(_QUEUED_TASKS_PER_CORE * n_cores / tasks_per_fit), MAX_CONCURRENT_FITS
    )


def fit_pipelines(
    train: TrainingSet, classifiers: Sequence[Classifier]
) -> dict[str, PipelineModel]:
    """Fit several classifiers with the same data and preprocessing, and return the pipelines keyed by name."""
    with BinnedRows() as shared:
        models = map_concurrently(
            train.spark,
            partial(train.fit, shared=shared),
            classifiers,
            train.concurrency,
        )
    return {classifier.name: model for classifier, model in zip(classifiers, models)}
