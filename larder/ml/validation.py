"""Holdout evaluation and cross-validation for classifiers."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import ExitStack
from itertools import chain, count, product
from typing import TypeVar

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_sort, col, collect_list, lit, struct

from larder.ml.classifiers import Classifier
from larder.ml.forest import BinnedRows
from larder.ml.prediction import predict
from larder.ml.training import MAX_CONCURRENT_FITS, MAX_SLOTS, TrainingSet
from larder.operators.features import model_rows
from larder.operators.metrics import (
    REPORT_DIGITS,
    compare_models,
    cv_summary,
    f1,
    confusion_counts,
)
from larder.operators.sampling import N_FOLDS, SEED, TEST_SIZE, assign_stratified_folds
from larder.runtime.concurrency import map_concurrently
from larder.runtime.small_data import create_local_dataframe

Result = TypeVar("Result")

# Sentinel fold value that selects the holdout set.
HOLDOUT_FOLD = None

_OUTCOMES_SCHEMA = "model_name string, fold int, tp long, fp long, fn long, tn long"


class Split:
    """Usable rows split into a holdout set and cross-validation folds of the training data.

    Args:
        df: The materialized output of ``assign_stratified_folds``.
        max_slots: Passed to each ``TrainingSet``.
    """

    def __init__(
        self, df: DataFrame, n_folds: int = N_FOLDS, max_slots: int = MAX_SLOTS
    ):
        self.spark = df.sparkSession
        self.rows = df
        self.folds = range(n_folds)
        self._max_slots = max_slots
        self._training_sets: dict[int | None, TrainingSet] = {}

    @classmethod
    def of(
        cls,
        labeled: DataFrame,
        test_size: float = TEST_SIZE,
        n_folds: int = N_FOLDS,
        seed: int = SEED,
        max_slots: int = MAX_SLOTS,
    ) -> "Split":
        """Create a stratified split from the usable rows of labeled demand."""
        df = assign_stratified_folds(
            model_rows(labeled), k=n_folds, test_size=test_size, seed=seed
        )
        return cls(df, n_folds, max_slots)

    def test_rows(self, fold: int | None = HOLDOUT_FOLD) -> DataFrame:
        """Return the rows in ``fold``, or the holdout set by default."""
        return self.rows.where(col("fold").eqNullSafe(fold))

    def training_set(self, fold: int | None = HOLDOUT_FOLD) -> TrainingSet:
        """Return the training set excluding ``fold``, or all training rows by default.

        The result is cached, so preprocessing is fitted only once per fold.
        """
        if fold not in self._training_sets:
            is_training = col("fold").isNotNull() & ~col("fold").eqNullSafe(fold)
            self._training_sets[fold] = TrainingSet(
                self.rows.where(is_training), max_slots=self._max_slots
            )
        return self._training_sets[fold]

    def training_sets(self, folds: Iterable[int | None]) -> list[TrainingSet]:
        """Build the ``training_set`` for each fold concurrently. The folds must be distinct."""
        return map_concurrently(
            self.spark, self.training_set, folds, MAX_CONCURRENT_FITS
        )

    def run_fits(
        self,
        fit_fn: Callable[..., Result],
        trials: Sequence[tuple],
        sequential: bool = False,
    ) -> list[Result]:
        """Call ``fit_fn(fold, *params)`` for each trial tuple, concurrently as cluster capacity allows.

        Preprocessing is fitted first so that trials on the same fold share it. With ``sequential``, trials on
        a large fold run in order so that each can reuse the forest cached by the previous trial.
        """
        training_sets = self.training_sets({fold for fold, *_ in trials})
        concurrency = min((train.concurrency for train in training_sets), default=1)
        queues = defaultdict(list)
        for index, (fold, *_) in enumerate(trials):
            queues[
                fold, None if sequential and self.training_set(fold).is_large else index
            ].append(index)

        def run_queue(trial_indexes: list[int]) -> list[tuple[int, Result]]:
            return [(index, fit_fn(*trials[index])) for index in trial_indexes]

        results = dict(
            chain.from_iterable(
                map_concurrently(self.spark, run_queue, queues.values(), concurrency)
            )
        )
        return [results[index] for index in range(len(trials))]


def holdout_predictions(split: Split, classifier: Classifier) -> DataFrame:
    """Fit on the training set and score every row. ``is_test`` flags the holdout rows."""
    predictions = split.training_set().fit_predict(classifier, split.rows)
    return predictions.withColumn("is_test", col("fold").isNull())


def holdout_outcomes(split: Split, classifiers: Sequence[Classifier]) -> DataFrame:
    """Return confusion matrix counts on the holdout set per ``model_name``."""
    return _evaluate_folds(split, classifiers, [HOLDOUT_FOLD]).drop("fold")


def cross_validate(split: Split, classifiers: Sequence[Classifier]) -> DataFrame:
    """Return confusion matrix counts and ``f1_score`` per ``model_name`` and ``fold``, training on the other folds."""
    return _evaluate_folds(split, classifiers, split.folds).select("*", f1())


def holdout_scores(
    split: Split, counts: DataFrame, digits: int | None = REPORT_DIGITS
) -> DataFrame:
    """Return ``n_train``, ``n_test``, accuracy, precision, recall and F1 per ``model_name``.

    ``counts`` holds the confusion matrix counts on the holdout set.
    """
    scores = compare_models(counts, ["model_name"], digits).withColumnRenamed(
        "n_scores", "n_test"
    )
    n_train = lit(split.training_set().n_rows).cast("long").alias("n_train")
    return scores.select("model_name", n_train, *scores.columns[1:])


def scorecard(split: Split, classifiers: Sequence[Classifier]) -> DataFrame:
    """Return each classifier's ``holdout_scores`` with its per-fold F1 scores and their mean and standard deviation."""
    counts = _evaluate_folds(split, classifiers, [HOLDOUT_FOLD, *split.folds])
    fold_scores = counts.where(col("fold").isNotNull()).select(
        "model_name", "fold", f1()
    )
    fold_f1 = array_sort(collect_list(struct("fold", "f1_score")))["f1_score"].alias(
        "fold_f1"
    )
    summary = cv_summary(fold_scores, ["model_name"]).select(
        "model_name",
        col("f1_mean").alias("cv_f1_mean"),
        col("f1_std").alias("cv_f1_std"),
    )
    return (
        holdout_scores(split, counts.where(col("fold").isNull()))
        .join(fold_scores.groupBy("model_name").agg(fold_f1), "model_name")
        .join(summary, "model_name")
    )


def fitted_outcomes(split: Split, models: Mapping[str, PipelineModel]) -> DataFrame:
    """Compute ``holdout_outcomes`` for models already fitted on the training set, keyed by name."""

    def evaluate(name: str) -> tuple:
        return (
            name,
            HOLDOUT_FOLD,
            *confusion_counts(predict(models[name], split.test_rows())).first(),
        )

    rows = map_concurrently(split.spark, evaluate, models, MAX_CONCURRENT_FITS)
    return create_local_dataframe(split.spark, rows, _OUTCOMES_SCHEMA).drop("fold")


def _evaluate_folds(
    split: Split, classifiers: Sequence[Classifier], folds: Sequence[int | None]
) -> DataFrame:
    binned_by_fold = {fold: BinnedRows() for fold in folds}
    fit_counters = {fold: count(1) for fold in folds}

    def evaluate(fold: int | None, classifier: Classifier) -> tuple:
        predictions = split.training_set(fold).fit_predict(
            classifier, split.test_rows(fold), binned_by_fold[fold]
        )
        if next(fit_counters[fold]) == len(classifiers):
            binned_by_fold[fold].close()
        return classifier.name, fold, *confusion_counts(predictions).first()

    with ExitStack() as cleanup:
        for binned in binned_by_fold.values():
            cleanup.enter_context(binned)
        rows = split.run_fits(evaluate, list(product(folds, classifiers)))
    return create_local_dataframe(split.spark, rows, _OUTCOMES_SCHEMA)
