"""Binary classification metrics. Class 1 (high waste) is the positive class.

``confusion_counts`` aggregates predictions into four counts per group. All other metrics are
derived from those counts, so the predictions are scanned only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    stddev_pop,
    struct,
)

from larder.functions.numeric import ratio, round_half_even, rounded_ratio
from larder.functions.waste import CLASS_NAMES
from larder.schemas import LABEL

# The (actual, predicted) labels of each confusion matrix cell.
OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
REPORT_DIGITS = 4


def confusion_counts(
    predictions: DataFrame,
    by: Sequence[str] = (),
    actual: str = LABEL,
    predicted: str = "prediction",
) -> DataFrame:
    """Count true and false positives and negatives per group, as ``tp``, ``fp``, ``fn`` and ``tn``."""
    return predictions.groupBy(*by).agg(
        *(
            count_if(
                (col(actual) == actual_label) & (col(predicted) == predicted_label)
            ).alias(name)
            for name, (actual_label, predicted_label) in OUTCOMES.items()
        )
    )


def n_outcomes() -> Column:
    """Return the total number of predictions in a row of confusion counts."""
    return col("tp") + col("fp") + col("fn") + col("tn")


def _metric_ratio(numerator: Column, denominator: Column, digits: int | None) -> Column:
    return (
        ratio(numerator, denominator)
        if digits is None
        else rounded_ratio(numerator, denominator, digits)
    )


def accuracy(digits: int | None = None) -> Column:
    """Return the fraction of predictions that are correct."""
    return _metric_ratio(col("tp") + col("tn"), n_outcomes(), digits).alias("accuracy")


def precision(digits: int | None = None) -> Column:
    """Return the fraction of positive predictions that are correct, or 0 if there are none."""
    return _metric_ratio(col("tp"), col("tp") + col("fp"), digits).alias(
        "precision_score"
    )


def recall(digits: int | None = None) -> Column:
    """Return the fraction of actual positives predicted as positive, or 0 if there are none."""
    return _metric_ratio(col("tp"), col("tp") + col("fn"), digits).alias("recall_score")


def f1(digits: int | None = None) -> Column:
    """Return the harmonic mean of precision and recall for the positive class, or 0 if undefined."""
    return _metric_ratio(
        2 * col("tp"), 2 * col("tp") + col("fp") + col("fn"), digits
    ).alias("f1_score")


def compare_models(
    counts: DataFrame, by: Sequence[str], digits: int | None = REPORT_DIGITS
) -> DataFrame:
    """Compute ``n_scores``, accuracy, precision, recall and F1 for each row of confusion counts."""
    metrics = (metric_fn(digits) for metric_fn in (accuracy, precision, recall, f1))
    return counts.select(*by, n_outcomes().alias("n_scores"), *metrics)


def confusion_matrix(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return all four ``(actual, predicted)`` cells per group, with ``n_rows`` and the actual class total."""
    n_actual = (col("fp") + col("tn"), col("tp") + col("fn"))
    cells = [
        struct(
            lit(actual_label).alias("actual"),
            lit(predicted_label).alias("predicted"),
            col(name).alias("n_rows"),
            n_actual[actual_label].alias("n_actual"),
        )
        for name, (actual_label, predicted_label) in OUTCOMES.items()
    ]
    return counts.select(*by, inline(array(*cells)))


def classification_report(
    counts: DataFrame, by: Sequence[str] = (), class_names: Sequence[str] = CLASS_NAMES
) -> DataFrame:
    """Return five rows per group: both classes, accuracy (in ``f1_score``), and macro and weighted averages."""
    tp, fp, fn, tn = (col(name) for name in OUTCOMES)
    n_low = tn + fp
    n_high = tp + fn
    total = n_outcomes()

    def compute_class_scores(
        true_positives: Column, false_positives: Column, false_negatives: Column
    ) -> list[Column]:
        return [
            ratio(true_positives, true_positives + false_positives),
            ratio(true_positives, true_positives + false_negatives),
            ratio(
                2 * true_positives,
                2 * true_positives + false_positives + false_negatives,
            ),
        ]

    def build_row(name: str, scores: Sequence[Column], support: Column) -> Column:
        metric_names = ("precision_score", "recall_score", "f1_score")
        metric_cols = (
            score.cast("double").alias(metric_name)
            for score, metric_name in zip(scores, metric_names)
        )
        return struct(
            lit(name).alias("report_row"), *metric_cols, support.alias("support")
        )

    low_scores = compute_class_scores(tn, fn, fp)
    high_scores = compute_class_scores(tp, fp, fn)
    report_rows = [
        build_row(class_names[0], low_scores, n_low),
        build_row(class_names[1], high_scores, n_high),
        build_row("accuracy", [lit(None), lit(None), ratio(tp + tn, total)], total),
        build_row(
            "macro avg", [(a + b) / 2 for a, b in zip(low_scores, high_scores)], total
        ),
        build_row(
            "weighted avg",
            [
                ratio(a * n_low + b * n_high, total)
                for a, b in zip(low_scores, high_scores)
            ],
            total,
        ),
    ]
    return counts.select(*by, inline(array(*report_rows)))


def cv_summary(fold_scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the rounded, unweighted mean and population standard deviation of fold F1 scores per group."""
    return fold_scores.groupBy(*by).agg(
        count("*").alias("n_folds"),
        round_half_even(avg("f1_score"), REPORT_DIGITS).alias("f1_mean"),
        round_half_even(stddev_pop("f1_score"), REPORT_DIGITS).alias("f1_std"),
    )
