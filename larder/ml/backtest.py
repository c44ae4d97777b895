"""Out-of-time backtesting: train a classifier on earlier weeks and evaluate it on later ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from larder.ml.classifiers import Classifier
from larder.ml.prediction import predict
from larder.ml.training import TrainingSet
from larder.operators.features import model_rows
from larder.operators.joins import enrich
from larder.operators.labels import median_threshold, waste_label
from larder.operators.metrics import OUTCOMES, f1, n_outcomes, confusion_counts
from larder.sources.tables import Star

# 80% of the 145 weeks in the dataset.
LAST_TRAINING_WEEK = 116


def weekly_backtest(
    star: Star, classifier: Classifier, last_training_week: int = LAST_TRAINING_WEEK
) -> DataFrame:
    """Return confusion matrix counts and F1 for each week after ``last_training_week``.

    To avoid leakage, the label threshold, preprocessing and classifier are fitted on the training weeks only.
    """
    is_train = col("week") <= last_training_week
    labeled = waste_label(enrich(*star), median_threshold(star.demand.where(is_train)))
    model = TrainingSet.of_all(labeled.where(is_train)).fit(classifier)
    return confusion_counts(
        predict(model, model_rows(labeled.where(~is_train))), ["week"]
    ).select(
        "week",
        n_outcomes().alias("n_rows"),
        (col("tp") + col("fn")).alias("n_high"),
        *OUTCOMES,
        f1()
    )
