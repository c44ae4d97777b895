"""Measure feature drift between incoming requests and a model's training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, try_divide

from larder.functions.numeric import is_finite
from larder.operators.encoding import Scaling, value_counts
from larder.operators.features import with_discount
from larder.operators.profiling import aggregate_per_column
from larder.runtime.scratch import materialize_checkpoint
from larder.runtime.small_data import broadcast_if_small, create_local_dataframe
from larder.schemas import CATEGORICAL_FEATURES


def unseen_values(requests: DataFrame, train: DataFrame) -> DataFrame:
    """Return categorical values present in requests but not in the training data. Models encode them as zeros."""
    distinct_requests = requests.select(
        "request_id", "submitted_at", *CATEGORICAL_FEATURES
    ).distinct()
    request_counts = value_counts(
        distinct_requests, CATEGORICAL_FEATURES, earliest=["submitted_at"]
    )
    train_counts = value_counts(train, CATEGORICAL_FEATURES)
    unseen = request_counts.join(train_counts, ["column_name", "value"], "left_anti")
    return unseen.toDF("column_name", "unseen_value", "n_requests", "first_seen")


def feature_drift(requests: DataFrame, train: DataFrame) -> DataFrame:
    """Return one row per feature with its ``kind``, the number of requests with a value, and its ``drift``.

    Numeric drift is the mean shift in training standard deviations. Categorical drift is the total
    variation distance, from 0 to 1. Drift is null if either dataset has no values for the feature.
    """
    numeric = _mean_shifts(requests, train).withColumn("kind", lit("numeric"))
    categorical = _variation_distances(requests, train).withColumn(
        "kind", lit("categorical")
    )
    return numeric.unionByName(categorical).select(
        col("column_name").alias("feature"), "kind", "n_requests", "drift"
    )


def _mean_shifts(requests: DataFrame, train: DataFrame) -> DataFrame:
    scaling = Scaling.fit(train)
    distinct_requests = (
        with_discount(requests).select("request_id", *scaling.columns).distinct()
    )
    aggregates = {
        name: {
            "n_requests": count_if(is_finite(col(name))),
            "drift": avg(scaling.z_score(name)),
        }
        for name in scaling.columns
    }
    return aggregate_per_column(distinct_requests, aggregates)


def _variation_distances(requests: DataFrame, train: DataFrame) -> DataFrame:
    """Compute the total variation distance for each categorical feature.

    Request values are free text with unbounded cardinality, so totals use a join instead of a window function.
    """
    distinct_requests = requests.select("request_id", *CATEGORICAL_FEATURES).distinct()
    request_counts = value_counts(
        distinct_requests, CATEGORICAL_FEATURES
    ).withColumnRenamed("n_rows", "requested")
    train_counts = value_counts(train, CATEGORICAL_FEATURES).withColumnRenamed(
        "n_rows", "trained"
    )
    counts = materialize_checkpoint(
        request_counts.join(train_counts, ["column_name", "value"], "full")
        .drop("value")
        .fillna(0)
    )

    totals = counts.groupBy("column_name").agg(
        F.sum("requested").alias("all_requested"), F.sum("trained").alias("all_trained")
    )
    frequency_diff = F.abs(
        try_divide("requested", "all_requested") - try_divide("trained", "all_trained")
    )
    distances = (
        counts.join(
            broadcast_if_small(totals, len(CATEGORICAL_FEATURES)), "column_name"
        )
        .groupBy("column_name")
        .agg(
            F.sum("requested").alias("n_requests"),
            (F.sum(frequency_diff) / 2).alias("drift"),
        )
    )
    features = create_local_dataframe(
        requests.sparkSession, zip(CATEGORICAL_FEATURES), "column_name string"
    )
    return features.join(distances, "column_name", "left").fillna({"n_requests": 0})
