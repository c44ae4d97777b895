"""Model evaluation from logged predictions and actual outcomes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    posexplode,
    rint,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from larder.functions.waste import predicted_class
from larder.operators.joins import enrich
from larder.operators.metrics import (
    OUTCOMES,
    compare_models,
    f1,
    confusion_counts,
    precision,
    recall,
)
from larder.operators.versions import latest_per_key, sum_per_key

SEGMENT_COLUMNS = ("cuisine", "category", "center_type", "center_id")


def has_valid_probability() -> Column:
    """Return whether the logged value is a probability, rather than null, NaN, an error code or a percentage."""
    return col("logged_p").between(0, 1)


def is_evaluable() -> Column:
    """Return whether an entry has both a valid probability and a reported outcome."""
    return has_valid_probability() & col("actual").isin(0, 1)


def logged_prediction() -> Column:
    """Return the predicted class for the logged probability."""
    return predicted_class(col("logged_p")).alias("prediction")


def get_evaluable_scores(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Return deduplicated evaluable entries. Only ``score_id``, ``actual`` and the given columns are shuffled."""
    return log.where(is_evaluable()).select("score_id", "actual", *columns).distinct()


def get_logged_probabilities(log: DataFrame, *columns: str) -> DataFrame:
    """Return ``score_id``, the given columns and ``p_high`` for deduplicated entries with a valid probability."""
    entries = log.where(has_valid_probability())
    return entries.select(
        "score_id", *columns, col("logged_p").alias("p_high")
    ).distinct()


def count_logged_outcomes(log: DataFrame, *by: str) -> DataFrame:
    """Compute confusion matrix counts per group from the evaluable entries."""
    return confusion_counts(
        get_evaluable_scores(log, *by, logged_prediction()), by, actual="actual"
    )


def metrics_by_segment(
    log: DataFrame, meals: DataFrame, centers: DataFrame
) -> DataFrame:
    """Compute each model's metrics by cuisine, category, centre type and centre. Null is its own segment.

    The log is pre-aggregated to counts per meal and centre before the join and unpivot.
    """
    counts = enrich(
        count_logged_outcomes(log, "model_name", "center_id", "meal_id"), meals, centers
    )
    segments = counts.withColumn("center_id", col("center_id").cast("string")).unpivot(
        ["model_name", *OUTCOMES], list(SEGMENT_COLUMNS), "segment_kind", "segment"
    )
    keys = ["model_name", "segment_kind", "segment"]
    return compare_models(sum_per_key(segments, keys), keys, digits=None)


def cutoff_sweep(log: DataFrame) -> DataFrame:
    """Compute each model's confusion counts and metrics at every whole-percent cutoff, and flag the best F1.

    Each score is bucketed at the lowest cutoff that it does not exceed. Cumulative sums over those
    101 buckets give the confusion counts at every cutoff.
    """
    nearest_pct = rint(col("logged_p") * 100)
    first_negative_cutoff = nearest_pct.cast("int") + (
        col("logged_p") > nearest_pct / 100
    ).cast("int")
    buckets = (
        get_evaluable_scores(
            log, "model_name", first_negative_cutoff.alias("cutoff_pct")
        )
        .groupBy("model_name", "cutoff_pct")
        .agg(
            struct(
                F.sum("actual").alias("high"), F.sum(1 - col("actual")).alias("low")
            ).alias("step")
        )
        .groupBy("model_name")
        .agg(
            map_from_entries(collect_list(struct("cutoff_pct", "step"))).alias("steps")
        )
        .withColumn("cutoff_pct", explode(sequence(lit(0), lit(100))))
        .select(
            "model_name",
            "cutoff_pct",
            try_element_at("steps", "cutoff_pct").alias("step"),
        )
    )

    model_window = Window.partitionBy("model_name")
    up_to_cutoff = model_window.orderBy("cutoff_pct").rowsBetween(
        Window.unboundedPreceding, 0
    )
    above_cutoff = model_window.orderBy("cutoff_pct").rowsBetween(
        1, Window.unboundedFollowing
    )
    outcomes = {
        "tp": F.sum("step.high").over(above_cutoff),
        "fp": F.sum("step.low").over(above_cutoff),
        "fn": F.sum("step.high").over(up_to_cutoff),
        "tn": F.sum("step.low").over(up_to_cutoff),
    }
    return (
        buckets.withColumns(
            {name: coalesce(count, lit(0)) for name, count in outcomes.items()}
        )
        .select("model_name", "cutoff_pct", *OUTCOMES, precision(), recall(), f1())
        .withColumn(
            "is_best",
            row_number().over(model_window.orderBy(desc("f1_score"), "cutoff_pct"))
            == 1,
        )
    )


def compute_calibration(log: DataFrame, bins: int = 10) -> DataFrame:
    """Compare the mean predicted probability with the observed high-waste rate per model and probability bin."""
    probability = col("logged_p")
    bin_index = least(floor(probability * bins), lit(bins - 1)).cast("int")
    error = probability - col("actual")
    return (
        get_evaluable_scores(log, "model_name", "logged_p")
        .groupBy("model_name", bin_index.alias("bin"))
        .agg(
            F.count("*").alias("n_scores"),
            avg(probability).alias("mean_p"),
            avg("actual").alias("actual_share"),
            avg(error * error).alias("mean_squared_error"),
        )
    )


def model_disagreement(log: DataFrame) -> DataFrame:
    """For each model pair, count how often their latest predictions on shared cases differ and which is correct.

    To avoid a self-join, each case is aggregated into a pattern of predictions, one per model.
    Identical patterns are counted, and models are compared once per distinct pattern.
    """
    scores = log.where(is_evaluable()).select(
        "model_name", "case_id", "scored_at", "score_id", "actual", logged_prediction()
    )
    model_result = struct(
        "model_name",
        "prediction",
        (col("prediction") == col("actual")).alias("is_right"),
    )
    patterns = (
        latest_per_key(scores, ["model_name", "case_id"], ["scored_at", "score_id"])
        .groupBy("case_id")
        .agg(sort_array(collect_list(model_result)).alias("verdicts"))
        .groupBy("verdicts")
        .agg(F.count("*").alias("n_cases"))
    )
    remaining_results = F.slice("verdicts", col("index") + 2, size("verdicts"))
    comparisons = patterns.select(
        "*", posexplode("verdicts").alias("index", "a")
    ).select("n_cases", "a", explode(remaining_results).alias("b"))

    def count_cases_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n_cases")).otherwise(0))

    return comparisons.groupBy(
        col("a.model_name").alias("model_a"), col("b.model_name").alias("model_b")
    ).agg(
        F.sum("n_cases").alias("n_cases"),
        count_cases_where(col("a.prediction") != col("b.prediction")).alias(
            "n_disagree"
        ),
        count_cases_where(col("a.is_right") & ~col("b.is_right")).alias("only_a_right"),
        count_cases_where(col("b.is_right") & ~col("a.is_right")).alias("only_b_right"),
    )
