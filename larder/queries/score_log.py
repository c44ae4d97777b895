"""Queries that compute model metrics and reports from the score log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from larder.operators import metrics, presentation, ranking, score_log
from larder.queries import shared_sql as sql
from larder.sources.tables import read_dimensions, read_table

_MODEL_KEYS = ["model_name"]
_MODEL_COUNTS = f"{sql.EVALUABLE_SCORES}, counts AS (SELECT model_name, {sql.OUTCOME_COUNTS} FROM judged GROUP BY ALL)"
_PROBABILITIES = """
probabilities AS (SELECT DISTINCT * FROM score_log WHERE logged_p BETWEEN 0 AND 1 AND NOT isnan(logged_p))"""


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_log")


def compare_logged_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy, precision, recall and F1 over all its logged scores, rounded to four decimals."""
    return metrics.compare_models(
        score_log.count_logged_outcomes(_read_score_log(spark, data_dir), *_MODEL_KEYS),
        _MODEL_KEYS,
    )


COMPARE_LOGGED_MODELS_SQL = f"""
WITH {_MODEL_COUNTS}
SELECT model_name, tp + fp + fn + tn AS n_scores,
       round_even(10000 * (tp + tn) / n_scores, 0) / 10000 AS accuracy,
       coalesce(round_even(10000 * tp / nullif(tp + fp, 0), 0) / 10000, 0) AS precision_score,
       coalesce(round_even(10000 * tp / nullif(tp + fn, 0), 0) / 10000, 0) AS recall_score,
       coalesce(round_even(20000 * tp / nullif(2 * tp + fp + fn, 0), 0) / 10000, 0) AS f1_score
FROM counts
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scores by actual and predicted class for each logged model."""
    matrix = metrics.confusion_matrix(
        score_log.count_logged_outcomes(_read_score_log(spark, data_dir), *_MODEL_KEYS),
        _MODEL_KEYS,
    )
    return matrix.select(
        *_MODEL_KEYS, "actual", "predicted", col("n_rows").alias("n_scores")
    )


CONFUSION_MATRIX_SQL = f"""
WITH {_MODEL_COUNTS}
SELECT model_name, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
       unnest([tn, fp, fn, tp]) AS n_scores
FROM counts
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall, F1 and support for each logged model, with accuracy and averages."""
    return metrics.classification_report(
        score_log.count_logged_outcomes(_read_score_log(spark, data_dir), *_MODEL_KEYS),
        _MODEL_KEYS,
    )


CLASSIFICATION_REPORT_SQL = f"""
WITH {_MODEL_COUNTS},
classes AS (
    SELECT model_name, report_row, {sql.PRECISION}, {sql.RECALL}, {sql.F1}, tp + fn AS support
    FROM (SELECT model_name, 'High Waste' AS report_row, tp, fp, fn FROM counts
          UNION ALL SELECT model_name, 'Low Waste', tn, fn, fp FROM counts))
SELECT * FROM classes
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, {sql.ACCURACY}, tp + fp + fn + tn FROM counts
UNION ALL
SELECT model_name, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', sum(precision_score * support) / sum(support),
       sum(recall_score * support) / sum(support), sum(f1_score * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model_name
"""


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each logged model's F1 across cross-validation folds."""
    cv_scores = _read_score_log(spark, data_dir).where(col("fold").isNotNull())
    fold_counts = score_log.count_logged_outcomes(cv_scores, *_MODEL_KEYS, "fold")
    return metrics.cv_summary(
        fold_counts.select(*_MODEL_KEYS, metrics.f1()), _MODEL_KEYS
    )


CV_SUMMARY_SQL = f"""
WITH {sql.EVALUABLE_SCORES},
folds AS (
    SELECT model_name, {sql.F1}
    FROM (SELECT model_name, fold, {sql.OUTCOME_COUNTS} FROM judged WHERE fold IS NOT NULL GROUP BY ALL))
SELECT model_name, count(*) AS n_folds, round_even(10000 * avg(f1_score), 0) / 10000 AS f1_mean,
       round_even(10000 * stddev_pop(f1_score), 0) / 10000 AS f1_std
FROM folds GROUP BY model_name
"""


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's metrics by cuisine, category, centre type and centre to find weak segments."""
    return score_log.metrics_by_segment(
        _read_score_log(spark, data_dir), *read_dimensions(spark, data_dir)
    )


_SEGMENT_COUNTS = f"""
    SELECT model_name, '{{name}}' AS segment_kind, {{name}}::VARCHAR AS segment, {sql.OUTCOME_COUNTS}
    FROM judged LEFT JOIN meal_info USING (meal_id) LEFT JOIN center_info USING (center_id) GROUP BY ALL"""
METRICS_BY_SEGMENT_SQL = f"""
WITH {sql.EVALUABLE_SCORES}
SELECT model_name, segment_kind, segment, tp + fp + fn + tn AS n_scores,
       {sql.ACCURACY}, {sql.PRECISION}, {sql.RECALL}, {sql.F1}
FROM ({sql.render_for_each(score_log.SEGMENT_COLUMNS, _SEGMENT_COUNTS)})
"""


def cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's precision and recall at every cutoff and flag the cutoff with the best F1."""
    return score_log.cutoff_sweep(_read_score_log(spark, data_dir))


CUTOFF_SWEEP_SQL = f"""
WITH {sql.EVALUABLE_SCORES},
decisions AS (
    SELECT model_name, cutoff_pct, actual, (logged_p > cutoff_pct::DOUBLE / 100)::INT AS predicted
    FROM (SELECT *, unnest(range(101))::INT AS cutoff_pct FROM judged)),
sweep AS (
    SELECT *, {sql.PRECISION}, {sql.RECALL}, {sql.F1}
    FROM (SELECT model_name, cutoff_pct, {sql.OUTCOME_COUNTS} FROM decisions GROUP BY ALL))
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY f1_score DESC, cutoff_pct) = 1 AS is_best FROM sweep
"""


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with the observed high-waste rate, per model and probability bin."""
    return score_log.compute_calibration(_read_score_log(spark, data_dir))


PROBABILITY_CALIBRATION_SQL = f"""
WITH {sql.EVALUABLE_SCORES}
SELECT model_name, least(9, floor(10 * logged_p))::INT AS bin, count(*) AS n_scores, avg(logged_p) AS mean_p,
       avg(actual) AS actual_share, avg((logged_p - actual) ** 2) AS mean_squared_error
FROM judged GROUP BY ALL
"""


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logged models pairwise on shared cases, counting disagreements and how many each model got right."""
    return score_log.model_disagreement(_read_score_log(spark, data_dir))


MODEL_DISAGREEMENT_SQL = f"""
WITH {sql.EVALUABLE_SCORES},
latest AS (
    SELECT *, predicted = actual AS is_right FROM judged
    QUALIFY row_number() OVER (PARTITION BY model_name, case_id ORDER BY scored_at DESC, score_id DESC) = 1)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_cases,
       count(*) FILTER (a.predicted <> b.predicted) AS n_disagree,
       count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
       count(*) FILTER (b.is_right AND NOT a.is_right) AS only_b_right
FROM latest a JOIN latest b ON a.case_id = b.case_id AND a.model_name < b.model_name GROUP BY ALL
"""


def risk_class_and_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each logged probability to a risk class, per-class percentages and a recommended action for planners."""
    scores = score_log.get_logged_probabilities(_read_score_log(spark, data_dir))
    return presentation.recommend_action(presentation.risk_class(scores)).drop("p_high")


RISK_CLASS_AND_ACTION_SQL = f"""
WITH {_PROBABILITIES}
SELECT score_id, CASE WHEN logged_p > 0.5 THEN 'High Waste' ELSE 'Low Waste' END AS risk_class,
       printf('%.1f%%', abs(logged_p * 100)) AS high_pct, printf('%.1f%%', (1 - logged_p) * 100) AS low_pct,
       CASE WHEN logged_p > 0.5 THEN 'reduce_discount_or_promote' ELSE 'standard_fulfilment' END AS advice
FROM probabilities
"""


def probability_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both class probabilities of each logged score in long format, for confidence charts."""
    scores = score_log.get_logged_probabilities(
        _read_score_log(spark, data_dir), "model_name", "case_id"
    )
    breakdown = presentation.probability_breakdown(
        scores, ["score_id", "model_name", "case_id"]
    )
    return breakdown.select(
        "score_id", "class_name", "model_name", "case_id", "probability"
    )


PROBABILITY_BREAKDOWN_SQL = f"""
WITH {_PROBABILITIES}
SELECT score_id, unnest(['Low Waste', 'High Waste']) AS class_name, model_name, case_id,
       unnest([1 - logged_p, logged_p]) AS probability
FROM probabilities
"""


def model_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's exact ROC AUC and average precision, with high waste as the positive class."""
    scores = score_log.get_evaluable_scores(
        _read_score_log(spark, data_dir), *_MODEL_KEYS, "logged_p"
    )
    return ranking.ranking_quality(scores, _MODEL_KEYS, "logged_p", "actual")


MODEL_RANKING_QUALITY_SQL = f"""
WITH {sql.EVALUABLE_SCORES},
ranked AS (
    SELECT model_name, actual,
           (rank() OVER upwards + count(*) OVER upwards) / 2 AS mid_rank,
           avg(actual) OVER (PARTITION BY model_name ORDER BY logged_p DESC) AS high_share
    FROM judged WINDOW upwards AS (PARTITION BY model_name ORDER BY logged_p))
SELECT model_name, count(*) FILTER (actual = 1) AS n_high, count(*) FILTER (actual = 0) AS n_low,
       (sum(mid_rank * actual) - n_high * (n_high + 1) / 2) / nullif(n_high * n_low, 0) AS roc_auc,
       avg(high_share) FILTER (actual = 1) AS average_precision
FROM ranked GROUP BY model_name
"""
