"""Queries for train/test splitting, feature encoding and request drift detection."""

from pyspark.sql import DataFrame, SparkSession

from larder.operators import drift, encoding, features, sampling
from larder.operators.encoding import Scaling, Vocabulary
from larder.operators.joins import enrich
from larder.operators.labels import label_at_median, labeled_demand
from larder.queries import shared_sql as sql
from larder.schemas import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES
from larder.sources.tables import read_star, read_table


def _load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.usable_rows(enrich(*read_star(spark, data_dir)))


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_at_median(read_table(spark, data_dir, "demand")).select("id", LABEL)


_Z_SCORE = """
    (CASE WHEN isfinite({name}::DOUBLE) THEN {name} END - (SELECT avg({name}) FROM training))
    / (SELECT CASE WHEN min({name}) = max({name}) THEN 1 ELSE stddev_pop({name}) END FROM training)"""
_COLUMN_VALUE_COUNTS = """
    SELECT '{name}' AS column_name, {name}::VARCHAR AS value, count(*) AS n_rows,
           (row_number() OVER (ORDER BY {name}) - 1)::INT AS position
    FROM training WHERE {name} IS NOT NULL GROUP BY {name}"""
_VOCABULARY = f"""{sql.TRAINING},
vocabulary AS (
    SELECT *, (4 + row_number() OVER (
                   ORDER BY list_position({list(CATEGORICAL_FEATURES)}, column_name), position))::INT AS slot
    FROM ({sql.render_for_each(CATEGORICAL_FEATURES, _COLUMN_VALUE_COUNTS)}))"""


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the thirteen model inputs, the discount ratio and the label, excluding the order count."""
    return features.select_features(labeled_demand(*read_star(spark, data_dir)))


SELECT_FEATURES_SQL = f"""
WITH {sql.TRAINING}
SELECT * EXCLUDE (num_orders, waste_label), waste_label,
       coalesce(week IS NOT NULL AND isfinite(op_area) AND isfinite(discount_ratio), false) AS is_usable
FROM featured
"""


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split demand into training and test sets of exact sizes, stratified by label."""
    return sampling.stratified_split(_load_labels(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training rows to three stratified folds. Test rows have no fold."""
    return sampling.assign_stratified_folds(_load_labels(spark, data_dir)).drop(
        sampling.TICKET
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each request's numeric features using the training means and standard deviations."""
    requests = features.with_discount(read_table(spark, data_dir, "score_requests"))
    deduplicated = requests.select("request_id", *NUMERIC_FEATURES).distinct()
    return encoding.standard_scale(
        deduplicated, Scaling.fit(_load_training_rows(spark, data_dir)), ["request_id"]
    )


STANDARD_SCALE_SQL = f"""
WITH {sql.TRAINING}, {sql.REQUESTS}
SELECT request_id, {sql.render_for_each(NUMERIC_FEATURES, _Z_SCORE + " AS z_{name}", ", ")} FROM requests
"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each request's categorical features using the training vocabulary."""
    requests = read_table(spark, data_dir, "score_requests").select(
        "request_id", *CATEGORICAL_FEATURES
    )
    vocabulary = Vocabulary.fit(_load_training_rows(spark, data_dir))
    return encoding.one_hot_encode(requests.distinct(), vocabulary, ["request_id"])


ONE_HOT_ENCODE_SQL = f"""
WITH {_VOCABULARY}, {sql.REQUESTS}, {sql.REQUEST_VALUES},
sizes AS (SELECT column_name, count(*) AS size FROM vocabulary GROUP BY column_name)
SELECT request_id, column_name, coalesce(size, 0)::INT AS n_slots, position AS hot_slot
FROM request_values LEFT JOIN vocabulary USING (column_name, value) LEFT JOIN sizes USING (column_name)
"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode demand as a training matrix: standardised numeric features followed by one-hot blocks."""
    train = features.model_rows(labeled_demand(*read_star(spark, data_dir)))
    return encoding.assemble_features(
        train, Scaling.fit(train), Vocabulary.fit(train), ["id", LABEL]
    )


_FEATURE_INDEX_LOOKUP = "(SELECT slot FROM vocabulary WHERE column_name = '{name}' AND value = encoded.{name}::VARCHAR)"
ASSEMBLE_FEATURES_SQL = f"""
WITH {_VOCABULARY},
vectors AS (
    SELECT id, waste_label, [{sql.render_for_each(NUMERIC_FEATURES, _Z_SCORE, ", ")}] AS z_scores,
           [{sql.render_for_each(CATEGORICAL_FEATURES, _FEATURE_INDEX_LOOKUP, ", ")}] AS found
    FROM training encoded)
SELECT id, waste_label, (SELECT 5 + count(*) FROM vocabulary)::INT AS width, [0, 1, 2, 3, 4] || hot AS slots,
       z_scores || [1.0::DOUBLE FOR slot IN hot] AS slot_values
FROM (SELECT *, [slot FOR slot IN found IF slot IS NOT NULL] AS hot FROM vectors)
"""


def feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each feature vector index to its name, for interpreting coefficients and importances."""
    train = _load_training_rows(spark, data_dir)
    return encoding.feature_names(Scaling.fit(train), Vocabulary.fit(train))


FEATURE_NAMES_SQL = f"""
WITH {_VOCABULARY}
SELECT slot::INT AS slot, name AS column_name, name AS feature, (SELECT count(*) FROM training) AS n_rows
FROM (SELECT unnest(range(5)) AS slot, unnest({list(NUMERIC_FEATURES)}) AS name)
UNION ALL SELECT slot, column_name, column_name || '_' || value, n_rows FROM vocabulary
"""


def unseen_request_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categorical request values not seen in training, which the model silently ignores."""
    return drift.unseen_values(
        read_table(spark, data_dir, "score_requests"),
        _load_training_rows(spark, data_dir),
    )


UNSEEN_REQUEST_VALUES_SQL = f"""
WITH {_VOCABULARY}, {sql.REQUESTS}, {sql.REQUEST_VALUES}
SELECT column_name, value AS unseen_value, count(*) AS n_requests, min(submitted_at) AS first_seen
FROM request_values ANTI JOIN vocabulary USING (column_name, value) WHERE value IS NOT NULL GROUP BY ALL
"""


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between incoming requests and the training data."""
    return drift.feature_drift(
        read_table(spark, data_dir, "score_requests"),
        _load_training_rows(spark, data_dir),
    )


_MEAN_SHIFT = f"""
    SELECT '{{name}}' AS feature, 'numeric' AS kind,
           count(*) FILTER (isfinite({{name}}::DOUBLE)) AS n_requests, avg({_Z_SCORE}) AS drift
    FROM requests"""
_VARIATION_DISTANCE = """
    SELECT '{name}', 'categorical', (SELECT count({name}) FROM requests),
           CASE WHEN count(asked) > 0 AND count(seen) > 0
                THEN sum(abs(coalesce(asked, 0) - coalesce(seen, 0))) / 2 END
    FROM (SELECT {name}, count(*) / sum(count(*)) OVER () AS asked
          FROM requests WHERE {name} IS NOT NULL GROUP BY {name})
    FULL JOIN (SELECT {name}, count(*) / sum(count(*)) OVER () AS seen
               FROM training WHERE {name} IS NOT NULL GROUP BY {name}) USING ({name})"""
REQUEST_DRIFT_SQL = f"""
WITH {sql.TRAINING}, {sql.REQUESTS}
{sql.render_for_each(NUMERIC_FEATURES, _MEAN_SHIFT)}
UNION ALL {sql.render_for_each(CATEGORICAL_FEATURES, _VARIATION_DISTANCE)}
"""
