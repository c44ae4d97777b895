"""Queries that validate, fill in and summarize scoring requests. Duplicate requests are counted once."""

from pyspark.sql import DataFrame, SparkSession

from larder.operators import presentation, request_evidence, request_form
from larder.operators.joins import join_dimension
from larder.operators.labels import label_at_median
from larder.operators.request_form import RequestForm
from larder.queries import shared_sql as sql
from larder.schemas import CENTER_ATTRIBUTES, INPUT_COLUMNS, MEAL_ATTRIBUTES
from larder.sources.tables import read_dimensions, read_table

_NAN_AS_NULL = "CASE WHEN NOT isnan({name}) THEN {name} END AS {name}"


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests").select(
        "request_id", *INPUT_COLUMNS
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate requests against the form's ranges and allowed values. Invalid requests are flagged, not dropped."""
    form = RequestForm.from_dimensions(*read_dimensions(spark, data_dir))
    validated = request_form.validate_requests(_read_requests(spark, data_dir), form)
    return validated.select("request_id", "is_valid", "violations").distinct()


VALIDATE_REQUESTS_SQL = f"""
WITH {sql.VALIDATED_INPUTS}
SELECT request_id, NOT bool_or(broken) AS is_valid,
       coalesce(list(column_name ORDER BY column_name) FILTER (broken), []) AS violations
FROM checked_inputs GROUP BY request_id
"""


def prepare_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model inputs by filling missing request values with the form's defaults and adding the discount ratio."""
    form = RequestForm.from_dimensions(*read_dimensions(spark, data_dir))
    return request_form.prepare_requests(
        _read_requests(spark, data_dir).distinct(), form
    )


PREPARE_REQUESTS_SQL = f"""
WITH gaps AS (
    SELECT DISTINCT * REPLACE ({sql.render_for_each(["checkout_price", "base_price", "op_area"], _NAN_AS_NULL, ", ")})
    FROM score_requests),
filled AS (
    SELECT request_id, coalesce(week, 30) AS week, coalesce(center_id, 55) AS center_id,
           coalesce(meal_id, 1885) AS meal_id, coalesce(checkout_price, 136) AS checkout_price,
           coalesce(base_price, 150) AS base_price, coalesce(emailer_for_promotion, 0) AS emailer_for_promotion,
           coalesce(homepage_featured, 0) AS homepage_featured,
           coalesce(category, (SELECT min(category) FROM meal_info)) AS category,
           coalesce(cuisine, (SELECT min(cuisine) FROM meal_info)) AS cuisine,
           coalesce(city_code, 650) AS city_code, coalesce(region_code, 34) AS region_code,
           coalesce(center_type, (SELECT min(center_type) FROM center_info)) AS center_type,
           coalesce(op_area, 4) AS op_area,
           {sql.render_for_each(INPUT_COLUMNS, "(gaps.{name} IS NULL)::INT", " + ")} AS n_defaulted
    FROM gaps)
SELECT * EXCLUDE (n_defaulted), {sql.DISCOUNT} AS discount_ratio, n_defaulted FROM filled
"""


def input_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each request into the fourteen formatted feature rows displayed with its score."""
    return presentation.input_summary(_read_requests(spark, data_dir).distinct())


INPUT_SUMMARY_SQL = f"""
WITH {sql.REQUESTS}
SELECT request_id, feature, shown FROM (
    SELECT request_id, week::VARCHAR AS "Week", center_id::VARCHAR AS "Centre ID", meal_id::VARCHAR AS "Meal ID",
           CASE WHEN isfinite(base_price) THEN '£' || printf('%.2f', base_price) END AS "Base Price",
           CASE WHEN isfinite(checkout_price) THEN '£' || printf('%.2f', checkout_price) END AS "Checkout Price",
           CASE WHEN isfinite(discount_ratio * 100) THEN printf('%.1f%%', abs(discount_ratio * 100)) END
               AS "Discount Ratio",
           ['No', 'Yes'][1 + (emailer_for_promotion <> 0)::INT] AS "Email Promotion",
           ['No', 'Yes'][1 + (homepage_featured <> 0)::INT] AS "Homepage Featured",
           category AS "Category", cuisine AS "Cuisine", center_type AS "Centre Type",
           city_code::VARCHAR AS "City Code", region_code::VARCHAR AS "Region Code",
           CASE WHEN isfinite(op_area) THEN printf('%.1f sq km', op_area) END AS "Op Area"
    FROM requests)
UNPIVOT INCLUDE NULLS (shown FOR feature IN (COLUMNS(* EXCLUDE (request_id))))
"""


def request_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests with an unknown meal or centre, or with attributes that conflict with the dimension tables."""
    return request_evidence.find_attribute_conflicts(
        _read_requests(spark, data_dir), *read_dimensions(spark, data_dir)
    )


_KNOWN_AREA = _NAN_AS_NULL.format(name="op_area")
_REQUESTS_WITH_DIMENSIONS = f"""
(SELECT * REPLACE ({_KNOWN_AREA}), op_area AS typed_area FROM score_requests) r
LEFT JOIN meal_info m ON r.meal_id = m.meal_id
LEFT JOIN (SELECT * REPLACE ({_KNOWN_AREA}) FROM center_info) c ON r.center_id = c.center_id"""
_MEAL_CONFLICTS = sql.render_for_each(
    MEAL_ATTRIBUTES, "CASE WHEN r.{name} <> m.{name} THEN '{name}' END", ", "
)
_CENTER_CONFLICTS = sql.render_for_each(
    CENTER_ATTRIBUTES, "CASE WHEN r.{name} <> c.{name} THEN '{name}' END", ", "
)
REQUEST_ATTRIBUTE_CONFLICTS_SQL = f"""
SELECT DISTINCT request_id, m.meal_id IS NULL AS unknown_meal, c.center_id IS NULL AS unknown_center,
       list_sort([name FOR name IN [{_MEAL_CONFLICTS}, {_CENTER_CONFLICTS}] IF name IS NOT NULL]) AS conflicts
FROM {_REQUESTS_WITH_DIMENSIONS}
WHERE unknown_meal OR unknown_center OR len(conflicts) > 0
"""


def complete_request_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's meal and centre attributes, filling missing values from the dimension tables."""
    attributes = (*MEAL_ATTRIBUTES, *CENTER_ATTRIBUTES)
    requests = (
        _read_requests(spark, data_dir)
        .select("request_id", "center_id", "meal_id", *attributes)
        .distinct()
    )
    return request_evidence.fill_missing_attributes(
        requests, *read_dimensions(spark, data_dir)
    )


_MEAL_FILLED_ATTRIBUTES = sql.render_for_each(
    MEAL_ATTRIBUTES,
    "if(r.{name} IS NULL AND m.{name} IS NOT NULL, '{name}', NULL)",
    ", ",
)
_CENTER_FILLED_ATTRIBUTES = sql.render_for_each(
    CENTER_ATTRIBUTES,
    "if(r.{name} IS NULL AND c.{name} IS NOT NULL, '{name}', NULL)",
    ", ",
)
COMPLETE_REQUEST_ATTRIBUTES_SQL = f"""
SELECT DISTINCT request_id, r.center_id, r.meal_id,
       coalesce(r.category, m.category) AS category, coalesce(r.cuisine, m.cuisine) AS cuisine,
       coalesce(r.city_code, c.city_code) AS city_code, coalesce(r.region_code, c.region_code) AS region_code,
       coalesce(r.center_type, c.center_type) AS center_type, coalesce(r.op_area, c.op_area, typed_area) AS op_area,
       list_sort([name FOR name IN [{_MEAL_FILLED_ATTRIBUTES}, {_CENTER_FILLED_ATTRIBUTES}] IF name IS NOT NULL]) AS looked_up
FROM {_REQUESTS_WITH_DIMENSIONS}
"""


def request_demand_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize prior demand for each request's meal and centre, as context for its risk class."""
    labeled = label_at_median(read_table(spark, data_dir, "demand"))
    return request_evidence.summarize_demand_history(
        _read_requests(spark, data_dir), labeled
    )


REQUEST_DEMAND_HISTORY_SQL = f"""
WITH {sql.LABELED}, {sql.REQUESTS}
SELECT request_id, count(d.id) AS n_offerings, max(d.week) AS last_week, avg(num_orders) AS mean_orders,
       avg(waste_label) AS high_waste_share
FROM requests r LEFT JOIN labeled d ON d.center_id = r.center_id AND d.meal_id = r.meal_id AND d.week < r.week
GROUP BY request_id
"""


def form_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the historical demand values that are missing, below, within or above each of the form's ranges."""
    demand, centers = (
        read_table(spark, data_dir, name) for name in ("demand", "center_info")
    )
    return request_form.compute_range_coverage(
        join_dimension(demand, centers, "center_id")
    )


FORM_RULE_COVERAGE_SQL = f"""
WITH {sql.LABELED}, {sql.FORM_RANGES}
SELECT column_name, count(id) FILTER (value IS NULL OR isnan(value)) AS n_missing,
       count(*) FILTER (value < low) AS n_below, count(*) FILTER (value BETWEEN low AND high) AS n_inside,
       count(*) FILTER (value > high AND NOT isnan(value)) AS n_above
FROM form_ranges
LEFT JOIN (SELECT * FROM joined UNPIVOT INCLUDE NULLS (value FOR column_name IN ({sql.NUMERIC_INPUTS})))
    USING (column_name)
GROUP BY column_name
"""
