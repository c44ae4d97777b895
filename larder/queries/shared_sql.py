"""DuckDB SQL fragments shared by multiple queries."""

from larder.schemas import (
    CATEGORICAL_FEATURES,
    CENTER_ATTRIBUTES,
    DEMAND_COLUMNS,
    MEAL_ATTRIBUTES,
)

JOINED_COLUMNS = (*DEMAND_COLUMNS, *MEAL_ATTRIBUTES, *CENTER_ATTRIBUTES)
TEXT_COLUMNS = ("category", "cuisine", "center_type")


def render_for_each(names, template: str, separator: str = " UNION ALL ") -> str:
    """Substitute each name for ``{name}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.format(name=name) for name in names)


DISCOUNT = """
    CASE WHEN isfinite(base_price) AND isfinite(checkout_price) AND base_price <> 0
         THEN greatest(0, (base_price - checkout_price) / base_price) END"""

LABELED = """
joined AS (
    SELECT demand.*, category, cuisine, city_code, region_code, center_type, op_area
    FROM demand LEFT JOIN meal_info USING (meal_id) LEFT JOIN center_info USING (center_id)),
labeled AS (
    SELECT *, coalesce(num_orders <= (SELECT median(num_orders) FROM demand), false)::INT AS waste_label
    FROM joined)"""

TRAINING = f"""{LABELED},
featured AS (SELECT *, {DISCOUNT} AS discount_ratio FROM labeled),
training AS (SELECT * FROM featured WHERE week IS NOT NULL AND isfinite(op_area) AND isfinite(discount_ratio))"""

REQUESTS = (
    f"requests AS (SELECT DISTINCT *, {DISCOUNT} AS discount_ratio FROM score_requests)"
)

REQUEST_VALUES = "request_values AS ({})".format(
    render_for_each(
        CATEGORICAL_FEATURES,
        "SELECT request_id, submitted_at, '{name}' AS column_name, {name}::VARCHAR AS value FROM requests",
    )
)

FORM_RANGES = """
form_ranges (column_name, low, high) AS (VALUES
    ('week', 1, 145), ('center_id', 10, 200), ('meal_id', 1000, 3000),
    ('base_price', 10, 500), ('checkout_price', 10, 500), ('op_area', 1, 15),
    ('emailer_for_promotion', 0, 1), ('homepage_featured', 0, 1),
    ('city_code', 500, 800), ('region_code', 10, 100))"""

NUMERIC_INPUTS = (
    "week, center_id, meal_id, base_price, checkout_price, op_area,"
    " emailer_for_promotion, homepage_featured, city_code, region_code"
)

VALIDATED_INPUTS = f"""{REQUESTS}, {FORM_RANGES},
choices AS (
    SELECT 'category' AS column_name, category AS choice FROM meal_info
    UNION SELECT 'cuisine', cuisine FROM meal_info
    UNION SELECT 'center_type', center_type FROM center_info),
checked_inputs AS (
    SELECT request_id, submitted_at, column_name, NOT coalesce(value BETWEEN low AND high, false) AS broken
    FROM (SELECT * FROM requests UNPIVOT INCLUDE NULLS (value FOR column_name IN ({NUMERIC_INPUTS})))
    JOIN form_ranges USING (column_name)
    UNION ALL
    SELECT request_id, submitted_at, typed.column_name, choice IS NULL
    FROM (SELECT * FROM requests
          UNPIVOT INCLUDE NULLS (value FOR column_name IN (category, cuisine, center_type))) typed
    LEFT JOIN choices ON choices.column_name = typed.column_name AND choice = value)"""

EVALUABLE_SCORES = """
judged AS (
    SELECT DISTINCT *, (logged_p > 0.5)::INT AS predicted
    FROM score_log WHERE actual IN (0, 1) AND logged_p BETWEEN 0 AND 1 AND NOT isnan(logged_p))"""

OUTCOME_COUNTS = """
    count(*) FILTER (actual = 1 AND predicted = 1) AS tp, count(*) FILTER (actual = 0 AND predicted = 1) AS fp,
    count(*) FILTER (actual = 1 AND predicted = 0) AS fn, count(*) FILTER (actual = 0 AND predicted = 0) AS tn"""
ACCURACY = "(tp + tn) / (tp + fp + fn + tn) AS accuracy"
PRECISION = "coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score"
RECALL = "coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score"
F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score"

NULL_TOKENS = "('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null')"

FILE_FIELDS = r"""
file_lines AS (
    SELECT file_id, received_at, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
    FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS lines FROM demand_files)),
headers AS (
    SELECT file_id, string_split(header, ',') AS raw_names
    FROM (SELECT file_id, regexp_replace(line, '^\x{FEFF}', '') AS header FROM file_lines WHERE line_no = 1)
    WHERE header <> ''),
header_fields AS (
    -- DuckDB lower-cases letter by letter, so Unicode's dotted I and final sigma are spelt out.
    SELECT *, raw_name.trim(' ' || chr(9)).replace('İ', 'i' || chr(775))
                  .regexp_replace('(\pL)Σ(\PL|$)', '\1ς\2', 'g').lower().replace(' ', '_') AS clean_name
    FROM (SELECT file_id, generate_subscripts(raw_names, 1)::INT AS field_no, unnest(raw_names) AS raw_name
          FROM headers)),
body AS (
    SELECT file_id, received_at, line_no, string_split(line, ',') AS fields,
           len(fields) <> len(raw_names) AS ragged
    FROM file_lines JOIN headers USING (file_id) WHERE line_no > 1 AND line <> ''),
cells AS (
    SELECT file_id, received_at, line_no, generate_subscripts(fields, 1) AS field_no,
           trim(unnest(fields), ' ' || chr(9)) AS cell
    FROM body WHERE NOT ragged)"""

DEMAND_COLUMN_LITERALS = render_for_each(DEMAND_COLUMNS, "'{name}'", ", ")

FILE_STATUS = f"""{FILE_FIELDS},
file_status AS (
    SELECT file_id,
           CASE WHEN count(DISTINCT clean_name) < count(*) THEN 'name_collision'
                WHEN count(*) FILTER (clean_name IN ({DEMAND_COLUMN_LITERALS})) < 9 THEN 'missing_columns'
                ELSE 'ok' END AS status
    FROM header_fields GROUP BY file_id)"""

ACCEPTED_LINES = f"""{FILE_STATUS},
bound_cells AS (
    SELECT file_id, received_at, line_no, clean_name AS name,
           CASE WHEN cell NOT IN {NULL_TOKENS} THEN cell END AS value,
           CASE WHEN value IS NULL THEN true
                WHEN name IN ('checkout_price', 'base_price')
                    THEN regexp_full_match(value, '-?[0-9]+([.][0-9]+)?')
                         AND coalesce(isfinite(TRY_CAST(value AS DOUBLE)), false)
                WHEN NOT regexp_full_match(value, '-?[0-9]+') THEN false
                WHEN name IN ('id', 'center_id', 'meal_id') THEN TRY_CAST(value AS BIGINT) IS NOT NULL
                ELSE TRY_CAST(value AS INT) IS NOT NULL END AS readable
    FROM cells JOIN header_fields USING (file_id, field_no) JOIN file_status USING (file_id)
    WHERE status = 'ok' AND clean_name IN ({DEMAND_COLUMN_LITERALS})),
readable_lines AS MATERIALIZED (
    SELECT file_id, received_at, line_no,
           {render_for_each(DEMAND_COLUMNS, "max(value) FILTER (name = '{name}') AS {name}", ", ")}
    FROM bound_cells GROUP BY file_id, received_at, line_no HAVING bool_and(readable)),
accepted_lines AS (
    SELECT file_id, received_at, line_no, id::BIGINT AS id, week::INT AS week, center_id::BIGINT AS center_id,
           meal_id::BIGINT AS meal_id, checkout_price::DOUBLE AS checkout_price,
           base_price::DOUBLE AS base_price, emailer_for_promotion::INT AS emailer_for_promotion,
           homepage_featured::INT AS homepage_featured, num_orders::INT AS num_orders
    FROM readable_lines WHERE id IS NOT NULL)"""

LATEST_UPDATES = f"""
latest_updates AS (
    SELECT {", ".join(DEMAND_COLUMNS)}, update_id, changed_at FROM demand_updates WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1)"""
