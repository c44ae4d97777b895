"""Input table schemas and the column groups used by the model."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_PLAN_FIELDS = {
    "week": IntegerType(),
    "center_id": LongType(),
    "meal_id": LongType(),
    "checkout_price": DoubleType(),
    "base_price": DoubleType(),
    "emailer_for_promotion": IntegerType(),
    "homepage_featured": IntegerType(),
}
_OFFERING_FIELDS = {"id": LongType(), **_PLAN_FIELDS, "num_orders": IntegerType()}
_MEAL_FIELDS = {"category": StringType(), "cuisine": StringType()}
_CENTER_FIELDS = {
    "city_code": IntegerType(),
    "region_code": IntegerType(),
    "center_type": StringType(),
    "op_area": DoubleType(),
}

SCHEMAS = {
    "demand": _build_schema(**_OFFERING_FIELDS),
    "meal_info": _build_schema(meal_id=LongType(), **_MEAL_FIELDS),
    "center_info": _build_schema(center_id=LongType(), **_CENTER_FIELDS),
    "demand_files": _build_schema(
        file_id=LongType(),
        file_name=StringType(),
        received_at=TimestampType(),
        content=StringType(),
    ),
    "demand_updates": _build_schema(
        update_id=LongType(), changed_at=TimestampType(), **_OFFERING_FIELDS
    ),
    "score_requests": _build_schema(
        request_id=LongType(),
        submitted_at=TimestampType(),
        **_PLAN_FIELDS,
        **_MEAL_FIELDS,
        **_CENTER_FIELDS,
    ),
    "score_log": _build_schema(
        score_id=LongType(),
        scored_at=TimestampType(),
        model_name=StringType(),
        case_id=LongType(),
        center_id=LongType(),
        meal_id=LongType(),
        fold=IntegerType(),
        logged_p=DoubleType(),
        actual=IntegerType(),
    ),
}

# A parsed line of a delivered file: source metadata, plus the parsed values or the rejection reason.
PARSED_LINE_SCHEMA = _build_schema(
    file_id=LongType(),
    file_name=StringType(),
    received_at=TimestampType(),
    line_no=IntegerType(),
    **_OFFERING_FIELDS,
    text=StringType(),
    reason=StringType(),
    sha256=StringType(),
)

DEMAND_COLUMNS = tuple(_OFFERING_FIELDS)
MEAL_ATTRIBUTES = tuple(_MEAL_FIELDS)
CENTER_ATTRIBUTES = tuple(_CENTER_FIELDS)
PROMOTION_FLAGS = ("emailer_for_promotion", "homepage_featured")

# The 13 input columns that are available for an offering before any order is placed.
INPUT_COLUMNS = (*_PLAN_FIELDS, *_MEAL_FIELDS, *_CENTER_FIELDS)

# Model features, in the order they appear in the encoded feature vector.
NUMERIC_FEATURES = ("week", "checkout_price", "base_price", "op_area", "discount_ratio")
CATEGORICAL_FEATURES = (
    "center_id",
    "meal_id",
    "city_code",
    "region_code",
    "emailer_for_promotion",
    "homepage_featured",
    "category",
    "cuisine",
    "center_type",
)

LABEL = "waste_label"
