"""Feature selection and row filtering for model input."""

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from larder.functions.waste import discount_ratio, is_usable
from larder.operators.joins import enrich
from larder.operators.profiling import shape_record, table_shape
from larder.operators.sampling import TEST_SIZE
from larder.schemas import INPUT_COLUMNS, LABEL

FEATURE_COLUMNS = (*INPUT_COLUMNS, "discount_ratio")


def with_discount(df: DataFrame) -> DataFrame:
    """Add or recompute the ``discount_ratio`` column."""
    return df.withColumn(
        "discount_ratio", discount_ratio(col("base_price"), col("checkout_price"))
    )


def flag_usable(df: DataFrame) -> DataFrame:
    """Add the ``discount_ratio`` and ``is_usable`` columns."""
    return with_discount(df).withColumn("is_usable", coalesce(is_usable(), lit(False)))


def usable_rows(df: DataFrame) -> DataFrame:
    """Add ``discount_ratio`` and keep the rows whose numeric features are all finite."""
    return with_discount(df).where(is_usable())


def usable_requests(requests: DataFrame) -> DataFrame:
    """Return deduplicated IDs and inputs of usable requests. Later steps keyed on ``request_id`` need no shuffle."""
    return (
        usable_rows(requests)
        .select("request_id", *INPUT_COLUMNS)
        .dropDuplicates(["request_id"])
    )


def select_features(labeled_df: DataFrame) -> DataFrame:
    """Select ``id``, the features, the label and ``is_usable``. Order counts are excluded to avoid target leakage."""
    return flag_usable(labeled_df).select("id", *FEATURE_COLUMNS, LABEL, "is_usable")


def model_rows(labeled_df: DataFrame) -> DataFrame:
    """Select ``id``, the features and the label from the usable rows."""
    return usable_rows(labeled_df).select("id", *FEATURE_COLUMNS, LABEL)


def stage_shapes(
    demand: DataFrame,
    meals: DataFrame,
    centers: DataFrame,
    test_size: float = TEST_SIZE,
) -> DataFrame:
    """Return the data shape at each stage from the inputs to the train/test split, in one scan of demand."""
    joined_df = enrich(demand, meals, centers)
    counts = with_discount(joined_df).agg(
        count("*").alias("joined"), count_if(is_usable()).alias("usable")
    )
    test_fraction = Fraction(str(test_size))
    n_test = ceil(col("usable") * test_fraction.numerator / test_fraction.denominator)
    derived_shapes = {
        "joined": shape_record(col("joined"), joined_df.columns),
        "usable": shape_record(col("usable"), FEATURE_COLUMNS),
        "train": shape_record(col("usable") - n_test, FEATURE_COLUMNS),
        "test": shape_record(n_test, FEATURE_COLUMNS),
    }
    records = [
        struct(lit(stage).alias("stage"), *shape)
        for stage, shape in derived_shapes.items()
    ]
    inputs = {"demand": demand, "meal_info": meals, "center_info": centers}
    input_shapes = [
        table_shape(df).select(lit(stage).alias("stage"), "*")
        for stage, df in inputs.items()
    ]
    return reduce(
        DataFrame.unionByName, [*input_shapes, counts.select(inline(array(*records)))]
    )
