"""Formatting of scores and requests for planners. All transformations are shuffle-free and support streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, when

from larder.functions.text import format_decimal, format_percentage
from larder.functions.waste import (
    CLASS_NAMES,
    advice,
    class_name,
    discount_ratio,
    predicted_class,
)


def risk_class(scored_df: DataFrame) -> DataFrame:
    """Add ``risk_class`` and the formatted probabilities ``high_pct`` and ``low_pct``, derived from ``p_high``."""
    p_high = col("p_high")
    return scored_df.withColumns(
        {
            "risk_class": class_name(predicted_class(p_high)),
            "high_pct": format_percentage(p_high),
            "low_pct": format_percentage(1 - p_high),
        }
    )


def recommend_action(scored_df: DataFrame) -> DataFrame:
    """Add ``advice``: reduce stock, discount or promote if the risk is high, otherwise fulfil as usual."""
    return scored_df.withColumn("advice", advice(predicted_class(col("p_high"))))


def probability_breakdown(scored_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Unpivot each score into two rows, one per ``class_name``, with its ``probability``."""
    low_class, high_class = CLASS_NAMES
    wide_df = scored_df.withColumns(
        {low_class: 1 - col("p_high"), high_class: col("p_high")}
    )
    return wide_df.unpivot(
        list(keep_cols), [low_class, high_class], "class_name", "probability"
    )


def input_summary(
    requests: DataFrame, keep_cols: Sequence[str] = ("request_id",)
) -> DataFrame:
    """Unpivot each request into 14 rows of ``feature`` and its display value, ``shown`` (null if missing)."""

    def format_gbp(name: str) -> Column:
        return concat(lit("£"), format_decimal(col(name), 2))

    def format_yes_no(name: str) -> Column:
        return when(col(name) == 0, "No").when(col(name) != 0, "Yes")

    # Labels and formatted values, in display order.
    display_fields = {
        "Week": col("week"),
        "Centre ID": col("center_id"),
        "Meal ID": col("meal_id"),
        "Base Price": format_gbp("base_price"),
        "Checkout Price": format_gbp("checkout_price"),
        "Discount Ratio": format_percentage(
            discount_ratio(col("base_price"), col("checkout_price"))
        ),
        "Email Promotion": format_yes_no("emailer_for_promotion"),
        "Homepage Featured": format_yes_no("homepage_featured"),
        "Category": col("category"),
        "Cuisine": col("cuisine"),
        "Centre Type": col("center_type"),
        "City Code": col("city_code"),
        "Region Code": col("region_code"),
        "Op Area": concat(format_decimal(col("op_area"), 1), lit(" sq km")),
    }
    wide_df = requests.select(
        *keep_cols,
        *(expr.cast("string").alias(label) for label, expr in display_fields.items())
    )
    return wide_df.unpivot(list(keep_cols), list(display_fields), "feature", "shown")
