"""Waste labelling. Waste is not measured directly, so demand at or below the median is used as a proxy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_if, lit, posexplode

from larder.functions.numeric import ratio, row_count
from larder.functions.waste import class_name, is_high_waste
from larder.operators.joins import enrich
from larder.operators.quantiles import spread
from larder.schemas import LABEL


def median_threshold(demand: DataFrame, column: str = "num_orders") -> float | None:
    """Return the exact median that separates high from low waste, or ``None`` if there are no values."""
    return spread(demand, column).median


def waste_label(
    demand: DataFrame, threshold: float | None, column: str = "num_orders"
) -> DataFrame:
    """Add ``waste_label``: 1 at or below the threshold, 0 above it or if the order count is missing."""
    return demand.withColumn(LABEL, is_high_waste(col(column), threshold).cast("int"))


def label_at_median(demand: DataFrame, column: str = "num_orders") -> DataFrame:
    """Add ``waste_label``, using the median of ``column`` as the threshold."""
    return waste_label(demand, median_threshold(demand, column), column)


def labeled_demand(
    demand: DataFrame, meals: DataFrame, centers: DataFrame
) -> DataFrame:
    """Enrich demand with meal and centre attributes and label it using its median order count."""
    return waste_label(enrich(demand, meals, centers), median_threshold(demand))


def threshold_summary(
    demand: DataFrame, threshold: float | None, column: str = "num_orders"
) -> DataFrame:
    """Return one row with the threshold and the number of values below, equal to and above it."""
    value = col(column)
    threshold_lit = lit(threshold).cast("double")
    return demand.agg(
        threshold_lit.alias("threshold"),
        count(value).alias("n_values"),
        count_if(value < threshold_lit).alias("n_below"),
        count_if(value == threshold_lit).alias("n_equal"),
        count_if(value > threshold_lit).alias("n_above"),
    )


def class_distribution(labeled_df: DataFrame, weight: str | None = None) -> DataFrame:
    """Return the row count and percentage of both classes. An empty class is reported with zeros."""
    row_weight = col(weight) if weight else lit(1)
    totals = labeled_df.agg(
        row_count(weight).alias("total"),
        coalesce(F.sum(row_weight * col(LABEL)), lit(0)).alias("high"),
    )
    class_counts = totals.select(
        "total",
        posexplode(array(col("total") - col("high"), "high")).alias(LABEL, "n_rows"),
    )
    return class_counts.select(
        LABEL,
        class_name(col(LABEL)).alias("class_name"),
        "n_rows",
        ratio(100 * col("n_rows"), col("total")).alias("pct"),
    )
