"""Request enrichment and validation using the dimension tables and historical demand."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size, try_divide, when

from larder.functions.numeric import is_missing
from larder.functions.text import names_where
from larder.runtime.scratch import materialize_checkpoint
from larder.runtime.skew import skew_aware_join
from larder.schemas import CENTER_ATTRIBUTES, LABEL, MEAL_ATTRIBUTES

_ATTRIBUTES = (*MEAL_ATTRIBUTES, *CENTER_ATTRIBUTES)
_CENTER_MEAL_KEYS = ["center_id", "meal_id"]
_CENTER_MEAL_WEEK_KEYS = [*_CENTER_MEAL_KEYS, "week"]


def _join_dimension_attributes(
    requests: DataFrame, meals: DataFrame, centers: DataFrame
) -> DataFrame:
    """Left join the meal and centre dimensions to requests, naming their columns ``known_<column>``."""
    for dimension, join_key in ((meals, "meal_id"), (centers, "center_id")):
        prefixed_df = dimension.toDF(*(f"known_{name}" for name in dimension.columns))
        requests = requests.join(
            prefixed_df, col(join_key) == col(f"known_{join_key}"), "left"
        )
    return requests


def fill_missing_attributes(
    requests: DataFrame, meals: DataFrame, centers: DataFrame
) -> DataFrame:
    """Fill missing request attributes from the dimensions and list the filled columns in ``looked_up``.

    Call this before ``prepare_requests``, because the form's defaults describe a different meal and centre.
    """
    joined_df = _join_dimension_attributes(requests, meals, centers)
    can_fill = {
        name: is_missing(joined_df.schema[name])
        & ~is_missing(joined_df.schema[f"known_{name}"])
        for name in _ATTRIBUTES
    }
    filled = {
        name: when(can_fill[name], col(f"known_{name}")).otherwise(col(name))
        for name in _ATTRIBUTES
    }
    return joined_df.withColumns({**filled, "looked_up": names_where(can_fill)}).select(
        *requests.columns, "looked_up"
    )


def find_attribute_conflicts(
    requests: DataFrame, meals: DataFrame, centers: DataFrame
) -> DataFrame:
    """Return distinct requests with an unknown ID or a supplied attribute that conflicts with its dimension."""
    joined_df = _join_dimension_attributes(requests, meals, centers)
    mismatches = {}
    for name in _ATTRIBUTES:
        either_missing = is_missing(joined_df.schema[name]) | is_missing(
            joined_df.schema[f"known_{name}"]
        )
        mismatches[name] = ~either_missing & (col(name) != col(f"known_{name}"))

    checks_df = joined_df.select(
        "request_id",
        col("known_meal_id").isNull().alias("unknown_meal"),
        col("known_center_id").isNull().alias("unknown_center"),
        names_where(mismatches).alias("conflicts"),
    )
    has_issue = col("unknown_meal") | col("unknown_center") | (size("conflicts") > 0)
    return checks_df.where(has_issue).distinct()


def summarize_demand_history(requests: DataFrame, labeled_df: DataFrame) -> DataFrame:
    """Summarise demand over all prior weeks for each distinct request's meal and centre.

    To avoid a many-to-many join, requests and demand are unioned and aggregated to one row per centre,
    meal and week. Running totals over the prior weeks are then equi-joined back to the requests.
    """
    weekly_totals = (
        labeled_df.select(*_CENTER_MEAL_WEEK_KEYS, "num_orders", LABEL)
        .unionByName(
            requests.select(*_CENTER_MEAL_WEEK_KEYS, lit(True).alias("is_request")),
            allowMissingColumns=True,
        )
        .dropna(subset=_CENTER_MEAL_WEEK_KEYS)
        .groupBy(*_CENTER_MEAL_WEEK_KEYS)
        .agg(
            count("is_request").alias("n_requests"),
            count(LABEL).alias("offerings"),
            F.sum(LABEL).alias("high_waste"),
            count("num_orders").alias("with_orders"),
            F.sum("num_orders").alias("orders"),
        )
    )
    history_window = (
        Window.partitionBy(*_CENTER_MEAL_KEYS)
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_offerings, n_high_waste, n_with_orders, total_orders = (
        F.sum(name).over(history_window)
        for name in ("offerings", "high_waste", "with_orders", "orders")
    )
    summary_exprs = {
        "n_offerings": n_offerings,
        "last_week": F.max(when(col("offerings") > 0, col("week"))).over(
            history_window
        ),
        "mean_orders": try_divide(total_orders, n_with_orders),
        "high_waste_share": try_divide(n_high_waste, n_offerings),
    }
    requested_weeks = weekly_totals.withColumns(summary_exprs).where(
        col("n_requests") > 0
    )
    history = materialize_checkpoint(
        requested_weeks.select(*_CENTER_MEAL_WEEK_KEYS, "n_requests", *summary_exprs)
    )
    joined_df = skew_aware_join(
        requests.select("request_id", *_CENTER_MEAL_WEEK_KEYS).distinct(),
        history,
        _CENTER_MEAL_WEEK_KEYS,
        "n_requests",
        "left",
    )
    return joined_df.select("request_id", *summary_exprs).fillna({"n_offerings": 0})
