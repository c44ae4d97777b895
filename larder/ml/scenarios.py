"""What-if analysis: score hypothetical meal offerings for planning."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    inline_outer,
    least,
    lit,
    pmod,
    struct,
)

from larder.functions.numeric import is_finite
from larder.ml.prediction import predict_proba
from larder.operators.features import usable_requests
from larder.operators.presentation import risk_class
from larder.operators.quantiles import quantiles
from larder.operators.request_form import RANGES
from larder.schemas import PROMOTION_FLAGS

SCENARIOS = ("as_is", "discount", "email", "homepage")
LAST_WEEK = RANGES["week"][1]
MAX_GRID_ROWS = 100_000_000


def compare_scenarios(
    model: PipelineModel, requests: DataFrame, price_factor: float = 0.9
) -> DataFrame:
    """Score each usable request under the baseline, discount, email promotion and homepage scenarios.

    ``is_best`` marks the lowest risk, with ties broken by scenario order. Scenarios are scored and compared
    within each request's row, so the only shuffle is for request deduplication.
    """
    price = col("checkout_price")
    scenario_overrides = {
        "discount": {"checkout_price": price * price_factor},
        "email": {"emailer_for_promotion": lit(1)},
        "homepage": {"homepage_featured": lit(1)},
    }
    scored = usable_requests(requests)
    for scenario in SCENARIOS:
        overrides = scenario_overrides.get(scenario, {})
        variant = scored.withColumns(
            {f"_typed_{name}": col(name) for name in overrides} | overrides
        )
        original_cols = (
            col(f"_typed_{name}").alias(name) if name in overrides else name
            for name in scored.columns
        )
        scored = predict_proba(model, variant).select(
            *original_cols, col("p_high").alias(scenario)
        )

    best_position = array_position(array(*SCENARIOS), least(*SCENARIOS))
    scenario_structs = (
        struct(
            lit(scenario).alias("scenario"),
            scenario_overrides.get(scenario, {})
            .get("checkout_price", price)
            .alias("checkout_price"),
            col(scenario).alias("p_high"),
            (best_position == position).alias("is_best"),
        )
        for position, scenario in enumerate(SCENARIOS, start=1)
    )
    return scored.select("request_id", inline_outer(array(*scenario_structs)))


def median_prices(demand: DataFrame, meals: DataFrame) -> DataFrame:
    """Return meals sold at a positive base price, with the exact median of those prices as ``usual_price``."""
    price = col("base_price")
    valid_demand = demand.where(is_finite(price) & (price > 0)).join(
        meals, "meal_id", "left_semi"
    )
    return meals.join(
        quantiles(valid_demand, "base_price", {"usual_price": 0.5}, by=["meal_id"]),
        "meal_id",
    )


def planning_grid(
    model: PipelineModel,
    demand: DataFrame,
    meals: DataFrame,
    centers: DataFrame,
    week: int = LAST_WEEK,
    max_rows: int = MAX_GRID_ROWS,
) -> DataFrame:
    """Score the waste risk of every meal and center pair at the meal's median price, without promotions.

    The grid size depends on the two dimension tables, not on demand volume. Centers are hashed into buckets
    and meals are replicated to every bucket, distributing the cross join and scoring across the cluster.
    Raises ``ValueError`` before building the grid if it could exceed ``max_rows``.
    """
    if (n_pairs := meals.count() * centers.count()) > max_rows:
        raise ValueError(
            f"The planning grid would have up to {n_pairs:,} rows, but max_rows is {max_rows:,}."
        )
    n_buckets = demand.sparkSession.sparkContext.defaultParallelism
    bucketed_centers = centers.where(is_finite(col("op_area"))).withColumn(
        "group", pmod(F.hash("center_id"), n_buckets)
    )
    replicated_meals = median_prices(demand, meals).withColumn(
        "group", explode(lit(list(range(n_buckets))))
    )
    offerings = (
        replicated_meals.repartition(n_buckets, "group", "meal_id")
        .join(bucketed_centers, "group")
        .withColumn("week", lit(week))
        .withColumns(
            dict.fromkeys(("base_price", "checkout_price"), col("usual_price"))
        )
        .withColumns(dict.fromkeys(PROMOTION_FLAGS, lit(0)))
    )
    scored = risk_class(predict_proba(model, offerings))
    return scored.select("center_id", "meal_id", "usual_price", "p_high", "risk_class")
