"""Test request scoring, scenario comparison and the planning grid."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit
from larder.ml.prediction import predict_proba
from larder.ml.scenarios import SCENARIOS, compare_scenarios, planning_grid
from larder.operators.request_form import RequestForm
from larder.plans.scoring import score_requests
from larder.queries.requests import VALIDATE_REQUESTS_SQL
from larder.sources.tables import read_star, read_table
from tests import brute_force
from tests.made_up import CUSTOM_CHOICES

CUSTOM_FORM = RequestForm(CUSTOM_CHOICES)


@pytest.fixture(scope="module")
def requests(spark, learnable_dir):
    return read_table(spark, learnable_dir, "score_requests")


@pytest.fixture(scope="module")
def usable_ids(learnable_dir) -> list[int]:
    return sorted(
        set(
            brute_force.usable(
                brute_force.read(learnable_dir, "score_requests")
            ).request_id
        )
    )


def index_by_request(df) -> pd.DataFrame:
    return df.toPandas().set_index("request_id").sort_index()


def probabilities(model, requests) -> pd.Series:
    return index_by_request(predict_proba(model, requests.distinct())).p_high


def test_probability_is_null_for_unusable_requests_and_equal_for_identical_inputs(
    model, requests, usable_ids
):
    p_high = probabilities(model, requests)
    assert list(p_high.dropna().index) == usable_ids
    assert p_high[0] == p_high[120]


def test_scenario_scores_match_equivalent_requests(model, requests, usable_ids):
    result = compare_scenarios(model, requests).toPandas()
    p_high = result.pivot(index="request_id", columns="scenario", values="p_high")[
        list(SCENARIOS)
    ]
    assert list(p_high.index) == usable_ids

    overrides = {
        "as_is": {},
        "discount": {"checkout_price": col("checkout_price") * 0.9},
        "email": {"emailer_for_promotion": lit(1)},
        "homepage": {"homepage_featured": lit(1)},
    }
    for scenario, columns in overrides.items():
        np.testing.assert_allclose(
            p_high[scenario],
            probabilities(model, requests.withColumns(columns)).dropna(),
        )
    assert max(p_high.email.mean(), p_high.homepage.mean()) < p_high.as_is.mean()
    best_scenarios = (
        result[result.is_best].set_index("request_id").scenario.sort_index()
    )
    assert best_scenarios.equals(p_high.idxmin(axis=1))


def test_planning_grid_cross_joins_priced_meals_and_centers_with_known_area(
    spark, learnable_dir, model
):
    grid = planning_grid(model, *read_star(spark, learnable_dir)).toPandas()
    assert sorted(zip(grid.center_id, grid.meal_id)) == [
        (c, m) for c in range(10, 14) for m in range(1000, 1008)
    ]

    demand = brute_force.read(learnable_dir, "demand")
    priced = demand[np.isfinite(demand.base_price) & (demand.base_price > 0)]
    np.testing.assert_allclose(
        grid.usual_price, priced.groupby("meal_id").base_price.median()[grid.meal_id]
    )
    assert grid.p_high.corr(grid.usual_price) > 0.8
    assert ((grid.risk_class == "High Waste") == (grid.p_high > 0.5)).all()


def test_planning_grid_raises_when_row_limit_is_exceeded(spark, learnable_dir, model):
    with pytest.raises(ValueError, match="up to 45 rows"):
        planning_grid(model, *read_star(spark, learnable_dir), max_rows=44)


def test_scenario_comparison_avoids_window_functions(model, requests):
    assert (
        "Window"
        not in compare_scenarios(model, requests)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
