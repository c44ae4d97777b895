"""Test reports against hand-computed results on a small synthetic dataset covering ties, nulls and boundaries."""

import pytest
from pytest import approx

from larder.cli import get_named_queries
from tests.comparison import to_sorted_rows
from tests.made_up import NAN, at, write_tables

MEALS = [(1, "Pies", "Coastal"), (2, "pies", None), (3, None, "Orchard")]
CENTERS = [(10, 600, 20, "DEPOT", 2.0), (11, 601, None, "KIOSK", 4.0)]

# Order counts are 10, 20, 30, 30, 50, 60 and 70. The median is 30, so the first four rows are high-waste.
DEMAND = [
    (1, 1, 10, 1, 100.0, 100.0, 0, 0, 10),
    (2, 2, 10, 1, 75.0, 100.0, 0, 0, 20),
    (3, 2, 10, 2, 125.0, 100.0, 1, 0, 30),
    (3, 2, 10, 2, 125.0, 100.0, 1, 0, 30),
    (4, 4, 10, 1, 0.0, 100.0, 1, 0, 50),
    (5, 2, 10, 1, 50.0, 100.0, 0, 0, None),
    (6, 1, 11, 9, NAN, 100.0, 0, 2, 60),
    (7, 2, None, None, -1.0, 0.0, 0, 0, 70),
]
REQUESTS = [
    *[(1, at(5), 4, 10, 1, 50.0, 100.0, 0, 0, "Pies", "Coastal", 600, 20, "DEPOT", 2.0)]
    * 2,
    (2, at(3), 1, 10, 1, 50.0, 100.0, 0, 0, "Pies ", None, 600, 21, "DEPOT", NAN),
    (3, at(2), 3, 11, 9, NAN, 100.0, 1, 0, "Pies ", None, None, 20, "KIOSK", 5.0),
    (4, at(1), None, None, 2, 50.0, 0.0, 0, 0, None, "", None, None, None, None),
]

# Model a's valid scores are 0.9 and 0.5 for high-waste cases, and 0.5 and 0.1 for low-waste cases.
# Model B scores case 1 twice with the same timestamp.
SCORE_LOG = [
    *[(1, at(0), "a", 1, 10, 1, 0, 0.9, 1)] * 2,
    (2, at(0), "a", 2, 10, 2, 0, 0.5, 1),
    (3, at(0), "a", 3, 11, 9, 0, 0.5, 0),
    (4, at(0), "a", 4, None, 1, 0, 0.1, 0),
    (5, at(9), "a", 1, 10, 1, 0, NAN, 1),
    (6, at(9), "a", 2, 10, 1, 0, 0.7, None),
    (7, at(1), "B", 1, 10, 1, 0, 1.0, 1),
    (8, at(1), "B", 1, 10, 1, 0, -0.0, 1),
    (9, at(1), "B", 2, 10, 1, 0, 0.0, 1),
    (10, at(1), "c", 7, 10, 1, 0, 0.2, 0),
    (11, at(1), "d", 1, 10, 1, 0, 55.0, 1),
]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Return a function that runs a named query and returns its sorted rows, optionally filtered."""
    tables = {"meal_info": MEALS, "center_info": CENTERS, "demand": DEMAND}
    tables |= {"score_requests": REQUESTS, "score_log": SCORE_LOG}
    data_dir = write_tables(tmp_path_factory.mktemp("by-hand"), tables)
    queries = get_named_queries()
    return lambda name, condition="true": to_sorted_rows(
        queries[name](spark, data_dir).where(condition)
    )


def test_auc_gives_ties_half_credit_and_requires_both_classes(report):
    assert report("model_ranking_quality") == [
        ("B", 3, 0, None, 1.0),
        ("a", 2, 2, 0.875, approx(5 / 6)),
        ("c", 0, 1, None, None),
    ]


def test_score_at_cutoff_is_negative_and_lowest_cutoff_breaks_ties(report):
    assert report(
        "cutoff_sweep",
        "model_name = 'a' AND (is_best OR cutoff_pct IN (9, 49, 50, 90))",
    ) == [
        ("a", 9, 2, 2, 0, 0, 0.5, 1.0, 2 / 3, False),
        ("a", 10, 2, 1, 0, 1, 2 / 3, 1.0, 0.8, True),
        ("a", 49, 2, 1, 0, 1, 2 / 3, 1.0, 0.8, False),
        ("a", 50, 1, 0, 1, 2, 1.0, 0.5, 2 / 3, False),
        ("a", 90, 0, 0, 2, 2, 0.0, 0.0, 0.0, False),
    ]


def test_calibration_bins_include_lower_bound_and_last_bin_includes_one(report):
    assert report("probability_calibration", "model_name <> 'c'") == [
        ("B", 0, 2, 0.0, 1.0, 1.0),
        ("B", 9, 1, 1.0, 1.0, 0.0),
        ("a", 1, 1, 0.1, 0.0, approx(0.01)),
        ("a", 5, 2, 0.5, 0.5, 0.25),
        ("a", 9, 1, 0.9, 1.0, approx(0.01)),
    ]


def test_model_disagreement_uses_latest_valid_score_per_shared_case(report):
    assert report("model_disagreement") == [("B", "a", 2, 1, 0, 1)]


def test_unknown_and_null_attributes_form_one_segment(report):
    assert report(
        "metrics_by_segment",
        "model_name = 'a' AND segment_kind IN ('cuisine', 'center_id')",
    ) == [
        ("a", "center_id", None, 1, 1.0, 0.0, 0.0, 0.0),
        ("a", "center_id", "10", 2, 0.5, 1.0, 0.5, 2 / 3),
        ("a", "center_id", "11", 1, 1.0, 0.0, 0.0, 0.0),
        ("a", "cuisine", None, 2, 0.5, 0.0, 0.0, 0.0),
        ("a", "cuisine", "Coastal", 2, 1.0, 1.0, 1.0, 1.0),
    ]


def test_drift_for_varying_constant_and_categorical_features(report):
    # The six usable demand rows have weeks 1, 2, 2, 2, 4 and 2: mean 13/6, variance 29/36.
    assert report(
        "request_drift",
        "feature IN ('week', 'op_area', 'category', 'homepage_featured')",
    ) == [
        ("category", "categorical", 3, approx(2 / 3)),
        ("homepage_featured", "categorical", 4, 0.0),
        ("op_area", "numeric", 2, 1.5),
        ("week", "numeric", 3, approx(3 / 29**0.5)),
    ]


def test_values_absent_from_usable_demand_rows_are_unseen(report):
    assert report("unseen_request_values") == [
        ("category", "Pies ", 2, at(2)),
        ("center_id", "11", 1, at(2)),
        ("center_type", "KIOSK", 1, at(2)),
        ("cuisine", "", 1, at(1)),
        ("meal_id", "9", 1, at(2)),
        ("region_code", "21", 1, at(3)),
    ]


def test_history_ends_before_the_requested_week(report):
    assert report("request_demand_history") == [
        (1, 3, 2, 15.0, 2 / 3),
        (2, 0, None, None, None),
        (3, 1, 1, 60.0, 0.0),
        (4, 0, None, None, None),
    ]


def test_attribute_conflicts_ignore_missing_values_on_either_side(report):
    assert report("request_attribute_conflicts") == [
        (2, False, False, ["category", "region_code"]),
        (3, True, False, ["op_area"]),
        (4, False, True, []),
    ]


def test_only_missing_attributes_are_looked_up(report):
    assert report("complete_request_attributes") == [
        (1, 10, 1, "Pies", "Coastal", 600, 20, "DEPOT", 2.0, []),
        (2, 10, 1, "Pies ", "Coastal", 600, 21, "DEPOT", 2.0, ["cuisine", "op_area"]),
        (3, 11, 9, "Pies ", None, 601, 20, "KIOSK", 5.0, ["city_code"]),
        (4, None, 2, "pies", "", None, None, None, None, ["category"]),
    ]


def test_meal_risk_ties_are_broken_by_row_count_then_id(spark, tmp_path):
    rows = [
        (meal, 1, 10, meal, 1.0, 1.0, 0, 0, 9 if meal == 2 else 5)
        for meal in (1, 2, 3, 4, 5, 6, 7, 7)
    ]
    data_dir = write_tables(
        tmp_path,
        {"demand": [*rows, (8, 1, 10, None, 1.0, 1.0, 0, 0, 5)], "meal_info": MEALS},
    )
    assert to_sorted_rows(
        get_named_queries()["riskiest_meals_per_center"](spark, data_dir)
    ) == [
        (10, 1, 7, None, None, 2, 1.0),
        (10, 2, 1, "Pies", "Coastal", 1, 1.0),
        (10, 3, 3, None, "Orchard", 1, 1.0),
        (10, 4, 4, None, None, 1, 1.0),
        (10, 5, 5, None, None, 1, 1.0),
    ]


def test_promotions_are_compared_within_case_sensitive_category(report):
    assert report("promotion_effect") == [
        ("Pies", 0, 0, 3, 15.0, 2 / 3, 2 / 3),
        ("Pies", 1, 0, 1, 50.0, 0.0, 2 / 3),
        ("pies", 1, 0, 2, 30.0, 1.0, None),
    ]


def test_discount_bands_handle_markups_zero_prices_and_unknown_discounts(report):
    assert report("discount_band_waste") == [
        (-1, 2, 65.0, 0.0),
        (0, 3, 30.0, 1.0),
        (2, 1, 20.0, 1.0),
        (5, 1, None, 0.0),
        (9, 1, 50.0, 0.0),
    ]


def test_previous_waste_share_requires_consecutive_weeks(report):
    assert report("weekly_waste_by_region") == [
        (None, 1, 1, 60, 0.0, None),
        (None, 2, 1, 70, 0.0, 0.0),
        (20, 1, 1, 10, 1.0, None),
        (20, 2, 4, 80, 0.75, 1.0),
        (20, 4, 1, 50, 0.0, None),
    ]


def test_nulls_are_reported_as_unmatched_for_both_join_keys(report):
    assert report("unmatched_keys") == [
        ("center_id", None, 1, 70, 2, 2),
        ("meal_id", None, 1, 70, 2, 2),
        ("meal_id", 9, 1, 60, 1, 1),
    ]


def test_price_bins_include_lower_bound_and_floor_negative_prices(report):
    assert report("price_grid_waste") == [
        (0.0, -25.0, 1, 0.0),
        (100.0, 0.0, 1, 0.0),
        (100.0, 50.0, 1, 0.0),
        (100.0, 75.0, 1, 1.0),
        (100.0, 100.0, 1, 1.0),
        (100.0, 125.0, 2, 1.0),
    ]
