"""Business rules shared by all waste-risk jobs."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, get, lit, try_divide, when

from larder.functions.numeric import is_finite
from larder.schemas import NUMERIC_FEATURES

# Class names and recommended actions, indexed by label.
CLASS_NAMES = ("Low Waste", "High Waste")
ADVICE = ("standard_fulfilment", "reduce_discount_or_promote")


def is_high_waste(orders: Column, threshold: float | None) -> Column:
    """Check whether orders are at or below the threshold. Returns false if either is null."""
    return coalesce(orders <= lit(threshold).cast("double"), lit(False))


def discount_ratio(base_price: Column, checkout_price: Column) -> Column:
    """Compute the discount as a fraction of the base price, or 0 for a markup.

    Returns null if the base price is 0 or either price is missing or infinite.
    """
    discount = try_divide(base_price - checkout_price, base_price)
    is_defined = is_finite(base_price) & is_finite(checkout_price) & (base_price != 0)
    return when(is_defined, when(discount > 0, discount).otherwise(0.0))


def is_usable() -> Column:
    """Return true if all numeric features are finite, as the models require; otherwise false or null."""
    return reduce(operator.and_, (is_finite(col(name)) for name in NUMERIC_FEATURES))


def predicted_class(high_waste_prob: Column) -> Column:
    """Return 1 if the high-waste probability exceeds 0.5, 0 if it does not, and null if it is null."""
    return (high_waste_prob > 0.5).cast("int")


def class_name(label: Column) -> Column:
    """Return the display name shown to planners for a label."""
    return get(lit(list(CLASS_NAMES)), label)


def advice(label: Column) -> Column:
    """Return the recommended action for an offering with the given label."""
    return get(lit(list(ADVICE)), label)
