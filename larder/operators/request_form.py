"""Request form validation rules and defaults for batch and streaming DataFrames of requests."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, size, when

from larder.functions.numeric import is_missing
from larder.functions.text import names_where
from larder.operators.features import with_discount
from larder.operators.profiling import aggregate_per_column
from larder.runtime.small_data import broadcast_if_small

# Inclusive bounds for the form's numeric inputs.
RANGES = {
    "week": (1, 145),
    "center_id": (10, 200),
    "meal_id": (1000, 3000),
    "base_price": (10.0, 500.0),
    "checkout_price": (10.0, 500.0),
    "op_area": (1.0, 15.0),
    "emailer_for_promotion": (0, 1),
    "homepage_featured": (0, 1),
    "city_code": (500, 800),
    "region_code": (10, 100),
}

# Default values for the form's numeric inputs.
NUMERIC_DEFAULTS = {
    "week": 30,
    "center_id": 55,
    "meal_id": 1885,
    "base_price": 150.0,
    "checkout_price": 136.0,
    "op_area": 4.0,
    "emailer_for_promotion": 0,
    "homepage_featured": 0,
    "city_code": 650,
    "region_code": 34,
}

# Maximum number of choices to inline in the query plan. Larger sets are validated with a join.
_MAX_LISTED_CHOICES = 10_000
_TEXT_INPUTS = ("category", "cuisine", "center_type")


@dataclass(frozen=True)
class RequestForm:
    """Validation rules for scoring requests and default values for missing inputs.

    ``choices`` maps each text input to a list or a single-column DataFrame of distinct allowed values.
    """

    choices: Mapping[str, Sequence[str] | DataFrame]
    ranges: Mapping[str, tuple[float, float]] = field(default_factory=RANGES.copy)
    numeric_defaults: Mapping[str, float] = field(default_factory=NUMERIC_DEFAULTS.copy)

    @classmethod
    def from_dimensions(cls, meals: DataFrame, centers: DataFrame) -> "RequestForm":
        """Build a form from the dimension tables' categories, cuisines and centre types, in code point order."""
        choices_df = meals.unpivot(
            [], ["category", "cuisine"], "input", "choice"
        ).union(centers.unpivot([], ["center_type"], "input", "choice"))
        choices_df = choices_df.dropna().distinct()
        rows = choices_df.take(_MAX_LISTED_CHOICES + 1)
        if len(rows) > _MAX_LISTED_CHOICES:
            return cls(
                {
                    name: choices_df.where(col("input") == name).select("choice")
                    for name in _TEXT_INPUTS
                }
            )
        return cls(
            {
                name: sorted(
                    choice for input_name, choice in rows if input_name == name
                )
                for name in _TEXT_INPUTS
            }
        )

    @property
    def defaults(self) -> dict[str, float | str | None]:
        """The default value of each input. Text inputs default to their first choice, if any."""
        return {
            **self.numeric_defaults,
            **{name: _first_choice(values) for name, values in self.choices.items()},
        }

    def check(self, requests: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
        """Return the requests with any helper columns, and a violation flag per input. Null and NaN are invalid."""
        rules = {
            name: col(name).between(*bounds) for name, bounds in self.ranges.items()
        }
        for name, values in self.choices.items():
            if isinstance(values, DataFrame):
                rules[name] = col(name) == col(f"_offered_{name}")
                requests = requests.join(
                    broadcast_if_small(values.toDF(f"_offered_{name}")),
                    rules[name],
                    "left",
                )
            else:
                rules[name] = col(name).isin(list(values))
        return requests, {
            name: ~coalesce(rule, lit(False)) for name, rule in rules.items()
        }


def _first_choice(values: Sequence[str] | DataFrame) -> str | None:
    if isinstance(values, DataFrame):
        return values.agg(F.min(values.columns[0])).first()[0]
    return next(iter(values), None)


def validate_requests(requests: DataFrame, form: RequestForm) -> DataFrame:
    """Append ``violations`` (the names of invalid inputs) and ``is_valid`` without dropping any requests."""
    joined, violations = form.check(requests)
    checked = joined.withColumn("violations", names_where(violations)).drop(
        *joined.columns[len(requests.columns) :]
    )
    return checked.withColumn("is_valid", size("violations") == 0)


def prepare_requests(requests: DataFrame, form: RequestForm) -> DataFrame:
    """Fill null and NaN inputs with the form's defaults; append ``discount_ratio`` and ``n_defaulted``."""
    fill_exprs, n_defaulted = {}, lit(0)
    for name, default in form.defaults.items():
        column = requests.schema[name]
        fill_exprs[name] = when(
            is_missing(column), lit(default).cast(column.dataType)
        ).otherwise(col(name))
        n_defaulted += is_missing(column).cast("int")
    prepared = with_discount(
        requests.withColumns({**fill_exprs, "n_defaulted": n_defaulted})
    )
    return prepared.select(*requests.columns, "discount_ratio", "n_defaulted")


def count_violations(
    requests: DataFrame, form: RequestForm, by: Sequence[str] = ()
) -> DataFrame:
    """Count requests (``n_requests``) and rule violations (``n_violations``) for each group and input."""
    joined, violations = form.check(requests)
    aggregates = {
        name: {"n_requests": count("*"), "n_violations": count_if(is_invalid)}
        for name, is_invalid in violations.items()
    }
    return aggregate_per_column(joined, aggregates, by)


def compute_range_coverage(
    df: DataFrame, ranges: Mapping[str, tuple[float, float]] = RANGES
) -> DataFrame:
    """For each numeric input, count missing values and values below, inside and above its range."""
    aggregates = {}
    for name, (lower_bound, upper_bound) in ranges.items():
        value = col(name)
        missing = is_missing(df.schema[name])
        aggregates[name] = {
            "n_missing": count_if(missing),
            "n_below": count_if(value < lower_bound),
            "n_inside": count_if(value.between(lower_bound, upper_bound)),
            "n_above": count_if(~missing & (value > upper_bound)),
        }
    return aggregate_per_column(df, aggregates)
