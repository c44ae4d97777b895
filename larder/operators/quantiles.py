"""Exact medians and quantiles without sorting the rows or collecting a group's values in one task.

Spark's exact percentile buffers every distinct value of a group, so here it is only applied to a
histogram. The first scan counts values into narrow logarithmic bins. A bin is *open* (unresolved) if it
contains a target rank and more than one distinct value. Further scans split the open bins until none
remain. Only bin counts are shuffled, and the number of bins per group is bounded regardless of row count.

Integers up to about 4,000 each get their own bin, so order counts normally need a single scan.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exists,
    floor,
    lit,
    log1p,
    percentile,
    signum,
    when,
)

from larder.functions.numeric import finite_or_null
from larder.runtime.scratch import materialize_checkpoint
from larder.runtime.small_data import broadcast_if_small

_BINS_PER_LOG_UNIT = 4096
_PARTS_PER_SPLIT = 8192
_MAX_LISTED_BINS = 200


class ColumnSummary(NamedTuple):
    """Minimum, exact median and maximum of a column; all ``None`` if it has no finite values."""

    least: float | None
    median: float | None
    greatest: float | None


def spread(df: DataFrame, column: str, weight: str | None = None) -> ColumnSummary:
    """Return the minimum, median and maximum of a column's finite values."""
    bins = _count_bins(_binned_rows(df, column, (), weight, {}), ["_bin"], ())
    min_value, median_lower_bound, median_upper_bound, max_value = bins.agg(
        F.min("_least"),
        percentile("_least", 0.5, col("_n")),
        percentile("_greatest", 0.5, col("_n")),
        F.max("_greatest"),
    ).first()
    if median_lower_bound == median_upper_bound:
        return ColumnSummary(min_value, median_lower_bound, max_value)
    return ColumnSummary(
        min_value,
        quantiles(df, column, {"median": 0.5}, weight=weight).first()["median"],
        max_value,
    )


def quantiles(
    df: DataFrame,
    column: str,
    probs: Mapping[str, float],
    by: Sequence[str] = (),
    weight: str | None = None,
    count_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of the finite values of ``column``, one row per group.

    Args:
        probs: Output name and probability of each quantile, such as ``{"q1": 0.25}``.
        by: Grouping columns. Null keys form their own group.
        weight: Name of a frequency weight column.
        count_conditions: Named predicates. Matching rows are counted in the same scan, even if their
            value is missing.
    """
    count_conditions = count_conditions or {}
    binned_df = _binned_rows(df, column, by, weight, count_conditions)
    return _refine_quantiles(
        partial(_filter_unresolved_groups, binned_df, by),
        probs,
        by,
        list(count_conditions),
    )


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles of several columns, one row per ``column_name``. Later scans skip resolved columns."""

    def scan(open_bins: Sequence[Row]) -> DataFrame:
        names = sorted({row["column_name"] for row in open_bins}) or list(columns)
        long_df = df.select(*(col(name).cast("double") for name in names)).unpivot(
            [], names, "column_name", "value"
        )
        return _binned_rows(long_df, "value", ["column_name"], None, {})

    return _refine_quantiles(scan, probs, ["column_name"], [])


def _refine_quantiles(
    scan: Callable[[Sequence[Row]], DataFrame],
    probs: Mapping[str, float],
    by: Sequence[str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Split open bins until none remain, then compute the quantiles from the histogram.

    ``scan`` returns the binned rows. Given a non-empty list of open bins, it may skip all other groups.
    """
    prob_values = list(probs.values())
    keys = [*by, "_bin"]
    bins = materialize_checkpoint(
        _flag_unresolved_bins(_count_bins(scan([]), keys, count_cols), by, prob_values)
    )
    while open_bin_keys := bins.where("_open").select(*keys).take(_MAX_LISTED_BINS + 1):
        open_bins = bins.where("_open")
        if len(open_bin_keys) <= _MAX_LISTED_BINS:
            rebinned_df = _split_unresolved_bins(
                scan(open_bin_keys), open_bins, len(open_bin_keys), keys
            )
        else:
            rebinned_df = _split_unresolved_bins(
                scan([]), open_bins, open_bins.count(), keys
            )
        sub_bins = _count_bins(
            rebinned_df, [*keys, "_parent", "_part"], count_cols
        ).drop("_parent", "_part")
        resolved_bins = bins.where(~col("_open")).drop("_open")
        bins = materialize_checkpoint(
            _flag_unresolved_bins(resolved_bins.unionByName(sub_bins), by, prob_values)
        )

    summary = bins.groupBy(*by).agg(
        percentile("_least", prob_values, col("_n")).alias("_quantiles"),
        *(F.sum(name).alias(name) for name in count_cols),
    )
    quantile_cols = (
        col("_quantiles")[index].alias(name) for index, name in enumerate(probs)
    )
    return summary.select(*by, *count_cols, *quantile_cols)


def _binned_rows(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    weight: str | None,
    count_conditions: Mapping[str, Column],
) -> DataFrame:
    """Assign each row to a logarithmic bin. Rows with no finite value get zero weight, preserving their group."""
    value = finite_or_null(col(column).cast("double"))
    row_weight = col(weight) if weight else lit(1)
    return df.select(
        *by,
        value.alias("_value"),
        floor(signum(value) * log1p(F.abs(value)) * _BINS_PER_LOG_UNIT).alias("_bin"),
        when(value.isNotNull(), row_weight).otherwise(0).alias("_n"),
        *(
            when(condition, row_weight).otherwise(0).alias(name)
            for name, condition in count_conditions.items()
        ),
    )


def _count_bins(
    rows: DataFrame, keys: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.min("_value").alias("_least"),
        F.max("_value").alias("_greatest"),
        *(F.sum(name).alias(name) for name in ("_n", *count_cols)),
    )


def _flag_unresolved_bins(
    bins: DataFrame, by: Sequence[str], probs: Sequence[float]
) -> DataFrame:
    """Flag bins that have multiple distinct values and contain the floor or ceiling of a target rank."""
    running_window = Window.partitionBy(*by).orderBy("_least")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_bins = bins.withColumns(
        {
            "_end": F.sum("_n").over(running_window),
            "_total": F.sum("_n").over(group_window),
        }
    )

    def contains_target_rank(prob: Column) -> Column:
        target_rank = prob * (col("_total") - 1)
        return (col("_end") - col("_n") <= ceil(target_rank)) & (
            floor(target_rank) < col("_end")
        )

    has_multiple_values = ~col("_least").eqNullSafe(col("_greatest"))
    is_open = has_multiple_values & exists(lit(list(probs)), contains_target_rank)
    return ranked_bins.withColumn("_open", is_open).drop("_end", "_total")


def _filter_unresolved_groups(
    rows: DataFrame, by: Sequence[str], open_bins: Sequence[Row]
) -> DataFrame:
    """Filter on the literal keys of unresolved groups, so that predicate pushdown can skip unrelated files."""
    for key in by:
        values = {row[key] for row in open_bins}
        if values and None not in values:
            rows = rows.where(col(key).isin(*values))
    return rows


def _split_unresolved_bins(
    rows: DataFrame, open_bins: DataFrame, n_open: int, keys: Sequence[str]
) -> DataFrame:
    """Return the rows in open bins with their sub-bin: one per value for small bins, otherwise equal-width."""
    bin_ranges = open_bins.select(
        *(col(key).alias(f"_open_{key}") for key in keys),
        col("_least").alias("_parent"),
        col("_greatest").alias("_parent_end"),
        (col("_n") <= _PARTS_PER_SPLIT).alias("_is_small"),
    )
    value = col("_value")
    start = col("_parent")
    end = col("_parent_end")
    key_conditions = [col(key).eqNullSafe(col(f"_open_{key}")) for key in keys]
    matched_df = rows.join(
        broadcast_if_small(bin_ranges, n_open),
        [*key_conditions, value.between(start, end)],
    )
    equal_width_bin = floor((value - start) / (end - start) * _PARTS_PER_SPLIT)
    return matched_df.withColumn(
        "_part", when(col("_is_small"), value).otherwise(equal_width_bin)
    )
