"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspark.functions.logic import any_of
from wellspark.operators.joins import with_group_aggregates


def exact_quantiles(
    rows: DataFrame,
    key: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute ``value_count``, ``value_sum`` and one column per named quantile for each key.

    Quantile q is linearly interpolated at position q * (n - 1) of the n sorted values, as in
    Spark's ``percentile``, which holds a whole group in one task's memory. To avoid that, a
    quantile sketch first gives lower and upper bounds for each quantile. Each distinct value
    within the bounds gets its own bin, and each range outside them collapses into a single bin.
    This reduces a group to about ``8 / accuracy`` of its size per quantile before any sorting.
    """
    margin = 4 / accuracy
    bound_quantiles = [
        min(max(q + delta, 0.0), 1.0)
        for q in quantiles.values()
        for delta in (-margin, margin)
    ]
    values = rows.select(*key, value_col).filter(F.col(value_col).isNotNull())
    with_bounds = with_group_aggregates(
        values, key, _ends=F.percentile_approx(value_col, bound_quantiles, accuracy)
    )

    value = F.col(value_col)
    bounds = [
        (F.col("_ends")[i], F.col("_ends")[i + 1])
        for i in range(0, len(bound_quantiles), 2)
    ]
    in_bounds = any_of(value.between(low, high) for low, high in bounds)
    range_index = sum((value > high).cast("int") for _, high in bounds)
    bins = with_bounds.groupBy(*key, F.when(in_bounds, value), range_index).agg(
        F.count("*").alias("_count"),
        F.sum(value_col).alias("_sum"),
        F.min(value_col).alias("_least"),
        F.max(value_col).alias("_greatest"),
    )

    running_window = Window.partitionBy(*key).orderBy("_least")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bins_with_offsets = bins.withColumns(
        {
            "_first": F.sum("_count").over(running_window) - F.col("_count"),
            "_total": F.sum("_count").over(group_window),
        }
    )
    return bins_with_offsets.groupBy(*key).agg(
        F.sum("_count").alias("value_count"),
        F.sum("_sum").alias("value_sum"),
        *(_interpolate_quantile(q).alias(name) for name, q in quantiles.items()),
    )


def _interpolate_quantile(q: float) -> Column:
    position = q * (F.col("_total") - 1)
    lower = _value_at(F.floor(position))
    upper = _value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def _value_at(position: Column) -> Column:
    """Return an aggregate expression for the value at ``position`` in the sorted group.

    The sketch's error guarantee puts the position within or adjacent to a quantile's bounds, so
    it is either in a bin of equal values or is the first or last position in its bin.
    """
    offset = position - F.col("_first")
    in_bin = (offset >= 0) & (offset < F.col("_count"))
    is_bin_max = (offset == F.col("_count") - 1) | (
        F.col("_least") == F.col("_greatest")
    )
    value = (
        F.when(offset == 0, F.col("_least"))
        .when(is_bin_max, F.col("_greatest"))
        .otherwise(
            F.raise_error("a quantile lies outside the bracket that the sketch gave")
        )
    )
    return F.max(F.when(in_bin, value))
