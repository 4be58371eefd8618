"""Numeric string parsing and null-aware arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wellspark.functions import ColumnOrName, as_column
from wellspark.functions.arrays import evaluate_once
from wellspark.functions.text import regexp_full_match

# A mantissa (group 1) with an optional sign, exponent and surrounding spaces.
NUMBER_PATTERN = r" *[+-]?([0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *"


def parse_decimal(text: ColumnOrName, scale: int = 0) -> Column:
    """Parse a numeric string as ``decimal(18, scale)``, rounding half away from zero.

    Returns null on overflow or for invalid input such as ``NaN``, ``1,250`` or ``90 ft``.
    """
    text = as_column(text)
    dtype = DecimalType(18, scale)
    # Check the magnitude as a double first, so that exponents such as 1e-999999999 never reach
    # decimal arithmetic, which would expand all their digits.
    magnitude = F.abs(text.try_cast("double"))
    underflows = magnitude < 10.0 ** -(scale + 1)
    value = F.when(underflows, F.lit(0).cast(dtype)).when(
        magnitude < 1e19, text.try_cast(dtype)
    )
    return F.when(regexp_full_match(text, NUMBER_PATTERN), value)


def sum_or_zero(value: ColumnOrName) -> Column:
    """Return the sum of a group, or 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0.0))


def small_group_median(value: ColumnOrName) -> Column:
    """Return the median of a group of bounded size, such as the days of a month.

    Spark's ``median`` builds a hash table per group, which dominates the cost for tiny groups.
    """

    def compute_median(sorted_values: Column) -> Column:
        low = F.shiftright(F.size(sorted_values) - 1, 1)
        high = F.shiftright(F.size(sorted_values), 1)
        return (F.get(sorted_values, low) + F.get(sorted_values, high)) / 2

    return evaluate_once(F.sort_array(F.collect_list(value)), compute_median)


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    denominator = as_column(denominator)
    return F.when(denominator > 0, F.try_divide(numerator, denominator))
