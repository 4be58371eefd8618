"""Helpers for combining boolean column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(*columns: str) -> Column:
    """Check that no given column is null. Unlike ``dropna``, this allows predicate pushdown."""
    return all_of(F.col(name).isNotNull() for name in columns)


def first_matching_label(cases: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null. Null conditions count as false."""
    return F.coalesce(*(F.when(condition, label) for label, condition in cases.items()))
