"""String cleanup helpers and comparisons that match the source databases' collation."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellspark.functions import ColumnOrName, as_column


def normalize_name(text: ColumnOrName) -> Column:
    """Uppercase a name and strip its trailing spaces."""
    return F.upper(F.rtrim(text))


def is_one_of(
    text: ColumnOrName, values: Iterable[str], ignore_case: bool = True
) -> Column:
    """Check whether ``text`` is in ``values``, ignoring case and trailing spaces by default.

    For clean data, pass ``ignore_case=False``: an exact match allows predicate pushdown.
    """
    if not ignore_case:
        return as_column(text).isin(list(values))
    return F.lower(F.rtrim(text)).isin([value.rstrip(" ").lower() for value in values])


def contains_ignore_case(text: ColumnOrName, substring: str) -> Column:
    return F.lower(text).contains(substring.lower())


def regexp_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches. Avoids ``$``, which allows a trailing newline."""
    return as_column(text).rlike(_anchor_pattern(pattern))


def regexp_extract_full(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from a full match, or return an empty string if there is none."""
    return F.regexp_extract(text, _anchor_pattern(pattern), group)


def trim_to_null(text: ColumnOrName) -> Column:
    return F.nullif(F.trim(text), F.lit(""))


def _anchor_pattern(pattern: str) -> str:
    return rf"\A(?:{pattern})\z"
