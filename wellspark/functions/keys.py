"""Well, completion and API identifiers.

A completion key such as ``410000003104.02`` is a twelve-character well key followed by a suffix
with the completion number. An API number is the well's public twelve-digit identifier.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellspark.functions import ColumnOrName, as_column
from wellspark.functions.numbers import NUMBER_PATTERN, parse_decimal
from wellspark.functions.text import regexp_extract_full, regexp_full_match

WELL_KEY_LENGTH = 12
SUFFIX_LENGTH = 3
API_LENGTH = 12
MAX_RANK = 50


def extract_well_key(completion_key: ColumnOrName) -> Column:
    return F.substring(completion_key, 1, WELL_KEY_LENGTH)


def completion_rank(completion_key: ColumnOrName) -> Column:
    """Return a completion's recency rank: 2 for ``.02``, or null if the suffix is unparseable.

    Suffixes above ``.50`` mark legacy completions, which rank 0 so that regular ones take priority.
    """
    suffix = F.substring(completion_key, WELL_KEY_LENGTH + 1, SUFFIX_LENGTH)
    raw_rank = suffix.try_cast("decimal(12,2)") * 100
    rank = F.when(raw_rank > MAX_RANK, 0).otherwise(raw_rank.try_cast("int"))
    return F.when(regexp_full_match(suffix, NUMBER_PATTERN), rank)


def extract_api_number(uwi: ColumnOrName) -> Column:
    """Extract the API number from a hyphenated unique well identifier (UWI)."""
    return F.substring(F.replace(uwi, F.lit("-")), 1, API_LENGTH)


def to_api14(api: ColumnOrName) -> Column:
    """Convert an API number to the fourteen-digit format used by the survey service."""
    return F.concat(api, F.lit("00"))


def restore_identifier(value: ColumnOrName, width: int = API_LENGTH) -> Column:
    """Restore the zero-padded form of an identifier that was cast to a numeric type.

    ``8.3E+11`` becomes ``830000000000`` and ``12345.0`` becomes ``000000012345``. Returns null if
    the value is negative, has more than ``width`` digits or is not an exact integer.
    """
    text = as_column(value).cast("string")
    rounded = parse_decimal(text)
    digits = rounded.cast("string")
    mantissa_digits = F.replace(regexp_extract_full(text, NUMBER_PATTERN), F.lit("."))
    # The value is an integer if and only if rounding preserved every significant digit.
    is_integer = F.btrim(mantissa_digits, F.lit("0")) == F.btrim(digits, F.lit("0"))
    return F.when(
        is_integer & rounded.between(0, 10**width - 1), F.lpad(digits, width, "0")
    )
