"""Functions for dates, timestamps and ISO-8601 strings.

Timestamps are wall-clock ``timestamp_ntz`` values. Spark's ``date_trunc``, ``date_format`` and
``unix_micros`` convert these through the session time zone, where they may fall in a daylight
saving time (DST) gap, so this module avoids those functions.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellspark.functions import ColumnOrName, as_column
from wellspark.functions.text import regexp_extract_full

_DATE_PATTERN = r"((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})"
_HOUR_PATTERN = r"(?:[01][0-9]|2[0-3])"
_MINUTE_OR_SECOND_PATTERN = r":[0-5][0-9]"
# Capture groups: date, time of day, offset sign, offset magnitude.
_ISO_TIMESTAMP_PATTERN = (
    rf"{_DATE_PATTERN}T({_HOUR_PATTERN}(?:{_MINUTE_OR_SECOND_PATTERN}(?:{_MINUTE_OR_SECOND_PATTERN}(?:\.[0-9]+)?)?)?)"
    rf"(?:Z|([+-])({_HOUR_PATTERN}(?:{_MINUTE_OR_SECOND_PATTERN}){{0,2}}))?"
)
_MAX_UTC_OFFSET = "18:00:00"


def start_of_day(day: ColumnOrName | date) -> Column:
    """Return midnight on the day of the given date or timestamp."""
    day = F.lit(day) if isinstance(day, date) else as_date(day)
    return day.cast("timestamp_ntz")


def as_date(time: ColumnOrName) -> Column:
    return as_column(time).cast("date")


def start_of_week(time: ColumnOrName) -> Column:
    """Return the Monday that starts the week."""
    return F.trunc(as_date(time), "week")


def start_of_month(time: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return F.trunc(as_date(time), "month")


def months_since(day: ColumnOrName, start: ColumnOrName) -> Column:
    """Count calendar months from the month of ``start`` to the month of ``day``."""
    return (F.year(day) - F.year(start)) * 12 + F.month(day) - F.month(start)


def clock_micros(time: ColumnOrName) -> Column:
    """Return wall-clock microseconds since 1970-01-01, ignoring DST."""
    elapsed = as_column(time) - start_of_day(date(1970, 1, 1))
    return (elapsed.cast("decimal(20,6)") * 1_000_000).cast("long")


def parse_day(text: ColumnOrName, allow_time: bool = False) -> Column:
    """Parse a ``yyyy-mm-dd`` date, returning null if it is invalid.

    With ``allow_time``, any suffix starting with a space or ``T`` is ignored.
    """
    return regexp_extract_full(
        text, _DATE_PATTERN + (r"(?s:[ T].*)?" if allow_time else "")
    ).try_cast("date")


def iso_to_local(text: ColumnOrName, zone: str) -> Column:
    """Parse an ISO-8601 string as a local timestamp in ``zone``, truncated to seconds.

    Minutes and seconds are optional in both the time and the offset. A time without an offset is
    treated as UTC. A date alone is not an instant, so it maps to midnight without conversion.
    """
    day, time, sign, offset = (
        regexp_extract_full(text, _ISO_TIMESTAMP_PATTERN, group)
        for group in range(1, 5)
    )
    source_time = F.concat(day, F.lit(" "), F.rpad(time, 8, ":00")).try_cast(
        "timestamp_ntz"
    )
    source_zone = F.when(sign == "", "UTC").when(
        offset <= _MAX_UTC_OFFSET, F.concat(sign, offset)
    )
    utc_time = F.convert_timezone(source_zone, F.lit("UTC"), source_time)
    return F.coalesce(start_of_day(parse_day(text)), utc_to_local(utc_time, zone))


def utc_to_local(time: ColumnOrName, zone: str) -> Column:
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), time)


def local_to_utc(time: ColumnOrName, zone: str) -> Column:
    """Convert local time to UTC, using the pre-transition offset in a DST gap or overlap."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), time)


def format_iso_utc(utc_time: ColumnOrName) -> Column:
    """Format a UTC timestamp as ``yyyy-mm-ddThh:mm:ss.000Z``, truncated to seconds."""
    truncated = F.substring_index(as_column(utc_time).cast("string"), ".", 1)
    return F.concat(F.replace(truncated, F.lit(" "), F.lit("T")), F.lit(".000Z"))
