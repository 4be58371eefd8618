"""Recurring extract of readings from the operations database."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark import schemas
from wellspark.functions.times import start_of_day
from wellspark.operators.columns import conform_to_schema
from wellspark.plans.readings import is_after
from wellspark.settings import Settings
from wellspark.sources.inputs import InputFolder, get_week_partition


def extract_readings(
    source: DataFrame,
    inputs: InputFolder,
    settings: Settings,
    first_day: date | None = None,
) -> None:
    """Land source readings from ``first_day``, if given, through the last settled day.

    The date range is overwritten atomically, so a failed or repeated extract is safe. Each row
    records the run date in ``extracted_on``. The range filter compares the raw column, so it can
    be pushed down to the database.
    """
    in_range = ~is_after(settings.last_settled_day)
    if first_day:
        in_range &= F.col("date_time") >= start_of_day(first_day)
    readings = conform_to_schema(source.filter(in_range), schemas.READINGS)
    week_partitions = range(
        get_week_partition(first_day or date.min),
        get_week_partition(settings.last_settled_day) + 1,
    )
    inputs.landed_readings().replace_where(
        in_range,
        readings.withColumn("extracted_on", F.lit(settings.run_date)),
        week_partitions,
    )
