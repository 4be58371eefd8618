"""Gas rate aggregations used for curve fitting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.functions.numbers import small_group_median
from wellspark.functions.times import start_of_month
from wellspark.plans.readings import aggregate_by_well_day
from wellspark.schemas import GAS

DAYS_PER_YEAR = 365.25


def flowing_days(readings: DataFrame) -> DataFrame:
    """Return ``well_key``, ``reading_day`` and ``gas`` for well days with positive total gas."""
    return aggregate_by_well_day(readings, gas=F.sum(GAS)).filter(F.col("gas") > 0)


def compute_median_rates(
    readings: DataFrame, period: Column, *aggs: Column
) -> DataFrame:
    """Compute ``rate``, the median gas on flowing days, per well and period of ``reading_day``.

    The median is robust to misplaced decimal points and partial days. Rows are repartitioned by
    well only, so downstream windows and aggregations by well need no further shuffle.
    """
    well_days = flowing_days(readings).repartition("well_key")
    return well_days.groupBy("well_key", period).agg(
        small_group_median("gas").alias("rate"), *aggs
    )


def compute_monthly_rates(readings: DataFrame, *aggs: Column) -> DataFrame:
    return compute_median_rates(
        readings, start_of_month("reading_day").alias("month_start"), *aggs
    )
