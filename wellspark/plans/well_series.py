"""Per-well time series.

Every plan first aggregates the readings by day or month, so each window partition has at most one
row per well and calendar day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from wellspark.functions.numbers import safe_ratio, sum_or_zero
from wellspark.functions.times import as_date, start_of_month
from wellspark.operators.joins import skew_join, with_group_aggregates
from wellspark.plans.readings import (
    key_by_well,
    is_producing,
    aggregate_by_well_day,
    aggregate_by_well_month,
)
from wellspark.schemas import GAS, OIL, PRESSURE_COLUMNS, VOLUME_COLUMNS, WATER


def find_reporting_gaps(readings: DataFrame) -> DataFrame:
    """Find the date ranges with no readings between two reported days of a well."""
    daily = aggregate_by_well_day(readings, reports=F.count("*"))
    lagged = daily.withColumn(
        "previous", F.lag("reading_day").over(_daily_well_window())
    )
    return lagged.select(
        "well_key",
        F.date_add("previous", 1).alias("gap_start"),
        F.date_sub("reading_day", 1).alias("gap_end"),
        (F.datediff("reading_day", "previous") - 1).alias("missing_days"),
    ).filter(F.col("missing_days") > 0)


def compute_monthly_production(readings: DataFrame) -> DataFrame:
    """Compute volumes, reported and producing days, gas-oil ratio and water cut per well and month."""
    # A bitmask with one bit per day of the month counts distinct days without a second shuffle.
    day_bit = F.expr("shiftleft(1L, dayofmonth(cast(date_time AS date)))")
    monthly = aggregate_by_well_month(
        readings,
        gas=sum_or_zero(GAS),
        oil=sum_or_zero(OIL),
        water=sum_or_zero(WATER),
        reported_days=F.bit_count(F.bit_or(day_bit)),
        producing_days=F.bit_count(
            F.bit_or(F.when(is_producing(), day_bit).otherwise(0))
        ),
    )
    return monthly.withColumns(
        {
            "gas_oil_ratio": safe_ratio("gas", "oil"),
            "water_cut": safe_ratio("water", F.col("oil") + F.col("water")),
        }
    )


def compute_cumulative_production(readings: DataFrame) -> DataFrame:
    """Compute daily and cumulative gas and oil, and 30-day rolling mean gas over reported days."""
    daily = aggregate_by_well_day(readings, gas=sum_or_zero(GAS), oil=sum_or_zero(OIL))
    cumulative_window = Window.partitionBy("well_key").orderBy("day_no")
    rolling_window = cumulative_window.rangeBetween(-29, 0)
    return (
        daily.withColumn("day_no", F.unix_date("reading_day"))
        .withColumns(
            {
                "cumulative_gas": F.sum("gas").over(cumulative_window),
                "cumulative_oil": F.sum("oil").over(cumulative_window),
                "window_days": F.count("*").over(rolling_window).cast("int"),
                "gas_30_day_mean": F.avg("gas").over(rolling_window),
            }
        )
        .drop("day_no")
    )


def find_shut_in_periods(readings: DataFrame) -> DataFrame:
    """Find each well's periods of consecutive reported days with no production or injection.

    ``resumed`` is false when the period ends because the readings stop.
    """
    daily = aggregate_by_well_day(
        readings,
        flow=F.max(F.greatest(*VOLUME_COLUMNS, F.lit(0.0))),
        tubing=F.max("tubing_pressure"),
    )
    next_is_reported = (
        F.datediff(F.lead("reading_day").over(_daily_well_window()), "reading_day") == 1
    )
    idle_days = daily.withColumn(
        "followed", F.coalesce(next_is_reported, F.lit(False))
    ).filter("flow = 0")
    # Gaps and islands: the date minus the row number is constant across consecutive idle days.
    period_key = F.date_sub("reading_day", F.row_number().over(_daily_well_window()))
    return (
        idle_days.withColumn("run", period_key)
        .groupBy("well_key", "run")
        .agg(
            F.min("reading_day").alias("start_day"),
            F.max("reading_day").alias("end_day"),
            F.count("*").cast("int").alias("idle_days"),
            F.max("tubing").alias("max_tubing_pressure"),
            F.bool_and("followed").alias("resumed"),
        )
        .drop("run")
    )


def forward_fill_pressures(readings: DataFrame) -> DataFrame:
    """Forward-fill each gauge's last positive value, with its age, into a gapless daily series per well."""
    fill_window = _daily_well_window().rowsBetween(Window.unboundedPreceding, 0)
    fill_exprs = {
        "until": F.date_sub(F.lead("reading_day").over(_daily_well_window()), 1)
    }
    gauge_cols = []
    for name in PRESSURE_COLUMNS:
        observed_day = F.when(F.col(name).isNotNull(), F.col("reading_day"))
        fill_exprs[name] = F.last(name, ignorenulls=True).over(fill_window)
        fill_exprs[f"{name}_day"] = F.max(observed_day).over(fill_window)
        age = F.datediff("day", f"{name}_day").alias(
            name.replace("pressure", "age_days")
        )
        gauge_cols += [F.col(name), age]
    days_unreported = F.coalesce(F.datediff("until", "reading_day"), F.lit(0))
    return (
        aggregate_by_well_day(
            readings, **{name: max_valid_pressure(name) for name in PRESSURE_COLUMNS}
        )
        .withColumns(fill_exprs)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), days_unreported)))
        .withColumn("day", F.date_add("reading_day", "offset"))
        .select(
            "well_key",
            F.col("day").alias("reading_day"),
            (F.col("offset") == 0).alias("reported"),
            *gauge_cols,
        )
    )


def max_valid_pressure(name: str) -> Column:
    """Aggregate to the maximum positive value. Gauges report 0 or -999 for a missing value."""
    return F.max(F.when(F.col(name) > 0, F.col(name)))


def compute_completion_shares(readings: DataFrame) -> DataFrame:
    """Compute each completion's share of its well's monthly gas."""
    monthly = (
        _key_by_well_and_completion(readings)
        .groupBy(
            "completion_key",
            start_of_month("date_time").alias("month_start"),
            "well_key",
        )
        .agg(sum_or_zero(GAS).alias("gas"))
    )
    with_totals = with_group_aggregates(
        monthly,
        ["well_key", "month_start"],
        well_gas=F.sum("gas"),
        reporting_completions=F.count("*"),
    )
    return with_totals.withColumn("gas_share", safe_ratio("gas", "well_gas"))


def compute_recompletion_uplift(
    readings: DataFrame, window_days: int = 30
) -> DataFrame:
    """Compare a well's mean daily gas in the ``window_days`` before and after each recompletion."""
    completion_starts = (
        _key_by_well_and_completion(readings)
        .groupBy("completion_key", "well_key")
        .agg(as_date(F.min("date_time")).alias("start_day"))
    )
    first_day = F.min("start_day").over(Window.partitionBy("well_key"))
    comparison_days = (
        completion_starts.select("well_key", "start_day")
        .distinct()
        .withColumn("first_day", first_day)
        .filter(F.col("start_day") > F.col("first_day"))
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(-window_days), F.lit(window_days - 1)))
        )
        .withColumn("reading_day", F.date_add("start_day", "offset"))
    )
    rates = (
        comparison_days.join(
            aggregate_by_well_day(readings, gas=sum_or_zero(GAS)),
            ["well_key", "reading_day"],
        )
        .groupBy("well_key", "start_day")
        .agg(
            F.avg(F.when(F.col("offset") < 0, F.col("gas"))).alias("gas_before"),
            F.avg(F.when(F.col("offset") >= 0, F.col("gas"))).alias("gas_after"),
        )
    )
    joined = skew_join(completion_starts, rates, ["well_key", "start_day"])
    return joined.withColumn("uplift", safe_ratio("gas_after", "gas_before"))


def _daily_well_window() -> WindowSpec:
    return Window.partitionBy("well_key").orderBy("reading_day")


def _key_by_well_and_completion(readings: DataFrame) -> DataFrame:
    return key_by_well(readings.withColumn("completion_key", F.rtrim("well_key")))
