"""Raw completion readings: base transformations for other plans, and data quality checks."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspark.functions.keys import extract_well_key
from wellspark.functions.logic import all_of, any_of, first_matching_label, all_not_null
from wellspark.functions.numbers import sum_or_zero
from wellspark.functions.times import as_date, start_of_day, start_of_month
from wellspark.operators.joins import skew_join, with_membership_flag
from wellspark.operators.quantiles import exact_quantiles
from wellspark.schemas import (
    GAS,
    MEASURE_COLUMNS,
    OIL,
    PRESSURE_COLUMNS,
    VOLUME_COLUMNS,
)
from wellspark.sources.scratch import materialize


def has_key_and_time() -> Column:
    """Return whether a reading has a non-null key and timestamp."""
    return all_not_null("well_key", "date_time")


def is_producing() -> Column:
    return (F.col(GAS) > 0) | (F.col(OIL) > 0)


def is_after(day: date) -> Column:
    """Return whether a reading is after ``day``. Uses the raw column to allow predicate pushdown."""
    return F.col("date_time") >= start_of_day(day + timedelta(days=1))


def was_posted_before(day: date) -> Column:
    """Return whether a reading was posted before ``day``; null if ``posted_at`` is null."""
    return F.col("posted_at") < start_of_day(day)


def filter_settled(readings: DataFrame, last_day: date) -> DataFrame:
    """Keep readings up to and including ``last_day``; later days may still be incomplete."""
    return readings.filter(~is_after(last_day))


def key_by_well(readings: DataFrame) -> DataFrame:
    """Keep readings with a key and timestamp, and truncate ``well_key`` to the well level."""
    return readings.filter(has_key_and_time()).withColumn(
        "well_key", extract_well_key("well_key")
    )


def aggregate_by_well_day(readings: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate by ``well_key`` and ``reading_day``.

    The result has at most one row per well and day, however often meters report, so windows and
    joins by well are safe from skew.
    """
    return _aggregate_by_well(
        readings, as_date("date_time").alias("reading_day"), aggregates
    )


def aggregate_by_well_month(readings: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate by ``well_key`` and ``month_start``."""
    return _aggregate_by_well(
        readings, start_of_month("date_time").alias("month_start"), aggregates
    )


def filter_by_completions(readings: DataFrame, completions: DataFrame) -> DataFrame:
    """Keep readings whose full key exactly matches one of the completions."""
    return skew_join(
        readings, completions.select("well_key").distinct(), ["well_key"], "left_semi"
    )


def with_reject_reason(readings: DataFrame, completions: DataFrame) -> DataFrame:
    """Add ``reason``: the first check that the reading fails, or null if it is valid."""
    # Unknown keys are far fewer than known keys, so they can still be broadcast to avoid shuffling
    # the readings long after the completion list has grown too large for that.
    known_keys = completions.select("well_key").distinct()
    unknown_keys = (
        readings.select("well_key").distinct().join(known_keys, "well_key", "left_anti")
    )
    reason = first_matching_label(
        {
            "no_key": F.col("well_key").isNull(),
            "no_time": F.col("date_time").isNull(),
            "unknown_completion": F.col("_unlisted"),
            "no_measures": all_of(F.col(name).isNull() for name in MEASURE_COLUMNS),
            "negative_volume": any_of(F.col(name) < 0 for name in VOLUME_COLUMNS),
            "negative_pressure": any_of(F.col(name) < 0 for name in PRESSURE_COLUMNS),
        }
    )
    flagged = with_membership_flag(
        readings, materialize(unknown_keys), "well_key", "_unlisted"
    )
    return flagged.withColumn("reason", reason).drop("_unlisted")


def get_latest_versions(readings: DataFrame) -> DataFrame:
    """Return the last posted row per completion and time, with a version count and restated flag."""
    measures = F.struct(*MEASURE_COLUMNS)
    return (
        readings.filter(has_key_and_time())
        .groupBy("well_key", "date_time")
        .agg(
            F.max(F.struct("posted_at", *MEASURE_COLUMNS)).alias("latest"),
            F.count("*").alias("versions"),
            (F.min(measures) != F.max(measures)).alias("restated"),
        )
        .select(
            "well_key",
            "date_time",
            *(f"latest.{name}" for name in (*MEASURE_COLUMNS, "posted_at")),
            "versions",
            "restated",
        )
    )


def compute_arrival_lags(readings: DataFrame) -> DataFrame:
    """Summarize readings by arrival lag in days, with the cumulative share that has arrived."""
    per_well = (
        readings.filter(all_not_null("date_time", "posted_at"))
        .groupBy(
            F.datediff(as_date("posted_at"), as_date("date_time")).alias("lag_days"),
            extract_well_key("well_key").alias("well"),
        )
        .agg(F.count("*").alias("readings"), F.sum(GAS).alias("gas"))
    )
    lags = per_well.groupBy("lag_days").agg(
        F.sum("readings").alias("reading_count"),
        F.count("well").alias("wells"),
        sum_or_zero("gas").alias("gas"),
    )
    # One row per distinct lag in days, so this unpartitioned window stays small at any data size.
    running_window = Window.orderBy("lag_days")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reading_count = F.sum("reading_count")
    return lags.withColumn(
        "share_arrived",
        reading_count.over(running_window) / reading_count.over(total_window),
    )


def find_hot_keys(readings: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the completions that account for at least ``min_share`` of the keyed readings.

    The counts are exact: with map-side partial aggregation, a sketch would save little.
    """
    keyed = readings.filter(all_not_null("well_key"))
    counts = keyed.groupBy("well_key").agg(F.count("*").alias("estimated_rows"))
    with_total = counts.withColumn("total_rows", keyed.agg(F.count("*")).scalar())
    return with_total.filter(F.col("estimated_rows") >= min_share * F.col("total_rows"))


def find_gas_spikes(readings: DataFrame, factor: float = 10.0) -> DataFrame:
    """Find readings above ``factor`` times the median positive gas of their completion and month."""
    group_cols = ["well_key", "month_start"]
    gas_readings = readings.filter(has_key_and_time() & (F.col(GAS) > 0)).select(
        "well_key", "date_time", GAS, start_of_month("date_time").alias("month_start")
    )
    # A median lies within one standard deviation of the mean. In log space, this gives a cheap
    # lower bound that prunes nearly every month, but never one with a spike.
    log_gas = F.log(GAS)
    median_lower_bound = F.exp(F.avg(log_gas) - F.stddev_pop(log_gas) - 1e-6)
    group_flags = gas_readings.groupBy(group_cols).agg(
        (F.max(GAS) > factor * median_lower_bound).alias("is_wide")
    )
    candidate_groups = materialize(group_flags.filter("is_wide").select(group_cols))
    candidates = materialize(
        skew_join(gas_readings, candidate_groups, group_cols, "left_semi")
    )
    medians = exact_quantiles(candidates, group_cols, GAS, {"median_gas": 0.5})
    spikes = skew_join(
        candidates, medians, group_cols, where=F.col(GAS) > factor * F.col("median_gas")
    )
    return spikes.select(
        "well_key",
        "date_time",
        GAS,
        "median_gas",
        F.col("value_count").alias("group_readings"),
    )


def estimate_active_counts(readings: DataFrame) -> DataFrame:
    """Estimate distinct producing wells and completions per month, per year and overall.

    HyperLogLog sketches are built once per month and merged for the longer periods. Their
    2^15 registers give a standard error of about 0.6%.
    """
    day = as_date("date_time")
    monthly = (
        readings.filter(has_key_and_time() & is_producing())
        .groupBy(F.year(day).alias("year"), F.month(day).alias("month"))
        .agg(
            F.count("*").alias("readings"),
            F.hll_sketch_agg(F.xxhash64(extract_well_key("well_key")), 15).alias(
                "wells"
            ),
            F.hll_sketch_agg(F.xxhash64("well_key"), 15).alias("completions"),
        )
    )
    periods = monthly.rollup("year", "month").agg(
        F.sum("readings").alias("reading_count"),
        F.hll_sketch_estimate(F.hll_union_agg("wells")).alias("well_count"),
        F.hll_sketch_estimate(F.hll_union_agg("completions")).alias("completion_count"),
    )
    period_name = (
        F.when(F.col("year").isNull(), "all")
        .when(F.col("month").isNull(), F.format_string("%04d", "year"))
        .otherwise(F.format_string("%04d-%02d", "year", "month"))
    )
    return periods.select(
        period_name.alias("period_name"),
        "reading_count",
        "well_count",
        "completion_count",
    )


def _aggregate_by_well(
    readings: DataFrame, period: Column, aggregates: dict[str, Column]
) -> DataFrame:
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return key_by_well(readings).groupBy("well_key", period).agg(*agg_exprs)
