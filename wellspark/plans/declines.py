"""Forecast scripts: ordered keyword lines per property and scenario.

In the reserves database, a script line's ``well_key`` holds a property number, not a well key.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspark import schemas
from wellspark.functions.keys import extract_well_key
from wellspark.functions.logic import all_not_null
from wellspark.functions.text import (
    regexp_extract_full,
    normalize_name,
    is_one_of,
    regexp_full_match,
)
from wellspark.functions.times import months_since
from wellspark.operators.asof import asof_join
from wellspark.operators.joins import skew_join
from wellspark.operators.ranking import first_per_key
from wellspark.plans.readings import aggregate_by_well_month
from wellspark.settings import Settings

# Keywords that identify decline curve lines.
FLUID_KEYWORDS = ("GAS", "OIL", "WTR")

_SCRIPT_KEY = ["propnum", "scenario"]
_NUMBER_PATTERN = r"([0-9]+(?:\.[0-9]+)?)"
# Capture groups: initial rate, rate unit, months, optional hyperbolic exponent, annual decline (%).
_CURVE_PATTERN = rf" *{_NUMBER_PATTERN} +X +([^ ]+) +{_NUMBER_PATTERN} +MOS +(?:EXP|B/{_NUMBER_PATTERN}) +{_NUMBER_PATTERN} *"
_START_MONTH_PATTERN = r"(0?[1-9]|1[0-2])/((?!0000)[0-9]{4})"
_REVIEW_PATTERN = r"NS(0[1-9]|1[0-2])([0-9]{2})"


def join_properties(lines: DataFrame, properties: DataFrame) -> DataFrame:
    """Join script lines to properties on ``propnum``. Duplicate keys on either side fan out."""
    return skew_join(
        lines.withColumnRenamed("well_key", "propnum"), properties, ["propnum"]
    )


def select_scripts(
    properties: DataFrame, lines: DataFrame, settings: Settings
) -> DataFrame:
    """Return the lines for the configured scenarios, areas and reserve category, keyed by well."""
    selected_properties = properties.filter(
        is_one_of("area", settings.reserve_areas)
        & is_one_of("rsv_cat", [settings.reserve_category])
    )
    return (
        join_properties(
            lines.filter(is_one_of("qualifier", settings.scenarios)),
            selected_properties,
        )
        .withColumn("well_key", extract_well_key("property_code"))
        .select(schemas.DECLINE_LINES.names)
    )


def parse_curve_parameters(lines: DataFrame) -> DataFrame:
    """Parse each distinct curve line into typed parameters, dated by the preceding ``START``."""
    scripts = lines.filter(
        all_not_null("well_key", "qualifier", "sequence_no")
    ).withColumns(
        {"propnum": F.col("well_key"), "scenario": normalize_name("qualifier")}
    )
    curves = scripts.filter(
        F.col("keyword").isin(*FLUID_KEYWORDS)
        & regexp_full_match("expression_text", _CURVE_PATTERN)
    ).distinct()
    rate, unit, months, exponent, percent = (
        regexp_extract_full("expression_text", _CURVE_PATTERN, group)
        for group in range(1, 6)
    )
    return asof_join(
        curves, _parse_start_dates(scripts), _SCRIPT_KEY, "sequence_no", "applies_from"
    ).select(
        *_SCRIPT_KEY,
        "sequence_no",
        F.col("keyword").alias("fluid"),
        "start_date",
        rate.try_cast("double").alias("initial_rate"),
        unit.alias("rate_unit"),
        months.try_cast("double").alias("duration_months"),
        F.coalesce(exponent.try_cast("double"), F.lit(0.0)).alias("b_factor"),
        percent.try_cast("double").alias("decline_percent"),
    )


def compare_review_revisions(parameters: DataFrame) -> DataFrame:
    """Compare each property's first gas curve in a reserves review with the previous review's."""
    gas_curves = parameters.filter(
        (F.col("fluid") == "GAS") & regexp_full_match("scenario", _REVIEW_PATTERN)
    )
    month, year = (
        regexp_extract_full("scenario", _REVIEW_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    reviews = first_per_key(
        gas_curves, _SCRIPT_KEY, ["sequence_no", "initial_rate", "decline_percent"]
    )
    review_window = Window.partitionBy("propnum").orderBy("review_date")
    return (
        reviews.withColumn("review_date", F.make_date(2000 + year, month, F.lit(1)))
        .select(
            *_SCRIPT_KEY,
            "review_date",
            "initial_rate",
            "decline_percent",
            F.lag("scenario").over(review_window).alias("previous_scenario"),
            F.lag("initial_rate").over(review_window).alias("previous_rate"),
            F.lag("decline_percent")
            .over(review_window)
            .alias("previous_decline_percent"),
        )
        .withColumn("rate_ratio", F.try_divide("initial_rate", "previous_rate"))
    )


def forecast_monthly_gas(
    parameters: DataFrame, properties: DataFrame, end_date: date
) -> DataFrame:
    """Forecast gas per well, scenario and month up to ``end_date``.

    Uses each script's first gas curve. Monthly volume is the mid-month Arps rate multiplied by the
    number of days in the month.
    """
    curves = first_per_key(
        parameters.filter((F.col("fluid") == "GAS") & all_not_null("start_date")),
        _SCRIPT_KEY,
        [
            "sequence_no",
            "initial_rate",
            "duration_months",
            "b_factor",
            "decline_percent",
        ],
    )
    wells = properties.select(
        "propnum", extract_well_key("property_code").alias("well_key")
    )
    horizon_months = months_since(F.lit(end_date), "start_date") + 1
    decline = F.col("decline_percent") / 100 * (F.col("month_no") + 0.5) / 12
    b = F.col("b_factor")
    rate_factor = F.when(b == 0, F.exp(-decline)).otherwise(
        F.pow(1 + b * decline, -1 / b)
    )
    monthly_gas = (
        F.dayofmonth(F.last_day("month_start")) * F.col("initial_rate") * rate_factor
    )
    return (
        skew_join(
            curves, wells.filter(all_not_null("well_key")).distinct(), ["propnum"]
        )
        .withColumn(
            "months", F.ceil(F.least("duration_months", horizon_months)).cast("int")
        )
        .filter(F.col("months") > 0)
        .withColumn("month_no", F.explode(F.sequence(F.lit(0), F.col("months") - 1)))
        .withColumn("month_start", F.add_months("start_date", "month_no"))
        .groupBy("well_key", "scenario", "month_start")
        .agg(F.sum(monthly_gas).alias("forecast_gas"))
    )


def with_actual_gas(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """Add each well's actual monthly gas production and its ratio to the forecast."""
    actuals = aggregate_by_well_month(readings, actual_gas=F.sum(schemas.GAS))
    joined = skew_join(forecasts, actuals, ["well_key", "month_start"], "left")
    return joined.withColumn("attainment", F.try_divide("actual_gas", "forecast_gas"))


def _parse_start_dates(scripts: DataFrame) -> DataFrame:
    start_lines = first_per_key(
        scripts.filter(F.col("keyword") == "START"),
        [*_SCRIPT_KEY, "sequence_no"],
        [F.desc_nulls_last("expression_text")],
    )
    month, year = (
        regexp_extract_full("expression_text", _START_MONTH_PATTERN, group).try_cast(
            "int"
        )
        for group in (1, 2)
    )
    return start_lines.select(
        *_SCRIPT_KEY,
        (F.col("sequence_no").cast("long") + 1).alias("applies_from"),
        F.make_date(year, month, F.lit(1)).alias("start_date"),
    )
