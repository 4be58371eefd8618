"""Well-level and field-level production reports."""

from pyspark.sql import DataFrame, SparkSession

from wellspark import InputFolder, Settings
from wellspark.plans import field_reports, readings, well_series
from wellspark.plans.wells import label_storage
from wellspark.queries import DEFAULT_SETTINGS, shared


def production_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date ranges missing from each well's history."""
    return well_series.find_reporting_gaps(InputFolder(spark, folder)["readings"])


def monthly_well_production(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly production per well, with producing days, gas-oil ratio and water cut."""
    return well_series.compute_monthly_production(
        InputFolder(spark, folder)["readings"]
    )


def cumulative_and_rolling_production(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily well history with cumulative volumes and a 30-day rolling mean rate for decline plots."""
    return well_series.compute_cumulative_production(
        InputFolder(spark, folder)["readings"]
    )


def shut_in_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each well's shut-in periods with their maximum tubing pressure."""
    return well_series.find_shut_in_periods(InputFolder(spark, folder)["readings"])


def pressure_carry_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Return a continuous daily pressure series per well, forward-filling the last valid value."""
    return well_series.forward_fill_pressures(InputFolder(spark, folder)["readings"])


def completion_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return each completion's share of its well's monthly gas production."""
    return well_series.compute_completion_shares(InputFolder(spark, folder)["readings"])


def recompletion_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare a well's gas rate in the 30 days before and after each new completion starts reporting."""
    return well_series.compute_recompletion_uplift(
        InputFolder(spark, folder)["readings"]
    )


def approx_active_wells(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate counts of producing wells and completions per month, per year and overall."""
    return readings.estimate_active_counts(InputFolder(spark, folder)["readings"])


def get_area_field_totals(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return monthly production and injection by field, with area subtotals and a grand total."""
    inputs = InputFolder(spark, folder)
    master_df = shared.basic_master(inputs, settings)
    labelled_df = label_storage(
        master_df, settings.storage_text, settings.storage_label
    )
    return field_reports.compute_area_field_totals(inputs["readings"], labelled_df)


def get_top_wells_per_field(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top five gas wells per field and year, with their share of field production."""
    inputs = InputFolder(spark, folder)
    return field_reports.rank_top_wells(
        inputs["readings"], shared.basic_master(inputs, settings)
    )


def get_storage_gas_balance(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return gas injection, withdrawal and running balance for each storage field."""
    inputs = InputFolder(spark, folder)
    master_df = shared.basic_master(inputs, settings)
    return field_reports.compute_storage_balance(
        inputs["readings"], master_df, settings.storage_text
    )


def get_field_type_curves(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each field's gas type curve, with wells aligned on their first producing month."""
    inputs = InputFolder(spark, folder)
    return field_reports.build_type_curves(
        inputs["readings"], shared.basic_master(inputs, settings)
    )


def get_approx_pressure_quantiles(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate tubing and casing pressure quantiles per field and year, for setting alarm limits."""
    inputs = InputFolder(spark, folder)
    master_df = shared.basic_master(inputs, settings)
    return field_reports.estimate_pressure_quantiles(inputs["readings"], master_df)
