"""Queries about forecast scripts."""

from pyspark.sql import DataFrame, SparkSession

from wellspark import InputFolder, Settings, Target
from wellspark.jobs.declines import (
    export_scripts,
    import_scripts,
    ingest_exports,
    merge_exports,
)
from wellspark.plans import declines
from wellspark.queries import DEFAULT_SETTINGS, shared
from wellspark.sources.scratch import materialize


def decline_import(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Import the selected scenarios of producing reserves, re-keyed from property number to well."""
    inputs = InputFolder(spark, folder)
    table = Target.scratch(spark)["decline_analyses"]
    import_scripts(
        inputs["reserve_properties"], inputs["decline_lines"], table, settings
    )
    return table.read()


def forecast_export_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load fixed-width forecast exports into a table of script lines."""
    files = InputFolder(spark, folder)["forecast_exports"]
    return ingest_exports(files, Target.scratch(spark)["export_lines"])


def forecast_export_merge(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Import the reserves scripts, then upsert the newly exported scripts."""
    inputs = InputFolder(spark, folder)
    target = Target.scratch(spark)
    table = target["decline_analyses"]
    import_scripts(
        inputs["reserve_properties"], inputs["decline_lines"], table, settings
    )
    lines = ingest_exports(inputs["forecast_exports"], target["export_lines"])
    master = materialize(
        shared.basic_master(inputs, settings).select("well_key", "api_fm")
    )
    merge_exports(lines, master, table, target["unplaced_export_lines"])
    return table.read()


def forecast_export_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write each property's forecast scenarios as fixed-width export text."""
    lines = InputFolder(spark, folder)["decline_lines"]
    target = Target.scratch(spark)
    return export_scripts(
        lines, target.folder / "scripts", target["unfit_decline_lines"]
    )


def decline_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the scripts' curve lines into typed decline parameters with their start dates."""
    return declines.parse_curve_parameters(InputFolder(spark, folder)["decline_lines"])


def decline_scenario_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each property's gas forecast between consecutive reserves reviews."""
    return declines.compare_review_revisions(decline_parameters(spark, folder))


def forecast_versus_actual(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each scenario's monthly gas forecast with the well's actual production."""
    inputs = InputFolder(spark, folder)
    forecasts = declines.forecast_monthly_gas(
        decline_parameters(spark, folder),
        inputs["reserve_properties"],
        settings.last_settled_day,
    )
    return declines.with_actual_gas(forecasts, inputs["readings"])
