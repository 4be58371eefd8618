"""Queries about wellbore configurations."""

from pyspark.sql import DataFrame, SparkSession

from wellspark import InputFolder, Settings, Target, schemas
from wellspark.jobs.configs import (
    merge_existing_configs,
    quarantine_requests,
    ingest_requests,
)
from wellspark.jobs.surveys import insert_headers
from wellspark.plans import configs
from wellspark.queries import DEFAULT_SETTINGS, shared


def config_intake_accepted(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate, encode and number the requests, and append the valid ones as configurations."""
    inputs = InputFolder(spark, folder)
    target = Target.scratch(spark)
    merge_existing_configs(inputs["wellbore_configs"], target["cwb_config"])
    return _ingest_requests(inputs, target, settings)


def config_intake_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid requests, each with its first validation failure."""
    requests = InputFolder(spark, folder)["config_requests"]
    return quarantine_requests(requests, Target.scratch(spark)["rejected_requests"])


def config_union_batches(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the configuration table from stored rows, survey headers and requests, tagged by origin."""
    inputs = InputFolder(spark, folder)
    target = Target.scratch(spark)
    outcomes = shared.get_survey_outcomes(
        shared.enriched_master(inputs, settings), inputs, settings
    )
    table = target["cwb_config"]
    table.create(schemas.WELLBORE_CONFIGS)
    table.append(inputs["wellbore_configs"])
    headers = insert_headers(outcomes, table, settings.run_date)
    accepted = _ingest_requests(inputs, target, settings)
    return configs.with_origin(table.read(), survey=headers, form=accepted)


def config_validity_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the configuration log into non-overlapping validity periods per well."""
    return configs.build_validity_periods(
        InputFolder(spark, folder)["wellbore_configs"]
    )


def production_with_config(spark: SparkSession, folder: str) -> DataFrame:
    """Join each reading to the configuration effective at its timestamp, for pressure calculations."""
    inputs = InputFolder(spark, folder)
    readings = inputs["readings"].select(
        "well_key", "date_time", schemas.GAS, *schemas.PRESSURE_COLUMNS
    )
    return configs.with_effective_config(readings, inputs["wellbore_configs"]).select(
        *readings.columns, "config_time", "wb_config_id", "flow_path", "datum_md_depth"
    )


def _ingest_requests(
    inputs: InputFolder, target: Target, settings: Settings
) -> DataFrame:
    return ingest_requests(
        inputs["config_requests"],
        target["cwb_config"],
        target["accepted_requests"],
        target["rejected_requests"],
        settings.run_date,
    )
