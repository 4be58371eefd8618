"""Queries about directional surveys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark import InputFolder, Settings, Target
from wellspark.jobs.configs import merge_existing_configs
from wellspark.jobs.surveys import append_stations, classify_wells, insert_headers
from wellspark.plans import surveys, trajectories
from wellspark.queries import DEFAULT_SETTINGS, shared


def get_survey_import_outcomes(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each well's survey import outcome: loaded, empty, absent or failed."""
    inputs = InputFolder(spark, folder)
    outcomes_df = shared.get_survey_outcomes(
        shared.basic_master(inputs, settings), inputs, settings
    )
    return outcomes_df.select("well_key", "well_name", "api14", "outcome", "entries")


def get_survey_import_coverage(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the number of wells in scope for the import and the share without a survey."""
    return surveys.summarize_coverage(
        get_survey_import_outcomes(spark, folder, settings)
    )


def import_survey_headers(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Insert an initial wellbore configuration for every surveyed well that lacks one."""
    inputs = InputFolder(spark, folder)
    config_table = Target.scratch(spark)["cwb_config"]
    merge_existing_configs(inputs["wellbore_configs"], config_table)
    outcomes_df = shared.get_survey_outcomes(
        shared.enriched_master(inputs, settings), inputs, settings
    )
    return insert_headers(outcomes_df, config_table, settings.run_date)


def import_survey_stations(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flatten each well's survey into ordered stations, and store them as configuration details."""
    inputs = InputFolder(spark, folder)
    target = Target.scratch(spark)
    master_df = shared.basic_master(inputs, settings).select(
        "well_key", "api_fm", "field_name"
    )
    outcomes_df = classify_wells(master_df, inputs["survey_responses"], settings)
    return append_stations(
        outcomes_df, target["cwb_config_details"], target["unusable_stations"]
    )


def simulate_survey_import_resume(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Simulate a restart: run a partial import, rerun it in full, and summarize the result per well."""
    inputs = InputFolder(spark, folder)
    target = Target.scratch(spark)
    config_table = target["cwb_config"]
    details_table = target["cwb_config_details"]
    merge_existing_configs(inputs["wellbore_configs"], config_table)
    master_df = shared.enriched_master(inputs, settings)
    wells_df = master_df.select("well_key", "api_fm", "field_name", "spud_date")
    outcomes_df = classify_wells(wells_df, inputs["survey_responses"], settings)

    # The first run loads headers for about three quarters of the wells and stations for about half.
    key_hash = F.hash("well_key")
    partial_run = outcomes_df.filter(key_hash < 2**30), outcomes_df.filter(key_hash < 0)
    for header_wells_df, station_wells_df in (partial_run, (outcomes_df, outcomes_df)):
        insert_headers(header_wells_df, config_table, settings.run_date)
        append_stations(station_wells_df, details_table, target["unusable_stations"])
    return surveys.summarize_stored_configs(
        outcomes_df, config_table.read(), details_table.read()
    )


def get_survey_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the wellbore inclination between stations, flagging geometrically impossible intervals."""
    responses_df = InputFolder(spark, folder)["survey_responses"]
    return trajectories.compute_inclinations(
        trajectories.build_trajectories(responses_df)
    )


def get_perforation_vertical_depths(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each completion's perforation depths to true vertical depth using its survey."""
    inputs = InputFolder(spark, folder)
    trajectories_df = trajectories.build_trajectories(inputs["survey_responses"])
    return trajectories.compute_perforation_depths(
        inputs["completions"], trajectories_df
    )


def downsample_survey_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample each survey's stations, preserving vertical depth to within one foot."""
    responses_df = InputFolder(spark, folder)["survey_responses"]
    return trajectories.simplify_trajectories(
        trajectories.build_trajectories(responses_df)
    )
