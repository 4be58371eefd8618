"""Intermediate DataFrames shared by several queries."""

from pyspark.sql import DataFrame

from wellspark.plans import surveys, wells
from wellspark.settings import Settings
from wellspark.sources.inputs import InputFolder


def get_wells_in_scope(inputs: InputFolder, settings: Settings) -> DataFrame:
    return wells.get_distinct_wells(
        wells.filter_by_areas(inputs["completions"], settings.areas)
    )


def basic_master(inputs: InputFolder, settings: Settings) -> DataFrame:
    return wells.build_basic_master(
        inputs["completions"], inputs["well_attributes"], settings.areas
    )


def enriched_master(inputs: InputFolder, settings: Settings) -> DataFrame:
    master_df = basic_master(inputs, settings)
    return wells.build_enriched_master(
        master_df, inputs["bottom_holes"], inputs["surface_holes"], settings
    )


def get_survey_outcomes(
    master_df: DataFrame, inputs: InputFolder, settings: Settings
) -> DataFrame:
    wells_df = surveys.select_wells_to_survey(master_df, settings.storage_text)
    return surveys.with_outcomes(wells_df, inputs["survey_responses"])
