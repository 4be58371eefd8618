"""Individual load steps, each run on its full input, for tracing data lineage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wellspark import InputFolder, Settings, Target, schemas
from wellspark.functions.keys import (
    extract_api_number,
    completion_rank,
    extract_well_key,
)
from wellspark.operators.columns import conform_to_schema, describe_columns
from wellspark.plans import (
    declines,
    locations,
    production,
    readings,
    sampling,
    surveys,
    wells,
)
from wellspark.queries import DEFAULT_SETTINGS, shared
from wellspark.sources.csv_files import read_csv, write_snapshot
from wellspark.sources.scratch import make_scratch_path


def get_completion_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the well key, rank and API number from each completion's key and UWI."""
    return InputFolder(spark, folder)["completions"].select(
        "well_key",
        "wellhead_uwi",
        extract_well_key("well_key").alias("well"),
        completion_rank("well_key").alias("completion_rank"),
        extract_api_number("wellhead_uwi").alias("api_fm"),
    )


def get_completion_details(spark: SparkSession, folder: str) -> DataFrame:
    """Select the well master columns for every completion."""
    return wells.select_master_columns(InputFolder(spark, folder)["completions"])


def get_completions_in_scope(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the completions in the configured areas."""
    return wells.filter_by_areas(
        InputFolder(spark, folder)["completions"], settings.areas
    )


def get_latest_with_all_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Join each well's latest completion to all its attribute rows; the master keeps only one."""
    inputs = InputFolder(spark, folder)
    latest_df = wells.get_representative_completions(inputs["completions"])
    return wells.join_attributes(latest_df, inputs["well_attributes"])


def get_latest_completion_per_well(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest completion per well across all areas, keeping its full completion key."""
    return wells.get_representative_completions(
        InputFolder(spark, folder)["completions"]
    )


def get_bootstrap_sample(
    spark: SparkSession, folder: str, area_text: str = "Kenai", size: int = 200
) -> DataFrame:
    """Return the fixed-size sample of completions used to bootstrap the tables."""
    return wells.sample_completions(
        InputFolder(spark, folder)["completions"], area_text, size
    )


def get_bottom_holes_in_state(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the map database's raw in-state bottom holes, the master's candidate locations."""
    return locations.filter_by_state(
        InputFolder(spark, folder)["bottom_holes"], settings.state_text
    )


def get_master_with_storage_area(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the basic master with storage wells reassigned to the storage area."""
    master_df = shared.basic_master(InputFolder(spark, folder), settings)
    return wells.label_storage(master_df, settings.storage_text, settings.storage_label)


def get_completions_with_locations(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join every completion to its map location on API number, as the master does."""
    inputs = InputFolder(spark, folder)
    hole_dfs = inputs["bottom_holes"], inputs["surface_holes"]
    locations_df = locations.get_location_per_api(*hole_dfs, settings.state_text)
    return wells.join_locations(
        wells.select_master_columns(inputs["completions"]), locations_df
    )


def create_declared_well_table(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Create the forecasting database's 65-column well table, and load the master into it."""
    table = Target.scratch(spark)["well_information"]
    table.create(schemas.WELL_INFORMATION)
    master_df = shared.enriched_master(InputFolder(spark, folder), settings)
    table.reload(conform_to_schema(master_df, table.schema, missing="null"))
    return table.read()


def profile_well_table_columns(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the well table's columns in order, with the non-null count of each."""
    return describe_columns(create_declared_well_table(spark, folder, settings))


def round_trip_master_snapshot(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write a timestamped CSV snapshot of the master and read it back to simulate a restore."""
    master_df = shared.enriched_master(InputFolder(spark, folder), settings)
    path = write_snapshot(
        master_df, make_scratch_path(spark, "snapshots"), "master", datetime.now()
    )
    return read_csv(spark, path, master_df.schema)


def get_settled_readings(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the readings that are old enough to load as of the run date."""
    return readings.filter_settled(
        InputFolder(spark, folder)["readings"], settings.last_settled_day
    )


def get_readings_with_known_completions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the readings whose completion exists in the operations database."""
    inputs = InputFolder(spark, folder)
    return readings.filter_by_completions(inputs["readings"], inputs["completions"])


def get_readings_in_scope(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the input to a full reload: readings for all completions of the wells in scope."""
    inputs = InputFolder(spark, folder)
    return sampling.filter_by_wells(
        inputs["readings"], shared.get_wells_in_scope(inputs, settings)
    )


def get_readings_by_property_code(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the input to an incremental load: readings matched to wells by property code."""
    inputs = InputFolder(spark, folder)
    property_codes_df = shared.basic_master(inputs, settings).select(
        "property_code", "well_key"
    )
    return production.match_property_codes(inputs["readings"], property_codes_df)


def get_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate all readings by well and day, leaving missing measures null."""
    readings_df = production.truncate_to_day(
        readings.key_by_well(InputFolder(spark, folder)["readings"])
    )
    return production.roll_up(readings_df, production.WELL_DAY_KEY)


def get_forecast_lines_with_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Join every forecast line to its property, before the scenario and reserve filters apply."""
    inputs = InputFolder(spark, folder)
    return declines.join_properties(
        inputs["decline_lines"], inputs["reserve_properties"]
    )


def get_survey_wells(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the wells in scope for the survey import."""
    master_df = shared.enriched_master(InputFolder(spark, folder), settings)
    wells_df = surveys.select_wells_to_survey(master_df, settings.storage_text)
    return wells_df.select("well_key", "well_name", "api_fm", "spud_date", "api14")


def get_stations_from_all_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stations from every successful survey response, including superseded ones."""
    parsed_df = surveys.parse_depths(InputFolder(spark, folder)["survey_responses"])
    return surveys.explode_stations(parsed_df, "response_id", "api14")
