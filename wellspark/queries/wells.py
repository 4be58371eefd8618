"""Queries about wells, completions and their locations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wellspark import InputFolder, Settings, Target, schemas
from wellspark.jobs.wells import (
    PERFORATION_COLUMNS,
    bootstrap_wells,
    export_listing,
    publish_master,
)
from wellspark.plans import locations, wells
from wellspark.queries import DEFAULT_SETTINGS, shared
from wellspark.sources.csv_files import read_csv, write_csv
from wellspark.sources.scratch import make_scratch_path


def well_master_enriched(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Overwrite the well table with the location-enriched master and save a timestamped CSV snapshot."""
    target = Target.scratch(spark)
    table = target["well_information"]
    table.create(schemas.ENRICHED_MASTER)
    master_df = shared.enriched_master(InputFolder(spark, folder), settings)
    return publish_master(master_df, table, target.folder / "snapshots", datetime.now())


def bootstrap_well_table(
    spark: SparkSession, folder: str, area_text: str = "Kenai", size: int = 200
) -> DataFrame:
    """Create an initial well table from a fixed-size sample of one area's completions."""
    table = Target.scratch(spark)["well_information"]
    sample_df = wells.sample_completions(
        InputFolder(spark, folder)["completions"], area_text, size
    )
    bootstrap_wells(sample_df, table)
    return table.read().withColumnsRenamed(
        {new: old for old, new in PERFORATION_COLUMNS.items()}
    )


def ingest_attribute_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the well attributes to CSV for editing, then read them back the way the loads do."""
    path = make_scratch_path(spark, "well_attributes")
    write_csv(InputFolder(spark, folder)["well_attributes"], path)
    return read_csv(spark, path, schemas.WELL_ATTRIBUTES)


def get_well_locations(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return typed bottom-hole records from the map database, joined to their wellheads."""
    inputs = InputFolder(spark, folder)
    bottom_holes_df = inputs["bottom_holes"]
    surface_holes_df = inputs["surface_holes"]
    return locations.join_hole_locations(
        bottom_holes_df, surface_holes_df, settings.state_text
    )


def get_top_completions_with_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Return each well's latest completions, including ties, for reviewing the master's tie-breaks."""
    return wells.get_latest_completions_with_ties(
        InputFolder(spark, folder)["completions"]
    )


def completions_sorted_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Write all completions as one numbered listing, ordered by area and field."""
    return export_listing(
        InputFolder(spark, folder)["completions"], make_scratch_path(spark, "listing")
    )


def repair_api_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Repair API numbers corrupted by a numeric cast, and compare them with the UWI."""
    return wells.repair_api_numbers(InputFolder(spark, folder)["completions"])


def find_nearest_offset_wells(spark: SparkSession, folder: str) -> DataFrame:
    """Find each bottom hole's three nearest neighbours within 500 metres, for spacing studies."""
    return locations.find_nearest_neighbours(InputFolder(spark, folder)["bottom_holes"])


def cluster_well_pads(spark: SparkSession, folder: str) -> DataFrame:
    """Infer drilling pads as connected components of wellheads at most 30 metres apart."""
    return locations.assign_pads(InputFolder(spark, folder)["surface_holes"])
