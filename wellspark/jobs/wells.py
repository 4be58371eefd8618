"""Load the well table and export the completion listing."""

from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.operators.changes import apply_changes, find_changes
from wellspark.operators.columns import conform_to_schema
from wellspark.plans import wells
from wellspark.settings import Settings
from wellspark.sources.csv_files import write_snapshot
from wellspark.sources.parquet_tables import ParquetTable, IdempotencyToken
from wellspark.sources.scratch import materialize
from wellspark.sources.tables import Table

# Column names for the perforated interval in the bootstrap well table.
PERFORATION_COLUMNS = {
    "top_perf_md": "TOP PERF (MD)",
    "bottom_perf_md": "BOTTOM PERF (MD)",
}


def reload_basic_master(
    completions: DataFrame, attributes: DataFrame, table: Table, settings: Settings
) -> DataFrame:
    """Truncate and reload the well table, preserving its schema, and return its contents."""
    table.reload(wells.build_basic_master(completions, attributes, settings.areas))
    return table.read()


def publish_master(
    master: DataFrame,
    table: Table,
    snapshot_folder: str,
    run_time: datetime,
    missing: Literal["error", "null"] = "error",
) -> DataFrame:
    """Overwrite the well table, write a dated CSV snapshot, and return the table's contents.

    An existing table keeps its columns and their order, because the forecasting tool depends
    on them. ``missing`` controls how table columns that are absent from the master are handled.
    """
    table.replace(
        conform_to_schema(master, table.schema, missing) if table.exists() else master
    )
    published = table.read()
    write_snapshot(published, snapshot_folder, "well_information", run_time)
    return published


def bootstrap_wells(sample: DataFrame, table: Table) -> None:
    """Drop and re-create the well table, seeding it from a sample of completions."""
    table.replace(
        wells.get_sampled_wells(sample).withColumnsRenamed(PERFORATION_COLUMNS)
    )


def merge_master(
    master: DataFrame, table: ParquetTable, change_log: ParquetTable
) -> DataFrame:
    """Sync the well table to a new master, log the changes, and return the log entries."""
    table.create(master.schema)
    existing = table.read()
    changes = materialize(find_changes(existing, master, "well_key"))
    log_entries = changes.select(
        "well_key",
        "change_kind",
        "changed_columns",
        F.col("old.well_name").alias("old_well_name"),
        F.col("new.well_name").alias("new_well_name"),
    )
    # Write the log first. The token prevents duplicate entries when retrying a run that failed
    # before updating the master.
    token = IdempotencyToken("master changes", table.version)
    if not change_log.has(token):
        change_log.append(
            log_entries.withColumn("master_version", F.lit(token.step + 1)), token
        )
    table.replace(apply_changes(existing, changes, "well_key"))
    return log_entries


def export_listing(completions: DataFrame, folder: str) -> DataFrame:
    """Write the numbered listing to a new folder as globally sorted Parquet, and return it."""
    listing = wells.number_completions(completions)
    listing.orderBy("list_position").write.parquet(folder)
    return listing.sparkSession.read.schema(listing.schema).parquet(folder)
