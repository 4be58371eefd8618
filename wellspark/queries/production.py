"""Queries that build the production history, alone or with the other target tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wellspark import InputFolder, Settings, Target
from wellspark.jobs.production import (
    append_new_days,
    bootstrap_history,
    reload_history,
    reload_history_in_batches,
    upsert_late_days,
)
from wellspark.jobs.refresh import RefreshJob
from wellspark.jobs.wells import reload_basic_master
from wellspark.plans import audits, production, wells
from wellspark.plans.readings import key_by_well, filter_settled, was_posted_before
from wellspark.queries import DEFAULT_SETTINGS, shared

# Incremental loads first replay the previous run, using only the readings posted before this date.
PREVIOUS_RUN_DATE = date(2022, 12, 1)


def production_full_reload(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rebuild the daily history of the wells in scope from all settled completion readings."""
    inputs = InputFolder(spark, folder)
    history_table = Target.scratch(spark)["production_history"]
    reload_history(
        inputs["readings"],
        shared.get_wells_in_scope(inputs, settings),
        history_table,
        settings,
    )
    return history_table.read()


def production_load_restart(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Stop a history reload after half its batches, resume it, and summarize the result by month."""
    inputs = InputFolder(spark, folder)
    target = Target.scratch(spark)
    readings_df = inputs["readings"]
    wells_df = shared.get_wells_in_scope(inputs, settings)
    reload_history_in_batches(
        readings_df, wells_df, target["production_history"], settings, at_most=2
    )
    reload_history_in_batches(
        readings_df, wells_df, target["production_history"], settings
    )
    return production.summarize_by_month(target["production_history"].read())


def production_incremental_load(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    previous_run: date = PREVIOUS_RUN_DATE,
) -> DataFrame:
    """Return the history after two runs that append only the days past each well's watermark."""
    inputs = InputFolder(spark, folder)
    target = Target.scratch(spark)
    readings_df = inputs["readings"]
    history_table = target["booked_history"]
    master_df = reload_basic_master(
        inputs["completions"],
        inputs["well_attributes"],
        target["well_master"],
        settings,
    )
    previous_readings_df = readings_df.filter(was_posted_before(previous_run))
    append_new_days(
        previous_readings_df, master_df, history_table, settings.on(previous_run)
    )
    append_new_days(readings_df, master_df, history_table, settings)
    return history_table.read()


def incremental_drift_audit(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    previous_run: date = PREVIOUS_RUN_DATE,
) -> DataFrame:
    """Return the well-days where the incremental history differs from a full reload.

    Drift is caused by late-arriving readings or inconsistent property codes.
    """
    inputs = InputFolder(spark, folder)
    wells_df = shared.get_wells_in_scope(inputs, settings)
    full_reload_df = production.build_daily_history(
        inputs["readings"], wells_df, settings.last_settled_day
    )
    incremental_df = production_incremental_load(spark, folder, settings, previous_run)
    return audits.find_history_drift(incremental_df, full_reload_df)


def production_late_upsert(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    previous_run: date = PREVIOUS_RUN_DATE,
) -> DataFrame:
    """Upsert late and new readings into a previous run's history and report how each day changed."""
    inputs = InputFolder(spark, folder)
    history_table = Target.scratch(spark)["production_history"]
    readings_df = inputs["readings"]
    wells_df = shared.get_wells_in_scope(inputs, settings)
    previous_readings_df = readings_df.filter(was_posted_before(previous_run))
    reload_history(
        previous_readings_df, wells_df, history_table, settings.on(previous_run)
    )
    return upsert_late_days(
        readings_df, wells_df, history_table, settings, previous_run
    )


def bootstrap_production_table(
    spark: SparkSession, folder: str, area_text: str = "Kenai", size: int = 200
) -> DataFrame:
    """Bootstrap the history with the unaggregated readings of a fixed-size sample of completions."""
    inputs = InputFolder(spark, folder)
    history_table = Target.scratch(spark)["sample_history"]
    sample_df = wells.sample_completions(inputs["completions"], area_text, size)
    bootstrap_history(inputs["readings"], sample_df, history_table)
    return history_table.read()


def production_by_timestamp(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate settled readings by well and exact timestamp, and number them chronologically."""
    readings_df = InputFolder(spark, folder)["readings"]
    return production.build_history_by_timestamp(readings_df, settings.last_settled_day)


def production_zero_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate all readings by well and day, zero-filling volumes for tools that reject nulls."""
    return production.build_zero_filled_history(InputFolder(spark, folder)["readings"])


def history_freshness(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each well's latest settled reading date and whether it is stale as of the run date."""
    inputs = InputFolder(spark, folder)
    last_settled_day = settings.last_settled_day
    settled_df = key_by_well(filter_settled(inputs["readings"], last_settled_day))
    return production.compute_freshness(
        wells.get_distinct_wells(inputs["completions"]), settled_df, last_settled_day
    )


def full_refresh_run(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Refresh all five target tables in dependency order and return their row counts."""
    return RefreshJob(InputFolder(spark, folder), Target.scratch(spark), settings).run()
