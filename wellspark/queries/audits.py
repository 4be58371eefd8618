"""Data quality queries that audit the source data before it is loaded."""

from pyspark.sql import DataFrame, SparkSession

from wellspark import InputFolder, Settings, Target
from wellspark.jobs.quality import write_trial_sample, validate_readings
from wellspark.jobs.readiness import build_readiness_report
from wellspark.jobs.refresh import RefreshJob
from wellspark.plans import audits, readings
from wellspark.queries import DEFAULT_SETTINGS, shared


def readings_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the raw readings and quarantine invalid rows with a reason."""
    inputs = InputFolder(spark, folder)
    target = Target.scratch(spark)
    inputs.check("readings", "completions")
    quarantine = target["quarantined_readings"]
    validate_readings(
        inputs["readings"], inputs["completions"], target["clean_readings"], quarantine
    )
    return quarantine.read()


def readings_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate repeated and restated readings to the last posted version per completion and time."""
    return readings.get_latest_versions(InputFolder(spark, folder)["readings"])


def readings_late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the arrival lag of readings, to choose how many days a load should wait for late data."""
    return readings.compute_arrival_lags(InputFolder(spark, folder)["readings"])


def heavy_reporting_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot completion keys in the readings feed, such as those with automatic meters."""
    return readings.find_hot_keys(InputFolder(spark, folder)["readings"])


def production_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find gas readings over ten times their completion's baseline, such as decimal point errors."""
    return readings.find_gas_spikes(InputFolder(spark, folder)["readings"])


def source_link_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphan keys that have no match in another source system."""
    return audits.find_orphan_keys(InputFolder(spark, folder))


def overlapping_property_codes(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find completions whose readings the incremental load assigns to more than one well."""
    inputs = InputFolder(spark, folder)
    return audits.find_multi_well_completions(
        inputs["readings"], shared.basic_master(inputs, settings)
    )


def location_mismatch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find completions whose wellhead coordinates do not match the map database."""
    inputs = InputFolder(spark, folder)
    return audits.find_wellhead_mismatches(
        inputs["completions"], inputs["surface_holes"]
    )


def well_table_overflows(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find master values that the well table's schema would reject or cast to null."""
    return audits.find_schema_violations(
        shared.enriched_master(InputFolder(spark, folder), settings)
    )


def well_readiness_report(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run a full refresh, then report wells missing data needed for analysis and rows with no well."""
    target = Target.scratch(spark)
    RefreshJob(InputFolder(spark, folder), target, settings).run()
    return build_readiness_report(target)


def well_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group well keys by shared API numbers and property codes, to find re-keyed wells."""
    inputs = InputFolder(spark, folder)
    return audits.build_identity_groups(
        inputs["completions"], inputs["well_attributes"]
    )


def stratified_trial_sample(
    spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 1
) -> DataFrame:
    """Draw a reproducible sample of wells, stratified by area, with all their rows for trial loads."""
    inputs = InputFolder(spark, folder)
    target = Target.scratch(spark)
    return write_trial_sample(
        inputs["completions"],
        inputs["readings"],
        target["sampled_completions"],
        target["sampled_readings"],
        fraction,
        seed,
    )
