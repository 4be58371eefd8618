"""Queries that fit curves and models to the readings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wellspark import InputFolder, Settings
from wellspark.models import (
    decline_curves,
    fluids,
    gas_forecast,
    pressures,
    profiles,
    regimes,
    reserves,
)
from wellspark.plans.readings import filter_settled
from wellspark.queries import DEFAULT_SETTINGS


def exponential_decline_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit an exponential decline curve to each well's daily gas, as a baseline forecast."""
    return decline_curves.fit_exponential_decline(
        InputFolder(spark, folder)["readings"]
    )


def hyperbolic_decline_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a hyperbolic decline curve to each well's monthly gas, as forecast script parameters."""
    return decline_curves.fit_hyperbolic_decline(InputFolder(spark, folder)["readings"])


def decline_regime_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Segment each well's history at its decline change points and fit each regime."""
    return regimes.detect_decline_regimes(InputFolder(spark, folder)["readings"])


def fitted_forecast_scripts(
    spark: SparkSession, folder: str, scenario: str = "FIT"
) -> DataFrame:
    """Convert the hyperbolic fits to forecast scripts, ready to add to the decline table as a scenario."""
    return reserves.fits_to_scripts(hyperbolic_decline_fit(spark, folder), scenario)


def remaining_gas_reserves(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each well's remaining gas by extrapolating its decline, keeping assumed volumes separate."""
    readings = filter_settled(
        InputFolder(spark, folder)["readings"], settings.last_settled_day
    )
    return reserves.remaining_gas(
        regimes.detect_decline_regimes(readings), settings.run_date
    )


def next_month_gas_forecast(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict each well's gas rate for the month of the last settled day, using earlier months."""
    readings = InputFolder(spark, folder)["readings"]
    return gas_forecast.predict_month(readings, settings.last_settled_day)


def primary_fluid_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each well's primary fluid from production, to fill missing labels and flag suspect ones."""
    inputs = InputFolder(spark, folder)
    return fluids.classify_fluids(inputs["readings"], inputs["well_attributes"])


def tubing_pressure_imputation(
    spark: SparkSession, folder: str, train_before: date = date(2022, 10, 1)
) -> DataFrame:
    """Impute daily tubing pressure from casing pressure and flow, to store instead of zero."""
    return pressures.estimate_tubing_pressure(
        InputFolder(spark, folder)["readings"], train_before
    )


def production_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group wells into four clusters by their first six months' gas profile, to select analogues."""
    readings = InputFolder(spark, folder)["readings"]
    return profiles.cluster_profiles(profiles.build_early_profiles(readings))
