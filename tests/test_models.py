"""Tests for curve fits against known curves and grid search, and for ML models on held-out data."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import A, B, C, count_rows, create_df, make_reading
from tests.comparison import run_reference_sql
from wellspark import InputFolder
from wellspark.models import (
    decline_curves,
    fluids,
    gas_forecast,
    pressures,
    profiles,
    regimes,
    reserves,
)
from wellspark.plans.declines import parse_curve_parameters, forecast_monthly_gas
from wellspark.queries import models
from wellspark.queries.statements import load_sql
from wellspark.schemas import GAS

MONTHLY_RATES_SQL = """
    SELECT well, date_trunc('month', day) AS month, median(gas) AS rate
    FROM (
        SELECT left(well_key, 12) AS well, date_time::DATE AS day, sum(gas_production_volume) AS gas
        FROM readings WHERE well_key IS NOT NULL AND date_time IS NOT NULL GROUP BY ALL
    )
    WHERE gas > 0 GROUP BY ALL ORDER BY ALL
"""


def log_decline_curve(decline, b, years):
    return -np.log1p(np.maximum(b, 1e-12) * decline * years) / np.maximum(b, 1e-12)


def least_rmse_on_a_grid(years, log_rates):
    declines = np.append(0, np.geomspace(1e-3, 10, 300))[:, None, None]
    curves = log_decline_curve(declines, np.linspace(0, 2, 41)[:, None], years)
    return (log_rates - curves).std(axis=-1).min()


def make_daily_readings(well, rates):
    days = (date(2021, 1, 4) + timedelta(days=n) for n in range(len(rates)))
    return [
        make_reading(well, str(day), gas=float(rate)) for day, rate in zip(days, rates)
    ]


def test_fit_hyperbolas_recovers_curves_across_parameter_range():
    rng = np.random.default_rng(0)
    cases = [
        (d, b, n)
        for d in (0, 0.02, 0.7, 4, 10)
        for b in (0, 0.01, 0.9, 2)
        for n in (6, 400)
    ]
    years = [np.arange(n) / 12 for _, _, n in cases]
    exact_curves = [
        5 + log_decline_curve(d, b, t) for (d, b, _), t in zip(cases, years)
    ]
    fits = decline_curves.fit_hyperbolas(pd.Series(years), pd.Series(exact_curves))
    assert fits.log_rmse.max() < 1e-3
    assert fits.initial_rate.tolist() == pytest.approx(
        [np.exp(5)] * len(cases), rel=0.01
    )

    noisy_curves = [y + np.cumsum(rng.normal(0, 0.3, len(y))) for y in exact_curves]
    fits = decline_curves.fit_hyperbolas(pd.Series(years), pd.Series(noisy_curves))
    assert (
        fits.log_rmse
        <= np.array(list(map(least_rmse_on_a_grid, years, noisy_curves))) + 1e-4
    ).all()


def test_hyperbolic_fits_are_no_worse_than_grid_search(spark, rough_folder):
    fits_df = models.hyperbolic_decline_fit(spark, rough_folder)
    fits_by_well = {row.well_key: row for row in fits_df.collect()}
    for well, monthly_pdf in (
        run_reference_sql(MONTHLY_RATES_SQL, rough_folder).to_pandas().groupby("well")
    ):
        monthly_pdf = monthly_pdf.loc[monthly_pdf.rate.idxmax() :]
        if len(monthly_pdf) < 6:
            continue
        fit = fits_by_well.pop(well)
        log_rates = np.log(monthly_pdf.rate.to_numpy())
        month_indices = (
            monthly_pdf.month.dt.year * 12 + monthly_pdf.month.dt.month
        ).to_numpy()
        years = (month_indices - month_indices[0]) / 12
        assert (fit.peak_month, fit.months) == (
            monthly_pdf.month.iloc[0].date(),
            len(monthly_pdf),
        )
        fitted = np.log(fit.initial_rate) + log_decline_curve(
            fit.yearly_decline, fit.b_factor, years
        )
        assert fit.log_rmse == pytest.approx(
            np.sqrt(np.mean((fitted - log_rates) ** 2))
        )
        assert fit.log_rmse <= least_rmse_on_a_grid(years, log_rates) + 1e-5
    assert not fits_by_well


def test_regimes_split_on_workover_and_decline_change_but_not_spikes(spark):
    rng = np.random.default_rng(1)
    day = np.arange(700)
    years = day / 365.25
    noise = np.exp(rng.normal(0, 0.05, 700))
    spiky_rates = 500 * np.exp(-0.3 * years) * noise * np.where(day % 45 == 0, 100, 1)
    workover_rates = 500 * np.exp(-0.3 * years) * np.where(day >= 210, 2, 1) * noise
    workover_rates *= np.exp(-2.7 * np.maximum(day - 490, 0) / 365.25)
    rows = (
        make_daily_readings(A, spiky_rates)
        + make_daily_readings(B, workover_rates)
        + make_daily_readings(C, [7, 0])
        + [make_reading(C, None, gas=1)]
    )
    regimes_df = regimes.detect_decline_regimes(create_df(spark, "readings", rows))
    spiky, first, second, third, short = sorted(regimes_df.collect())

    assert (spiky.flowing_days, spiky.is_current, spiky.rate_step) == (700, True, None)
    assert (spiky.initial_rate, spiky.yearly_decline) == pytest.approx(
        (500, 0.3), rel=0.05
    )
    assert (first.flowing_days, second.start_day) == (
        210,
        first.end_day + timedelta(days=1),
    )
    assert second.rate_step == pytest.approx(2, rel=0.05)
    assert (third.flowing_days, third.yearly_decline) == pytest.approx(
        (210, 3), rel=0.1
    )
    assert [regime.is_current for regime in (first, second, third)] == [
        False,
        False,
        True,
    ]
    assert (short.initial_rate, short.yearly_decline) == pytest.approx((7, 0))


def test_generated_forecast_scripts_reproduce_fitted_rates(spark):
    curve_params = {A: (0.0, 0.0), B: (0.9, 1e-9), C: (10.0, 2.0)}
    base_schema = (
        "well_key string, peak_month date, initial_rate double, yearly_decline double"
    )
    fits = [
        (well, date(2021, 3, 1), 800.0, *params)
        for well, params in curve_params.items()
    ]
    scripts_df = reserves.fits_to_scripts(
        create_df(spark, f"{base_schema}, b_factor double", fits), "FIT", 12
    )
    properties_df = create_df(
        spark, "reserve_properties", [(well, well) for well in curve_params]
    )
    forecasts = forecast_monthly_gas(
        parse_curve_parameters(scripts_df), properties_df, date(2030, 1, 1)
    ).collect()
    assert len(forecasts) == 36
    for well, _, month, gas in forecasts:
        rate = 800 * np.exp(
            log_decline_curve(
                *curve_params[well], month.year - 2021 + (month.month - 3) / 12
            )
        )
        assert gas == pytest.approx(rate * pd.Timestamp(month).days_in_month, rel=1e-5)


def test_every_fitted_well_has_parseable_script(spark, rough_folder):
    parsed_df = parse_curve_parameters(
        models.fitted_forecast_scripts(spark, rough_folder)
    )
    fits_df = models.hyperbolic_decline_fit(spark, rough_folder)
    assert count_rows(parsed_df, "propnum", "start_date") == count_rows(
        fits_df, "well_key", "peak_month"
    )


def test_remaining_gas_matches_future_production(spark):
    day = np.arange(4000)
    lifetime_rates = np.where(day < 140, 100, 600 * np.exp(-0.6 * day / 365.25))
    rows = make_daily_readings(A, lifetime_rates[:420]) + make_daily_readings(
        B, 4 * np.exp(-day[:420] / 365.25)
    )
    rows += make_daily_readings(C, np.linspace(20, 30, 420)) + make_daily_readings(
        "idle", lifetime_rates[140:240]
    )
    regimes_df = regimes.detect_decline_regimes(create_df(spark, "readings", rows))
    run_date = max(row["date_time"] for row in rows).date()
    declining, depleted, rising, idle = sorted(
        reserves.remaining_gas(regimes_df, run_date).collect()
    )
    future_rates = lifetime_rates[420:][lifetime_rates[420:] >= 10]
    assert declining.remaining_gas == pytest.approx(future_rates.sum(), rel=0.01)
    assert declining.remaining_years == pytest.approx(
        len(future_rates) / 365.25, rel=0.01
    )
    assert (declining.assumed_decline, declining.assumed_gas) == (None, None)
    assert depleted.remaining_gas == 0
    assert rising.fitted_decline < 0 and not rising.is_idle
    assert (rising.assumed_decline, rising.remaining_gas) == (0.05, None)
    assert (idle.is_idle, idle.assumed_decline, idle.remaining_gas) == (
        True,
        None,
        None,
    )
    assert min(rising.assumed_gas, idle.assumed_gas) > 0


def test_gas_forecast_outperforms_naive_baseline(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    forecast_pdf = (
        models.next_month_gas_forecast(spark, folder).orderBy("well_key").toPandas()
    )
    rates_pdf = (
        run_reference_sql(MONTHLY_RATES_SQL, folder)
        .to_pandas()
        .pivot(index="well", columns="month")
    )
    rates_pdf = rates_pdf["rate"].dropna(subset=["2022-12-01"])
    assert forecast_pdf.well_key.tolist() == rates_pdf.index.tolist()
    np.testing.assert_allclose(forecast_pdf.last_rate, rates_pdf["2022-12-01"])
    np.testing.assert_allclose(forecast_pdf.actual_rate, rates_pdf["2023-01-01"])
    predictions = forecast_pdf.predicted_rate, forecast_pdf.last_rate
    model_error, baseline_error = (
        np.log(predicted / forecast_pdf.actual_rate).abs().mean()
        for predicted in predictions
    )
    assert model_error < 0.9 * baseline_error


def test_gas_forecast_does_not_leak_future_data(spark, rough_folder):
    readings_df = InputFolder(spark, rough_folder)["readings"]
    with_future_df, without_future_df = (
        gas_forecast.predict_month(df, date(2023, 1, 1)).select(
            "well_key", "predicted_rate"
        )
        for df in (readings_df, readings_df.where("date_time < '2023-01-01'"))
    )
    assert dict(with_future_df.collect()) == pytest.approx(
        dict(without_future_df.collect()), rel=1e-9
    )


def test_tubing_pressure_imputation_generalizes_to_holdout_period(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    key_columns = ["well_key", "reading_day"]
    imputed_pdf = (
        models.tubing_pressure_imputation(spark, folder).orderBy(key_columns).toPandas()
    )
    daily_pdf = run_reference_sql(load_sql("daily_pressures"), folder).to_pandas()
    daily_pdf = daily_pdf.dropna(subset="casing_pressure").sort_values(
        key_columns, ignore_index=True
    )
    pd.testing.assert_frame_equal(imputed_pdf[daily_pdf.columns], daily_pdf)
    is_holdout = imputed_pdf.reading_day >= date(2022, 10, 1)
    measured = imputed_pdf.tubing_pressure
    mae = (imputed_pdf.estimated_tubing_pressure - measured)[is_holdout].abs().mean()
    assert (
        mae < 0.2 * (measured[~is_holdout].mean() - measured)[is_holdout].abs().mean()
    )

    masked_pressure = F.when(
        F.col("date_time") < "2022-10-01", F.col("tubing_pressure")
    )
    readings_df = InputFolder(spark, folder)["readings"].withColumn(
        "tubing_pressure", masked_pressure
    )
    masked_pdf = (
        pressures.estimate_tubing_pressure(readings_df, date(2022, 10, 1))
        .orderBy(key_columns)
        .toPandas()
    )
    np.testing.assert_allclose(
        masked_pdf.estimated_tubing_pressure, imputed_pdf.estimated_tubing_pressure
    )


def test_fluid_classifier_outperforms_majority_baseline_on_held_out_wells(
    spark, data_dir
):
    predictions_pdf = models.primary_fluid_classifier(
        spark, f"{data_dir}/sf0.01"
    ).toPandas()
    assert (
        predictions_pdf.predicted_fluid.isin(fluids.FLUIDS).all()
        and predictions_pdf.confidence.between(0, 1).all()
    )
    labelled_pdf = predictions_pdf.dropna(subset="known_fluid")
    baseline_errors = len(labelled_pdf) - labelled_pdf.known_fluid.value_counts().max()
    assert (
        labelled_pdf.predicted_fluid != labelled_pdf.known_fluid
    ).sum() < baseline_errors / 4


def test_fluid_classifier_does_not_leak_labels(spark):
    readings_df = create_df(
        spark, "readings", [make_reading(A, None, oil=1), make_reading(B, None, gas=1)]
    )
    labels = [
        (f"{A}.01", None, " OIL "),
        (f"{A}.02", None, "NA"),
        (B, None, "Gas"),
        (B, None, "Oil"),
    ]
    predictions = sorted(
        fluids.classify_fluids(
            readings_df, create_df(spark, "well_attributes", labels)
        ).collect()
    )
    assert [row.known_fluid for row in predictions] == ["oil", None]
    assert predictions[0].confidence == pytest.approx(1 / 3)


def test_profiles_match_reference_and_are_assigned_to_nearest_centroid(
    spark, rough_folder
):
    clusters_pdf = (
        models.production_profile_clusters(spark, rough_folder)
        .orderBy("well_key")
        .toPandas()
    )
    readings_pdf = (
        run_reference_sql(load_sql("well_readings"), rough_folder)
        .to_pandas()
        .query(f"{GAS} > 0")
    )
    day = readings_pdf.date_time.dt.normalize()
    readings_pdf["day"] = (
        day - day.groupby(readings_pdf.well_key).transform("min")
    ).dt.days
    readings_pdf = readings_pdf[
        (readings_pdf.groupby("well_key").day.transform("max") >= 179)
        & (readings_pdf.day <= 179)
    ]
    gas_pdf = (
        readings_pdf.groupby(["well_key", readings_pdf.day // 30])[GAS]
        .sum()
        .unstack(fill_value=0)
    )
    shares = clusters_pdf[profiles.SHARE_COLUMNS].to_numpy()
    np.testing.assert_allclose(shares, gas_pdf.div(gas_pdf.sum(axis=1), axis=0))

    centroids = clusters_pdf.groupby("cluster_id")[profiles.SHARE_COLUMNS].mean()
    assert (
        centroids.index.tolist() == [0, 1, 2, 3]
        and centroids.share_1.is_monotonic_decreasing
    )
    nearest_cluster = np.linalg.norm(
        shares[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert (nearest_cluster == clusters_pdf.cluster_id).all()


def test_no_empty_clusters_despite_outliers_and_duplicates(spark):
    first_shares = [1.0, 0.21, *(0.2 + step * 1e-7 for step in range(18)), *[0.2] * 200]
    schema = ", ".join(f"{name} double" for name in profiles.SHARE_COLUMNS)
    df = create_df(
        spark, schema, [(share, 1 - share, 0, 0, 0, 0) for share in first_shares]
    )
    assignments = count_rows(profiles.cluster_profiles(df), "share_1", "cluster_id")
    assert len(assignments) == 20 and {cluster for _, cluster in assignments} == {
        0,
        1,
        2,
        3,
    }


def test_models_handle_insufficient_training_data(spark):
    rows = [
        make_reading(A, day, gas=5, casing=100) for day in ("2022-01-01", "2022-12-01")
    ]
    readings_df = create_df(spark, "readings", rows)
    assert (
        gas_forecast.predict_month(readings_df, date(2023, 1, 1)).first().predicted_rate
        == 5
    )
    estimates_df = pressures.estimate_tubing_pressure(readings_df, date(2022, 10, 1))
    assert [row.estimated_tubing_pressure for row in estimates_df.collect()] == [
        100,
        100,
    ]
    assert (
        profiles.cluster_profiles(profiles.build_early_profiles(readings_df))
        .first()
        .cluster_id
        == 0
    )
