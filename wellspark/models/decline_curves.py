"""Arps decline curves, fitted to each well's gas rate by least squares on the log rate."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspark.functions.times import months_since
from wellspark.models.rates import DAYS_PER_YEAR, flowing_days, compute_monthly_rates

MAX_DECLINE = 10.0
MAX_B_FACTOR = 2.0

_GOLDEN_SECTION = (3 - 5**0.5) / 2


def fit_exponential_decline(readings: DataFrame, min_days: int = 30) -> DataFrame:
    """Fit an exponential to each well's flowing days. A rising rate gives a negative decline."""
    years = F.unix_date("reading_day") / DAYS_PER_YEAR
    log_gas = F.log("gas")
    slope = F.regr_slope(log_gas, years)
    first_rate, last_rate = (
        F.exp(F.avg(log_gas) + slope * (agg_fn(years) - F.avg(years)))
        for agg_fn in (F.min, F.max)
    )
    return (
        flowing_days(readings)
        .groupBy("well_key")
        .agg(
            F.min("reading_day").alias("first_day"),
            F.count("*").cast("int").alias("flowing_days"),
            first_rate.alias("initial_rate"),
            (-slope).alias("yearly_decline"),
            last_rate.alias("last_fitted_rate"),
        )
        .where(F.col("flowing_days") >= min_days)
    )


def fit_hyperbolic_decline(readings: DataFrame, min_months: int = 6) -> DataFrame:
    """Fit a hyperbolic decline to each well's monthly rates, starting at its peak month.

    The rate after t years is ``initial_rate * (1 + b_factor * yearly_decline * t) ^ (-1 /
    b_factor)``. Monthly rates are collected into one row per well, then fitted in a pandas UDF.
    """
    peak_window = Window.partitionBy("well_key").orderBy(F.desc("rate"), "month_start")
    years = months_since("month_start", "peak_month") / 12
    point = F.struct(years.alias("years"), F.log("rate").alias("log_rate"))
    fit_schema = (
        "initial_rate double, yearly_decline double, b_factor double, log_rmse double"
    )
    fit_udf = F.pandas_udf(fit_hyperbolas, fit_schema)
    return (
        compute_monthly_rates(readings)
        .withColumn("peak_month", F.first("month_start").over(peak_window))
        .where(F.col("month_start") >= F.col("peak_month"))
        .groupBy("well_key", "peak_month")
        .agg(F.sort_array(F.collect_list(point)).alias("points"))
        .withColumn("months", F.size("points"))
        .where(F.col("months") >= min_months)
        .withColumn("fit", fit_udf("points.years", "points.log_rate"))
        .select("well_key", "peak_month", "months", "fit.*")
    )


def fit_hyperbolas(years: pd.Series, log_rates: pd.Series) -> pd.DataFrame:
    """Fit hyperbolic declines to a batch of wells, each given as arrays of years and log rates.

    For a given decline and b factor, the optimal initial rate follows from the mean residual. An
    inner search optimizes the decline for each b factor, and an outer search the b factor.
    """
    sizes = years.map(len).to_numpy()
    offsets = np.cumsum(sizes) - sizes
    well_idx = np.repeat(np.arange(len(sizes)), sizes)
    t = np.concatenate(years.tolist())
    y = np.concatenate(log_rates.tolist())

    def evaluate_fit(
        decline: np.ndarray, b: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        # A tiny lower bound on b avoids division by zero and gives the exponential limit.
        b = np.maximum(b, 1e-30)[well_idx]
        residuals = y + np.log1p(b * decline[well_idx] * t) / b
        intercept = np.add.reduceat(residuals, offsets) / sizes
        return (
            intercept,
            np.add.reduceat((residuals - intercept[well_idx]) ** 2, offsets) / sizes,
        )

    def optimize_decline(b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        grid = np.append(0, np.geomspace(0.01, MAX_DECLINE, 11))
        return _minimize(
            lambda decline: evaluate_fit(decline, b)[1], grid, len(sizes), 24
        )

    b_grid = MAX_B_FACTOR * np.linspace(0, 1, 8) ** 2
    b, _ = _minimize(
        lambda trial_b: optimize_decline(trial_b)[1], b_grid, len(sizes), 18
    )
    decline, _ = optimize_decline(b)
    intercept, mse = evaluate_fit(decline, b)
    return pd.DataFrame(
        {
            "initial_rate": np.exp(intercept),
            "yearly_decline": decline,
            "b_factor": b,
            "log_rmse": np.sqrt(mse),
        }
    )


def _minimize(
    cost_fn: Callable[[np.ndarray], np.ndarray],
    grid: np.ndarray,
    batch_size: int,
    num_steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize ``batch_size`` problems at once by grid search, then golden-section search."""
    costs = np.array([cost_fn(np.full(batch_size, value)) for value in grid])
    index = costs.argmin(axis=0)
    best, min_cost = grid[index], costs.min(axis=0)
    low = grid.take(index - 1, mode="clip")
    high = grid.take(index + 1, mode="clip")
    for _ in range(num_steps):
        far_bound = np.where(high - best > best - low, high, low)
        trial = best + _GOLDEN_SECTION * (far_bound - best)
        trial_cost = cost_fn(trial)
        is_better = trial_cost < min_cost
        best, worse = np.where(is_better, trial, best), np.where(is_better, best, trial)
        min_cost = np.minimum(min_cost, trial_cost)
        low = np.where(worse < best, worse, low)
        high = np.where(worse > best, worse, high)
    return best, min_cost
