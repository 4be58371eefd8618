"""Decline regimes: segments of a well's history that each follow a single exponential.

A workover, a new completion or a compressor changes a well's rate or its decline, and a curve
fitted across such a changepoint forecasts neither segment. Changepoints are detected by optimal
partitioning (Jackson et al., 2005) of the weekly log rate.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspark.functions.times import start_of_week
from wellspark.models.rates import DAYS_PER_YEAR, compute_median_rates

# Noise floor for weekly log rates, so that slight curvature in a very smooth series is not split
# into separate regimes.
_MIN_NOISE = 0.04


def detect_decline_regimes(
    readings: DataFrame, min_weeks: int = 6, penalty: float = 6.0
) -> DataFrame:
    """Return one row per well and regime, with an exponential fit for each regime.

    ``initial_rate`` is the fitted daily gas on ``start_day``. ``rate_step`` is its ratio to the
    previous regime's rate extrapolated to that day. Forecasts should use the ``is_current`` rows.

    Args:
        min_weeks: Minimum number of flowing weeks on either side of a changepoint.
        penalty: How much a changepoint must improve the fit; higher values give fewer changepoints.
    """

    @F.pandas_udf("array<int>")
    def assign_regimes(years: pd.Series, log_rates: pd.Series) -> pd.Series:
        well_series = zip(years, log_rates)
        return pd.Series(
            [segment_series(t, y, min_weeks, penalty) for t, y in well_series]
        )

    weekly_rates = compute_median_rates(
        readings,
        start_of_week("reading_day"),
        (F.avg(F.unix_date("reading_day")) / DAYS_PER_YEAR).alias("years"),
        F.min("reading_day").alias("start_day"),
        F.max("reading_day").alias("end_day"),
        F.count("*").alias("days"),
    )
    week_struct = F.struct(
        "years", F.log("rate").alias("log_rate"), "start_day", "end_day", "days"
    )
    regimes = (
        weekly_rates.groupBy("well_key")
        .agg(F.sort_array(F.collect_list(week_struct)).alias("week"))
        .withColumn("regime_no", assign_regimes("week.years", "week.log_rate"))
        .select("well_key", F.inline(F.arrays_zip("regime_no", "week")))
        .groupBy("well_key", "regime_no")
        .agg(
            F.min("week.start_day").alias("start_day"),
            F.max("week.end_day").alias("end_day"),
            F.sum("week.days").cast("int").alias("flowing_days"),
            F.struct(
                F.avg("week.years").alias("years"),
                F.avg("week.log_rate").alias("log_rate"),
                F.coalesce(
                    F.regr_slope("week.log_rate", "week.years"), F.lit(0.0)
                ).alias("slope"),
            ).alias("line"),
        )
    )
    regime_window = Window.partitionBy("well_key").orderBy("regime_no")
    start_years = F.unix_date("start_day") / DAYS_PER_YEAR
    log_rate, previous_log_rate = (
        line["log_rate"] + line["slope"] * (start_years - line["years"])
        for line in (F.col("line"), F.lag("line").over(regime_window))
    )
    return regimes.withColumns(
        {
            "initial_rate": F.exp(log_rate),
            "yearly_decline": -F.col("line.slope"),
            "rate_step": F.exp(log_rate - previous_log_rate),
            "is_current": F.lead("regime_no").over(regime_window).isNull(),
        }
    ).drop("line")


def segment_series(
    t: np.ndarray, y: np.ndarray, min_points: int, penalty: float
) -> np.ndarray:
    """Return each point's 1-based segment ID in the optimal piecewise linear segmentation.

    The cost is the residual sum of squares, plus ``penalty * noise^2 * ln(n)`` per segment.
    """
    if min_points < 3:
        raise ValueError("a regime needs at least three points")
    num_points = len(t)
    segment_ids = np.ones(num_points, dtype=np.int32)
    if num_points < 2 * min_points:
        return segment_ids
    # Second differences remove the trend, and their median is robust to changepoints.
    noise = max(1.4826 * np.median(np.abs(np.diff(y, 2))) / 6**0.5, _MIN_NOISE)
    segment_penalty = penalty * noise**2 * np.log(num_points)

    t, y = t - t.mean(), y - y.mean()
    terms = np.array([np.ones(num_points), t, y, t * t, t * y, y * y])
    prefix_sums = np.pad(terms.cumsum(axis=1), ((0, 0), (1, 0)))
    min_cost = np.append(0, np.full(num_points, np.inf))
    last_start = np.zeros(num_points + 1, dtype=int)
    for block_start in range(min_points, num_points + 1, min_points):
        # No segment starts and ends in the same block, so its endpoints can be solved together.
        ends = slice(block_start, block_start + min_points)
        n, st, sy, stt, sty, syy = (
            prefix_sums[:, ends, None] - prefix_sums[:, None, :block_start]
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            rss = syy - sy * sy / n - (sty - st * sy / n) ** 2 / (stt - st * st / n)
        costs = min_cost[:block_start] + np.where(
            n >= min_points, rss + segment_penalty, np.inf
        )
        min_cost[ends], last_start[ends] = costs.min(axis=1), costs.argmin(axis=1)

    start = last_start[num_points]
    while start:
        segment_ids[start:] += 1
        start = last_start[start]
    return segment_ids
