"""Tubing pressure estimated from casing pressure and flow."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.functions.logic import all_not_null
from wellspark.functions.numbers import sum_or_zero
from wellspark.models.regression import fit_linear
from wellspark.plans.readings import aggregate_by_well_day
from wellspark.plans.well_series import max_valid_pressure
from wellspark.schemas import GAS, OIL, WATER
from wellspark.sources.scratch import materialize

# Higher tubing-to-casing pressure ratios indicate a gauge fault and are capped for training.
_MAX_PRESSURE_RATIO = 3.0
# Shrinkage: a well's correction has half weight at this many measured days, rising towards full.
_HALF_WEIGHT_DAYS = 2


def estimate_tubing_pressure(readings: DataFrame, train_before: date) -> DataFrame:
    """Return estimated and measured tubing pressure for every well day with a casing pressure.

    A global regression predicts the tubing-to-casing pressure ratio from pressure and flow, and
    each well's mean residual corrects for that well's tubing. Both are fitted only on days before
    ``train_before``, so later days can be used for evaluation.
    """
    well_days = materialize(
        aggregate_by_well_day(
            readings,
            casing_pressure=max_valid_pressure("casing_pressure"),
            tubing_pressure=max_valid_pressure("tubing_pressure"),
            gas=sum_or_zero(GAS),
            liquid=sum_or_zero(OIL) + sum_or_zero(WATER),
        ).filter(all_not_null("casing_pressure"))
    )
    train_df = well_days.filter(
        (F.col("reading_day") < F.lit(train_before)) & all_not_null("tubing_pressure")
    )
    ratio = F.least(
        F.col("tubing_pressure") / F.col("casing_pressure"), F.lit(_MAX_PRESSURE_RATIO)
    )
    features = [
        F.log1p(F.greatest(name, F.lit(0.0)))
        for name in ("casing_pressure", "gas", "liquid")
    ]
    base_ratio = fit_linear(train_df, ratio, features, untrained=F.lit(1.0))
    corrections = train_df.groupBy("well_key").agg(
        (F.sum(ratio - base_ratio) / (F.count("*") + _HALF_WEIGHT_DAYS)).alias(
            "correction"
        )
    )
    expected_ratio = F.greatest(
        base_ratio + F.coalesce("correction", F.lit(0.0)), F.lit(0.0)
    )
    return well_days.join(corrections, "well_key", "left").select(
        "well_key",
        "reading_day",
        "casing_pressure",
        "tubing_pressure",
        (expected_ratio * F.col("casing_pressure")).alias("estimated_tubing_pressure"),
    )
