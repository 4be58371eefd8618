"""One-month-ahead gas rate forecast, trained on month-over-month changes across all wells."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspark.functions.numbers import small_group_median
from wellspark.functions.times import months_since
from wellspark.models.rates import compute_monthly_rates
from wellspark.models.regression import fit_linear
from wellspark.sources.scratch import materialize

_MONTH_END_DAYS = 10
_MIN_MONTH_END_DAYS = 4
# Larger log-rate changes are workovers, which no trend predicts and which would dominate the fit.
_MAX_RATE_CHANGE = 0.2


def predict_month(readings: DataFrame, month: date) -> DataFrame:
    """Predict the rate in the month containing ``month`` for wells that flowed the month before.

    Data from that month onward never affects ``predicted_rate``; ``actual_rate`` is included where
    available. The model predicts the change from the previous month-end rate, using the change
    within that month and the well's earlier trend as features.
    """
    is_month_end = (
        F.datediff(F.last_day("reading_day"), "reading_day") < _MONTH_END_DAYS
    )
    closing_gas = F.when(is_month_end, F.col("gas"))
    closing_rate = F.when(
        F.count(closing_gas) >= _MIN_MONTH_END_DAYS, small_group_median(closing_gas)
    )

    window = Window.partitionBy("well_key").orderBy("month_start")
    has_next_month = F.lead("month_start").over(window) == F.add_months(
        "month_start", 1
    )

    def compute_trend(offset: int) -> Column:
        log_change = F.log(F.col("rate") / F.lag("rate", offset).over(window))
        return log_change / months_since(
            "month_start", F.lag("month_start", offset).over(window)
        )

    monthly_rates = materialize(
        compute_monthly_rates(readings, closing_rate.alias("closing_rate")).withColumns(
            {
                "closing_rate": F.coalesce("closing_rate", "rate"),
                "next_rate": F.when(has_next_month, F.lead("rate").over(window)),
                "short_trend": compute_trend(1),
                "long_trend": compute_trend(3),
            }
        )
    )
    previous_month = F.add_months(F.lit(month.replace(day=1)), -1)
    is_train = (F.col("month_start") < previous_month) & F.col("next_rate").isNotNull()
    predicted_change = fit_linear(
        monthly_rates,
        label=F.when(
            is_train,
            _clip_rate_change(F.log(F.col("next_rate") / F.col("closing_rate"))),
        ),
        features=[
            _clip_rate_change(F.log(F.col("closing_rate") / F.col("rate"))),
            _clip_rate_change(F.col("short_trend")),
            _clip_rate_change(F.col("long_trend")),
            F.col("long_trend").isNull().cast("double"),
        ],
        untrained=F.lit(0.0),
    )
    return monthly_rates.filter(F.col("month_start") == previous_month).select(
        "well_key",
        F.col("rate").alias("last_rate"),
        (F.col("closing_rate") * F.exp(_clip_rate_change(predicted_change))).alias(
            "predicted_rate"
        ),
        F.col("next_rate").alias("actual_rate"),
    )


def _clip_rate_change(log_change: Column) -> Column:
    """Clip a log-rate change to +/- ``_MAX_RATE_CHANGE``, treating null as 0."""
    change_or_zero = F.coalesce(log_change, F.lit(0.0))
    return F.greatest(
        F.lit(-_MAX_RATE_CHANGE), F.least(F.lit(_MAX_RATE_CHANGE), change_or_zero)
    )
