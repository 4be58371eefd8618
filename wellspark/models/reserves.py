"""Forecast script lines and remaining gas reserves, derived from fitted decline curves."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark import schemas
from wellspark.models.rates import DAYS_PER_YEAR


def fits_to_scripts(fits: DataFrame, scenario: str, months: int = 360) -> DataFrame:
    """Convert each hyperbolic fit to a ``START`` and a ``GAS`` line in the decline table's schema.

    A fit measures time from the middle of its peak month and a script from the first day of its
    start month, so the time origin is shifted back by half a month. The curve itself is unchanged.
    """
    b = F.col("b_factor")
    half_month_decline = F.col("yearly_decline") / 24
    rate_factor = F.exp(
        F.when(b == 0, half_month_decline).otherwise(
            -F.log1p(-b * half_month_decline) / b
        )
    )
    curve_text = F.format_string(
        f"%.4f X M/D {months} MOS B/%.4f %.4f",
        F.col("initial_rate") * rate_factor,
        b,
        100 * F.col("yearly_decline") / (1 - b * half_month_decline),
    )
    start_text = F.format_string(
        "%02d/%04d", F.month("peak_month"), F.year("peak_month")
    )
    lines = F.posexplode(
        F.create_map(F.lit("START"), start_text, F.lit("GAS"), curve_text)
    )
    constants = {"section_name": F.lit("PRODUCTION"), "qualifier": F.lit(scenario)}
    return (
        fits.select("well_key", lines.alias("index", "keyword", "expression_text"))
        .withColumns({"sequence_no": F.col("index") + 1, **constants})
        .select(schemas.DECLINE_LINES.names)
    )


def remaining_gas(
    regimes: DataFrame,
    run_date: date,
    economic_rate: float = 10.0,
    min_decline: float = 0.05,
    idle_days: int = 90,
) -> DataFrame:
    """Estimate the gas remaining after each well's last flowing day, using its current regime.

    ``remaining_years`` and ``remaining_gas`` use only ``fitted_decline``, and are null for wells
    that are idle or decline more slowly than ``min_decline``. These get ``assumed_gas`` instead:
    the volume if production continued at ``assumed_decline``, or the fitted decline if that is null.

    Args:
        economic_rate: Economic limit, the daily rate below which a well is not worth producing.
        min_decline: Yearly decline assumed for wells that decline more slowly or are rising.
        idle_days: Wells without flow for longer than this before the run date get ``is_idle``.
    """
    regime_years = F.datediff("end_day", "start_day") / DAYS_PER_YEAR
    current_regimes = regimes.filter("is_current").select(
        "well_key",
        F.col("end_day").alias("last_flowing_day"),
        (F.datediff(F.lit(run_date), "end_day") > idle_days).alias("is_idle"),
        (F.col("initial_rate") * F.exp(-F.col("yearly_decline") * regime_years)).alias(
            "last_rate"
        ),
        F.col("yearly_decline").alias("fitted_decline"),
        F.when(F.col("yearly_decline") < min_decline, min_decline).alias(
            "assumed_decline"
        ),
    )
    rate = F.greatest("last_rate", F.lit(economic_rate))
    decline = F.coalesce("assumed_decline", "fitted_decline")
    gas = (rate - economic_rate) / decline * DAYS_PER_YEAR
    is_assumed = F.col("is_idle") | F.col("assumed_decline").isNotNull()
    return current_regimes.withColumns(
        {
            "remaining_years": F.when(
                ~is_assumed, F.log(rate / economic_rate) / decline
            ),
            "remaining_gas": F.when(~is_assumed, gas),
            "assumed_gas": F.when(is_assumed, gas),
        }
    )
