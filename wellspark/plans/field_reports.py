"""Production reports by field and area.

Readings are aggregated per well before joining the well master, so neither a high-frequency meter
nor a dominant field skews the join. Field names are normalized, since their spelling varies.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspark.functions.numbers import sum_or_zero
from wellspark.functions.text import normalize_name
from wellspark.functions.times import as_date, months_since, start_of_week
from wellspark.operators.joins import skew_join
from wellspark.operators.quantiles import exact_quantiles
from wellspark.operators.ranking import top_n_per_key
from wellspark.plans.readings import key_by_well, aggregate_by_well_month
from wellspark.plans.wells import is_storage
from wellspark.schemas import GAS, GAS_INJECTION, OIL, VOLUME_COLUMNS, WATER
from wellspark.sources.scratch import materialize

WEEKLY_KEY = ["field_name", "week_start"]
WEEKLY_TOTAL_COLUMNS = ("reading_count", "gas", "oil", "water")


def get_well_fields(master: DataFrame) -> DataFrame:
    """Return ``well_key`` and the normalized ``field_name``."""
    return master.select("well_key", normalize_name("field_name").alias("field_name"))


def compute_area_field_totals(readings: DataFrame, master: DataFrame) -> DataFrame:
    """Compute monthly well counts and volumes at each ``total_level``: field, area and overall."""
    well_areas = master.select(
        "well_key",
        *(normalize_name(name).alias(name) for name in ("area_name", "field_name")),
    )
    well_months = aggregate_by_well_month(
        readings, **{name: F.sum(name) for name in VOLUME_COLUMNS}
    )
    group_cols = ["month_start", "area_name", "field_name"]
    level = (
        F.when(F.grouping("area_name") == 1, "all")
        .when(F.grouping("field_name") == 1, "area")
        .otherwise("field")
    )
    return (
        well_months.join(well_areas, "well_key")
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            level.alias("total_level"),
            F.count("*").alias("wells"),
            *(sum_or_zero(name).alias(name) for name in VOLUME_COLUMNS),
        )
        .select(
            "month_start",
            "total_level",
            "area_name",
            "field_name",
            "wells",
            *VOLUME_COLUMNS,
        )
    )


def compute_weekly_totals(readings: DataFrame, master: DataFrame) -> DataFrame:
    """Compute reading counts and production per field and week. Weeks start on Monday."""
    per_well = (
        key_by_well(readings)
        .groupBy("well_key", start_of_week("date_time").alias("week_start"))
        .agg(F.count("*"), *(sum_or_zero(volume) for volume in (GAS, OIL, WATER)))
        .toDF("well_key", "week_start", *WEEKLY_TOTAL_COLUMNS)
    )
    return add_weekly_totals(per_well.join(get_well_fields(master), "well_key"))


def add_weekly_totals(parts: DataFrame) -> DataFrame:
    """Sum partial totals by field and week."""
    return parts.groupBy(WEEKLY_KEY).agg(
        *(F.sum(name).alias(name) for name in WEEKLY_TOTAL_COLUMNS)
    )


def rank_top_wells(readings: DataFrame, master: DataFrame, count: int = 5) -> DataFrame:
    """Return the top gas wells per field and year, with their share of the field's total gas."""
    group_cols = ["field_name", "production_year"]
    well_attributes = master.select(
        "well_key", "well_name", normalize_name("field_name").alias("field_name")
    )
    annual_gas = materialize(
        key_by_well(readings)
        .groupBy("well_key", F.year(as_date("date_time")).alias("production_year"))
        .agg(F.sum(GAS).alias("gas"))
        .filter(F.col("gas") > 0)
        .join(well_attributes, "well_key")
    )
    field_totals = annual_gas.groupBy(group_cols).agg(F.sum("gas").alias("field_gas"))
    top_wells = top_n_per_key(
        annual_gas, group_cols, [F.desc("gas"), "well_key"], count, "place"
    )
    return skew_join(top_wells, field_totals, group_cols, match_nulls=True).select(
        *group_cols,
        "place",
        "well_key",
        "well_name",
        "gas",
        (F.col("gas") / F.col("field_gas")).alias("field_share"),
    )


def compute_storage_balance(
    readings: DataFrame, master: DataFrame, storage_text: str
) -> DataFrame:
    """Compute monthly gas injection, withdrawal and the running balance for each storage field."""
    storage_wells = master.filter(is_storage(storage_text)).select(
        "well_key", "field_name"
    )
    running_window = Window.partitionBy("field_name").orderBy("month_start")
    return (
        aggregate_by_well_month(
            readings, injected=F.sum(GAS_INJECTION), withdrawn=F.sum(GAS)
        )
        .join(storage_wells, "well_key")
        .groupBy("field_name", "month_start")
        .agg(*(sum_or_zero(name).alias(name) for name in ("injected", "withdrawn")))
        .withColumn("net_stored", F.col("injected") - F.col("withdrawn"))
        .withColumn("balance", F.sum("net_stored").over(running_window))
    )


def build_type_curves(readings: DataFrame, master: DataFrame) -> DataFrame:
    """Compute mean and exact quantiles of monthly well gas, by field and months since first gas."""
    first_month = F.min("month_start").over(Window.partitionBy("well_key"))
    aligned = materialize(
        aggregate_by_well_month(readings, gas=F.sum(GAS))
        .filter(F.col("gas") > 0)
        .withColumn("month_index", months_since("month_start", first_month))
        .join(get_well_fields(master), "well_key")
        .select("field_name", "month_index", "gas")
    )
    quantiles = {"gas_q10": 0.1, "gas_q50": 0.5, "gas_q90": 0.9}
    return exact_quantiles(
        aligned, ["field_name", "month_index"], "gas", quantiles
    ).select(
        "field_name",
        "month_index",
        F.col("value_count").alias("wells"),
        (F.col("value_sum") / F.col("value_count")).alias("mean_gas"),
        *quantiles,
    )


def estimate_pressure_quantiles(
    readings: DataFrame, master: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Compute approximate quantiles of positive pressures per field, year and gauge.

    The relative rank error is at most ``1 / accuracy``. Every reading is joined to its field here,
    so the field lookup is materialized first to let Spark decide whether it can be broadcast.
    """
    quantiles = {"q10": 0.1, "q50": 0.5, "q90": 0.9, "q99": 0.99}

    def summarize_gauge(name: str) -> Column:
        pressure = F.when(F.col(f"{name}_pressure") > 0, F.col(f"{name}_pressure"))
        estimates = F.percentile_approx(pressure, list(quantiles.values()), accuracy)
        return F.struct(
            F.lit(name).alias("gauge"),
            F.count(pressure).alias("value_count"),
            *(estimates[index].alias(label) for index, label in enumerate(quantiles)),
        )

    return (
        skew_join(
            key_by_well(readings), materialize(get_well_fields(master)), ["well_key"]
        )
        .groupBy("field_name", F.year(as_date("date_time")).alias("reading_year"))
        .agg(
            F.array(summarize_gauge("tubing"), summarize_gauge("casing")).alias(
                "gauges"
            )
        )
        .select("field_name", "reading_year", F.inline("gauges"))
        .filter(F.col("value_count") > 0)
    )
