"""Production history: completion readings rolled up by well, for full and incremental loads."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark import schemas
from wellspark.functions.keys import extract_well_key
from wellspark.functions.times import as_date, start_of_day
from wellspark.operators.joins import prefilter_by_keys, prefix_join, skew_join
from wellspark.operators.ranking import with_row_number, with_range_partitions
from wellspark.plans.readings import (
    key_by_well,
    is_after,
    filter_by_completions,
    aggregate_by_well_month,
    filter_settled,
    was_posted_before,
)
from wellspark.schemas import (
    GAS,
    MEASURE_COLUMNS,
    OIL,
    PRESSURE_COLUMNS,
    VOLUME_COLUMNS,
    WATER,
)
from wellspark.sources.scratch import materialize

WELL_DAY_KEY = ["well_key", "date_time"]

# The watermark of a well that has no history yet.
DEFAULT_WATERMARK = date(1900, 1, 1)

_PROPERTY_CODE_COLUMN = "property_code"


def roll_up(
    readings: DataFrame, key_cols: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Sum volumes and take the maximum pressures per key; an all-null measure stays null.

    Rolling up partial results is equivalent to rolling up all their readings at once.
    """
    volumes = [F.sum(name).alias(name) for name in VOLUME_COLUMNS]
    pressures = [F.max(name).alias(name) for name in PRESSURE_COLUMNS]
    return readings.groupBy(*key_cols).agg(*extra_aggregates, *volumes, *pressures)


def truncate_to_day(readings: DataFrame) -> DataFrame:
    return readings.withColumn("date_time", start_of_day("date_time"))


def fill_null_pressures(history: DataFrame) -> DataFrame:
    """Fill null pressures with 0, as the forecasting database expects. Apply after any roll-up."""
    return _fill_nulls_with_zero(history, PRESSURE_COLUMNS)


def build_daily_history(
    readings: DataFrame, wells: DataFrame, last_day: date
) -> DataFrame:
    """Build one row per settled day for each of ``wells``, aggregated across its completions.

    The wells are joined after the roll-up, when no hot keys remain. Spark pushes the join below
    the aggregation if there are few enough wells to broadcast.
    """
    return build_history_for_wells(aggregate_settled_days(readings, last_day), wells)


def aggregate_settled_days(readings: DataFrame, last_day: date) -> DataFrame:
    return roll_up(
        truncate_to_day(key_by_well(filter_settled(readings, last_day))), WELL_DAY_KEY
    )


def build_history_for_wells(well_days: DataFrame, wells: DataFrame) -> DataFrame:
    """Filter daily aggregates to the given wells and fill null pressures."""
    return fill_null_pressures(
        well_days.join(wells.select("well_key"), "well_key", "left_semi")
    )


def build_history_by_timestamp(readings: DataFrame, last_day: date) -> DataFrame:
    """Build one row per well and timestamp, numbered chronologically as ``row_no``."""
    per_timestamp = fill_null_pressures(
        roll_up(key_by_well(filter_settled(readings, last_day)), WELL_DAY_KEY)
    )
    partitioned = materialize(with_range_partitions(per_timestamp, WELL_DAY_KEY))
    numbered = with_row_number(
        partitioned, ["well_key"], ["date_time"], F.col("_slice"), "row_no"
    )
    return numbered.select(*WELL_DAY_KEY, "row_no", *MEASURE_COLUMNS)


def build_zero_filled_history(readings: DataFrame) -> DataFrame:
    """Build one row per well and day, filling null volumes with 0; null pressures stay null."""
    dated_readings = key_by_well(readings).withColumn("date_time", as_date("date_time"))
    return _fill_nulls_with_zero(roll_up(dated_readings, WELL_DAY_KEY), VOLUME_COLUMNS)


def build_unaggregated_history(
    readings: DataFrame, completions: DataFrame
) -> DataFrame:
    """Return every reading of the given completions, keyed by well and day."""
    return filter_by_completions(readings, completions).select(
        extract_well_key("well_key").alias("well_key"),
        as_date("date_time").alias("date_time"),
        *MEASURE_COLUMNS,
    )


def with_watermarks(wells: DataFrame, history: DataFrame) -> DataFrame:
    """Add each well's watermark as ``mark``: its latest day in ``history``."""
    watermarks = history.groupBy("well_key").agg(
        as_date(F.max("date_time")).alias("mark")
    )
    joined = wells.join(watermarks, "well_key", "left")
    return joined.withColumn("mark", F.coalesce("mark", F.lit(DEFAULT_WATERMARK)))


def is_stale(last_day: date) -> Column:
    return F.col("mark") != F.lit(last_day)


def compute_freshness(
    wells: DataFrame, history: DataFrame, last_day: date
) -> DataFrame:
    """Compute each well's watermark and its lag behind the last settled day."""
    return with_watermarks(wells, history).withColumns(
        {
            "days_behind": F.datediff(F.lit(last_day), "mark"),
            "stale": is_stale(last_day),
        }
    )


def match_property_codes(readings: DataFrame, codes: DataFrame) -> DataFrame:
    """Join each reading to every ``property_code`` that prefixes its key, renamed ``reading_key``.

    Prefix matching runs on the distinct keys, so the readings need only one equi-join.
    """
    keyed = readings.withColumnRenamed("well_key", "reading_key")
    code_matches = prefix_join(
        keyed.select("reading_key").distinct(),
        "reading_key",
        codes,
        _PROPERTY_CODE_COLUMN,
    )
    return skew_join(keyed, materialize(code_matches), ["reading_key"])


def get_days_after_watermarks(
    readings: DataFrame, watermarks: DataFrame, last_day: date
) -> DataFrame:
    """Return settled days after each well's watermark, from readings matching its property code.

    A first pass over keys and timestamps finds the completions with new data and their start dates.
    The second pass filters out all other readings during the scan. A daily run thus shuffles about
    one day, plus the backfill for new or lagging wells. Wells that share a code share a roll-up.
    """
    keyed = filter_settled(readings, last_day).withColumnRenamed(
        "well_key", "reading_key"
    )
    is_new = as_date("date_time") > F.col("mark")
    latest_times = keyed.groupBy("reading_key").agg(
        F.max("date_time").alias("date_time")
    )
    code_watermarks = watermarks.groupBy(_PROPERTY_CODE_COLUMN).agg(
        F.min("mark").alias("mark")
    )
    code_matches = prefix_join(
        latest_times, "reading_key", code_watermarks, _PROPERTY_CODE_COLUMN
    ).filter(is_new)
    code_matches = materialize(code_matches.drop("date_time"))

    lower_bounds = code_matches.withColumn(
        "date_time", start_of_day(F.date_add("mark", 1))
    )
    candidates = prefilter_by_keys(
        keyed, lower_bounds, ["reading_key"], at_least="date_time"
    )
    matched = skew_join(candidates, code_matches, ["reading_key"], where=is_new)
    per_code = roll_up(truncate_to_day(matched), [_PROPERTY_CODE_COLUMN, "date_time"])
    per_well = skew_join(per_code, watermarks, [_PROPERTY_CODE_COLUMN], where=is_new)
    return fill_null_pressures(per_well).select(schemas.PROPERTY_HISTORY.names)


def delivery_log(
    previous_watermarks: DataFrame,
    sent_rows: DataFrame,
    target_stats: DataFrame,
    run_date: date,
) -> DataFrame:
    """Build a per-well log of watermarks before and after a load, rows sent and target totals.

    Args:
        previous_watermarks: The wells with their ``mark`` before the load.
        target_stats: Post-load latest ``date_time``, ``target_rows`` and ``target_gas`` per well.
    """
    sent_counts = sent_rows.groupBy("well_key").agg(F.count("*").alias("sent_rows"))
    return (
        previous_watermarks.join(sent_counts, "well_key", "left")
        .join(target_stats, "well_key", "left")
        .select(
            F.lit(run_date).alias("run_date"),
            "well_key",
            F.col("mark").alias("mark_before"),
            F.coalesce(as_date("date_time"), F.lit(DEFAULT_WATERMARK)).alias(
                "mark_after"
            ),
            *(
                F.zeroifnull(name).cast("long").alias(name)
                for name in ("sent_rows", "target_rows")
            ),
            F.col("target_gas").cast("double"),
        )
    )


def find_affected_days(
    readings: DataFrame,
    wells: DataFrame,
    posted_since: date,
    loaded_until: date,
    last_day: date,
) -> DataFrame:
    """Find the settled well days that need recomputing since an earlier load.

    A day is affected if it has a reading posted on or after ``posted_since`` or at an unknown time,
    or if it falls after ``loaded_until``, the last settled day of that load.
    """
    is_new = F.col("posted_at").isNull() | ~was_posted_before(posted_since)
    new_readings = filter_settled(readings, last_day).filter(
        is_new | is_after(loaded_until)
    )
    well_days = (
        truncate_to_day(key_by_well(new_readings)).select(WELL_DAY_KEY).distinct()
    )
    return well_days.join(wells.select("well_key"), "well_key", "left_semi")


def recompute_days(readings: DataFrame, well_days: DataFrame) -> DataFrame:
    """Recompute history rows for the given well days from all their readings.

    Late readings cannot be merged into a stored row, because a stored 0 may be a null pressure.
    Other days are filtered out during the scan, using a broadcast of at most one row per date.
    """
    dates = F.broadcast(well_days.select("date_time").distinct())
    candidates = truncate_to_day(key_by_well(readings)).join(
        dates, "date_time", "left_semi"
    )
    matched = skew_join(
        prefilter_by_keys(candidates, well_days, WELL_DAY_KEY),
        well_days,
        WELL_DAY_KEY,
        "left_semi",
    )
    return fill_null_pressures(roll_up(matched, WELL_DAY_KEY))


def summarize_by_month(history: DataFrame) -> DataFrame:
    """Compute monthly row counts, well counts and production totals for reconciling two loads."""
    fluids = {"gas": GAS, "oil": OIL, "water": WATER}
    sums = {name: F.sum(volume) for name, volume in fluids.items()}
    return (
        aggregate_by_well_month(history, days=F.count("*"), **sums)
        .groupBy("month_start")
        .agg(
            F.sum("days").alias("history_rows"),
            F.count("*").alias("wells"),
            *(F.sum(name).alias(name) for name in fluids),
        )
    )


def _fill_nulls_with_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns({name: F.coalesce(name, F.lit(0.0)) for name in columns})
