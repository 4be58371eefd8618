"""Streaming writers for readings. Results are independent of batch boundaries unless noted."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wellspark.functions.numbers import sum_or_zero
from wellspark.functions.times import as_date
from wellspark.jobs.production import append_after_high_water_marks
from wellspark.plans import field_reports, production, sessions
from wellspark.plans.production import WELL_DAY_KEY
from wellspark.plans.readings import key_by_well, has_key_and_time
from wellspark.schemas import PROPERTY_HISTORY, GAS, MEASURE_COLUMNS, OIL, WATER
from wellspark.settings import Settings
from wellspark.sources.parquet_tables import ParquetTable, IdempotencyToken
from wellspark.sources.scratch import materialize
from wellspark.sources.target import get_month_partitions_from
from wellspark.streaming.runner import (
    upsert_batches,
    append_reduced_batches,
    foreach_batch,
)


def daily_production(readings_df: DataFrame, table: ParquetTable) -> DataStreamWriter:
    """Upsert one row per well and day, updating it as late readings arrive.

    An unknown pressure is stored as null so that a late negative value can replace it. Apply
    ``production.fill_null_pressures`` when reading to fill these nulls with 0.
    """

    def merge_daily_totals(df: DataFrame) -> DataFrame:
        return production.roll_up(
            df, WELL_DAY_KEY, F.sum("reading_count").alias("reading_count")
        )

    reading_count = F.lit(1).cast("long").alias("reading_count")
    daily_df = production.truncate_to_day(key_by_well(readings_df)).select(
        *WELL_DAY_KEY, reading_count, *MEASURE_COLUMNS
    )
    return upsert_batches(daily_df, table, WELL_DAY_KEY, None, merge_daily_totals)


def field_weekly_totals(
    readings_df: DataFrame, master_df: DataFrame, table: ParquetTable
) -> DataStreamWriter:
    """Upsert one row per field and week. Materialize ``master_df``, since every batch reads it."""
    return upsert_batches(
        readings_df.select(*WELL_DAY_KEY, GAS, OIL, WATER),
        table,
        field_reports.WEEKLY_KEY,
        lambda batch_df: field_reports.compute_weekly_totals(batch_df, master_df),
        field_reports.add_weekly_totals,
    )


def flow_sessions(
    readings_df: DataFrame,
    table: ParquetTable,
    max_gap: timedelta = sessions.MAX_SESSION_GAP,
) -> DataStreamWriter:
    """Sessionize each batch into uninterrupted flow periods per well and append them.

    ``sessions.join_sessions`` merges them across batches, including when late readings close a gap.
    """
    flows_df = readings_df.select(*WELL_DAY_KEY, GAS, OIL)
    return append_reduced_batches(
        flows_df, table, lambda batch_df: sessions.flow_sessions(batch_df, max_gap)
    )


def distinct_readings(
    readings_df: DataFrame, distinct_table: ParquetTable, quarantine_table: ParquetTable
) -> DataStreamWriter:
    """Deduplicate readings against the full history and quarantine those missing a key or time."""
    dedup_cols = [*WELL_DAY_KEY, *MEASURE_COLUMNS]

    def process_batch(batch_df: DataFrame, token: IdempotencyToken) -> None:
        if not quarantine_table.has(token):
            quarantine_table.append(batch_df.filter(~has_key_and_time()), token)
        if not distinct_table.has(token):
            distinct_table.append_distinct(
                batch_df.filter(has_key_and_time()).select(dedup_cols),
                WELL_DAY_KEY,
                token,
            )

    return foreach_batch(readings_df, process_batch)


def well_state(readings_df: DataFrame, table: ParquetTable) -> DataStreamWriter:
    """Upsert each well's latest time, reading count, total gas and last positive tubing pressure.

    The state is bounded at one row per well, so it is kept in Spark's state store.
    """
    valid_pressure = F.when(
        F.col("tubing_pressure") > 0, F.struct("date_time", "tubing_pressure")
    )
    state_df = (
        key_by_well(readings_df)
        .groupBy("well_key")
        .agg(
            F.max("date_time").alias("last_time"),
            F.count("*").alias("reading_count"),
            sum_or_zero(GAS).alias("cumulative_gas"),
            F.max(valid_pressure)["tubing_pressure"].alias("tubing_pressure"),
            F.max(valid_pressure)["date_time"].alias("pressure_time"),
        )
    )
    writer = foreach_batch(
        state_df, lambda batch_df, _: table.upsert(materialize(batch_df), ["well_key"])
    )
    return writer.outputMode("update")


def incremental_load(
    readings_df: DataFrame,
    master_df: DataFrame,
    landing_table: ParquetTable,
    history_table: ParquetTable,
    settings: Settings,
) -> DataStreamWriter:
    """Land each batch, then run the high-water-mark load as of the batch's latest posting date.

    As with the batch job, the resulting history depends on when the loads run. The first batch
    after startup scans all landed readings because the well master may have changed, but shuffles
    only the new ones. Later batches skip readings that were already settled in an earlier run.
    """
    history_table.create(PROPERTY_HISTORY)
    wells_df = master_df.select("well_key", "property_code")
    loaded_until: date | None = None

    def process_batch(batch_df: DataFrame, token: IdempotencyToken) -> None:
        nonlocal loaded_until
        previous_df = landing_table.read() if loaded_until else None
        if not landing_table.has(token):
            batch_df = landing_table.append(batch_df, token)
        run_date, first_day = batch_df.agg(
            as_date(F.max("posted_at")), F.min("reading_day")
        ).first()
        if loaded_until:
            pending_df = previous_df.filter(F.col("reading_day") > F.lit(loaded_until))
            candidates_df = pending_df.unionByName(batch_df)
            # Prune older partitions: a high-water mark before all candidates filters out nothing.
            history_df = history_table.read_partitions(
                get_month_partitions_from(min(loaded_until, first_day or date.max))
            )
        else:
            candidates_df, history_df = landing_table.read(), history_table.read()
        loaded_until = None
        if run_date:
            high_water_marks_df = materialize(
                production.with_watermarks(wells_df, history_df)
            )
            append_after_high_water_marks(
                candidates_df, high_water_marks_df, history_table, settings.on(run_date)
            )
            loaded_until = settings.on(run_date).last_settled_day

    # Spark can skip Parquet files using statistics on date columns, but not on TIMESTAMP_NTZ.
    return foreach_batch(
        readings_df.withColumn("reading_day", as_date("date_time")), process_batch
    )
