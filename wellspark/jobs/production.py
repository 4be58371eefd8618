"""Full and incremental loads of the production history.

``reload_history`` is correct regardless of prior state, but shuffles all readings.
``append_new_days`` shuffles only new readings, but never corrects a stored day.
``upsert_late_days`` shuffles the readings of changed days and rewrites their month partitions.
"""

from collections import defaultdict
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark import schemas
from wellspark.plans import production
from wellspark.plans.production import WELL_DAY_KEY
from wellspark.settings import Settings
from wellspark.sources.parquet_tables import TableLayout, ParquetTable, IdempotencyToken
from wellspark.sources.scratch import materialize
from wellspark.sources.tables import Table
from wellspark.sources.target import MONTH_PARTITION_EXPR


def reload_history(
    readings: DataFrame, wells: DataFrame, history: Table, settings: Settings
) -> None:
    """Overwrite the history with all settled days for the given wells."""
    history.replace(
        production.build_daily_history(readings, wells, settings.last_settled_day)
    )


def reload_history_in_batches(
    readings: DataFrame,
    wells: DataFrame,
    history: ParquetTable,
    settings: Settings,
    portions: int = 4,
    at_most: int | None = None,
) -> bool:
    """Reload like ``reload_history``, but in resumable steps, so a failure loses at most one step.

    Readings are scanned once and staged as daily aggregates partitioned by month. These are then
    sorted and written to a draft table in batches, and the old history stays in place until all
    batches are complete. A later call with the same settings, from any process, runs only the
    remaining steps.

    Args:
        portions: Number of batches. Each is a range of whole months with a similar row count.
        at_most: Maximum number of batches to load in this call, to fit a maintenance window.

    Returns:
        Whether the history has been replaced.
    """
    if portions < 1:
        raise ValueError("a reload needs at least one portion")
    draft_name = f"reload-{settings.fingerprint(portions)}"
    staging = history.draft(f"{draft_name}-days", TableLayout(MONTH_PARTITION_EXPR))
    draft = history.draft(draft_name)
    if not staging.exists():
        staging.replace(
            production.aggregate_settled_days(readings, settings.last_settled_day)
        )
    draft.create(staging.schema)
    batches = {
        IdempotencyToken(f"months from {months[0]}"): months
        for months in _split_months_by_row_count(staging.read(), portions)
    }
    pending_tokens = [token for token in batches if not draft.has(token)]
    for token in pending_tokens[:at_most]:
        draft.append(
            production.build_history_for_wells(
                staging.read_partitions(batches[token]), wells
            ),
            token,
        )
    if at_most is not None and at_most < len(pending_tokens):
        return False
    history.adopt_draft(draft_name)
    return True


def _split_months_by_row_count(df: DataFrame, max_batches: int) -> list[list[int]]:
    """Split the months in ``df`` into at most ``max_batches`` ranges with similar row counts."""
    month_counts = sorted(df.groupBy(F.expr(MONTH_PARTITION_EXPR)).count().collect())
    total_rows = sum(row_count for _, row_count in month_counts)
    cumulative_rows = 0
    batches = defaultdict(list)
    for month, row_count in month_counts:
        batches[(cumulative_rows + row_count // 2) * max_batches // total_rows].append(
            month
        )
        cumulative_rows += row_count
    return list(batches.values())


def append_new_days(
    readings: DataFrame, master: DataFrame, history: Table, settings: Settings
) -> DataFrame:
    """Append each well's settled days after its high-water mark, and return the appended rows."""
    history.create(schemas.PROPERTY_HISTORY)
    return append_after_high_water_marks(
        readings, get_high_water_marks(master, history), history, settings
    )


def append_new_days_with_log(
    readings: DataFrame, master: DataFrame, history: Table, settings: Settings
) -> DataFrame:
    """Append new days to a history published by a full reload, and return a per-well load log.

    The days are appended in a single write, and each run derives its high-water marks from the
    history itself, so an interrupted run is safe to retry.
    """
    history.create(schemas.DAILY_HISTORY)
    watermarks = get_high_water_marks(master, history)
    appended = append_after_high_water_marks(readings, watermarks, history, settings)
    target_totals = history.totals_by(
        "well_key",
        date_time=("max", "date_time"),
        target_rows=("count", "*"),
        target_gas=("sum", schemas.GAS),
    )
    return materialize(
        production.delivery_log(watermarks, appended, target_totals, settings.run_date)
    )


def get_high_water_marks(master: DataFrame, history: Table) -> DataFrame:
    """Return each well with its property code and high-water mark.

    For a database table, the aggregation is pushed down to the database.
    """
    latest = history.totals_by("well_key", date_time=("max", "date_time"))
    return materialize(
        production.with_watermarks(master.select("well_key", "property_code"), latest)
    )


def append_after_high_water_marks(
    readings: DataFrame, watermarks: DataFrame, history: Table, settings: Settings
) -> DataFrame:
    stale_wells = watermarks.filter(production.is_stale(settings.last_settled_day))
    return history.append(
        production.get_days_after_watermarks(
            readings, stale_wells, settings.last_settled_day
        )
    )


def upsert_late_days(
    readings: DataFrame,
    wells: DataFrame,
    history: ParquetTable,
    settings: Settings,
    previous_run: date,
) -> DataFrame:
    """Recompute and upsert well days that received readings or settled since ``previous_run``.

    Older days of a well that is newly in scope are not backfilled; they need a full reload.
    Returns the merged history with a ``change_kind`` of ``inserted``, ``updated`` or ``kept``.
    """
    affected_days = production.find_affected_days(
        readings,
        wells,
        posted_since=previous_run,
        loaded_until=settings.on(previous_run).last_settled_day,
        last_day=settings.last_settled_day,
    )
    affected_days = materialize(affected_days)
    existing = history.read_around(affected_days).select(
        *WELL_DAY_KEY, F.lit("updated").alias("change_kind")
    )
    changes = production.recompute_days(readings, affected_days).join(
        existing, WELL_DAY_KEY, "left"
    )
    changes = materialize(changes.fillna({"change_kind": "inserted"}))
    history.upsert(changes, WELL_DAY_KEY)
    change_kinds = changes.select(*WELL_DAY_KEY, "change_kind")
    return (
        history.read()
        .join(change_kinds, WELL_DAY_KEY, "left")
        .fillna({"change_kind": "kept"})
    )


def bootstrap_history(readings: DataFrame, sample: DataFrame, history: Table) -> None:
    """Truncate the history and seed it with the unaggregated readings of sampled completions."""
    history.create(schemas.SAMPLE_HISTORY)
    history.reload(production.build_unaggregated_history(readings, sample))
