"""Tests for production history loads. With run date 2024-01-10, Jan 8 is the last settled day."""

from datetime import date

import pytest

from tests.builders import (
    SETTINGS,
    A,
    B,
    Z,
    assert_rows_equal,
    parse_timestamp,
    count_rows,
    get_executed_plan,
    create_df,
    make_reading,
    count_shuffled_rows,
)
from wellspark import InputFolder
from wellspark.jobs import production as jobs
from wellspark.plans import audits, production
from wellspark.plans.readings import was_posted_before
from wellspark.plans.wells import get_distinct_wells
from wellspark.queries import DEFAULT_SETTINGS, shared
from wellspark.schemas import GAS, OIL, PRESSURE_COLUMNS
from wellspark.sources.scratch import materialize

COMPARED_COLUMNS = ("well_key", "date_time", GAS, OIL, *PRESSURE_COLUMNS)
LAST_DAY = SETTINGS.last_settled_day
READINGS = [
    make_reading(f"{A}.01", "2024-01-07", gas=10, tubing=100),
    make_reading(f"{A}.02", "2024-01-07", gas=5, tubing=120),
    make_reading(f"{A}.01", "2024-01-08", gas=7, oil=1, casing=30),
    make_reading(f"{A}.01", "2024-01-08 06:00", gas=2, tubing=90, casing=40),
    make_reading(f"{A}.01", "2024-01-09", gas=9, oil=9, tubing=9, casing=9),
    make_reading(f"{Z}.01", "2024-01-07", gas=9),
    make_reading(f"{A}.01", None, gas=9),
    make_reading(None, "2024-01-07", gas=9),
]
JAN_7_ROW = (A, parse_timestamp("2024-01-07"), 15, None, 120, 0)
JAN_8_ROW = (A, parse_timestamp("2024-01-08"), 9, 1, 90, 40)
JAN_9_ROW = (A, parse_timestamp("2024-01-09"), 9, 9, 9, 9)


@pytest.fixture
def readings(spark):
    return create_df(spark, "readings", READINGS)


def master(spark, *rows):
    return create_df(spark, "well_key string, property_code string", rows or [(A, A)])


def test_daily_history_does_not_double_count_duplicate_wells(spark, readings):
    history = production.build_daily_history(
        readings, master(spark, (A, A), (A, A)), LAST_DAY
    )
    assert_rows_equal(history, [JAN_7_ROW, JAN_8_ROW], *COMPARED_COLUMNS)
    assert_rows_equal(
        production.summarize_by_month(history), [(date(2024, 1, 1), 2, 1, 24, 1, None)]
    )


def test_history_by_timestamp_preserves_intraday_readings(readings):
    history = production.build_history_by_timestamp(readings, LAST_DAY).filter(
        f"well_key = '{A}'"
    )
    assert_rows_equal(
        history, [(1, 15, 120), (2, 7, 0), (3, 2, 90)], "row_no", GAS, "tubing_pressure"
    )


def test_zero_fill_leaves_pressures_null(readings):
    jan_7_history = production.build_zero_filled_history(readings).filter(
        "date_time = '2024-01-07'"
    )
    assert_rows_equal(
        jan_7_history, [(A, 0, None), (Z, 0, None)], "well_key", OIL, "casing_pressure"
    )


def test_cutoff_filter_and_column_pruning_are_pushed_down(spark, data_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    inputs = InputFolder(spark, f"{data_dir}/sf0.001")
    wells = get_distinct_wells(inputs["completions"])
    plan = get_executed_plan(
        production.build_daily_history(inputs["readings"], wells, date(2022, 1, 1))
    )
    assert "LessThan(date_time,2022-01-02" in plan
    assert "partial_sum" in plan and "posted_at" not in plan


def test_incremental_load_appends_only_after_per_well_high_water_mark(
    spark, target, readings
):
    history = target["booked_history"]

    def run_load(day, readings_df, wells):
        return jobs.append_new_days(
            readings_df, wells, history, SETTINGS.on(date(2024, 1, day))
        )

    assert_rows_equal(
        run_load(9, readings, master(spark)), [JAN_7_ROW], *COMPARED_COLUMNS
    )
    assert_rows_equal(
        run_load(10, readings, master(spark)), [JAN_8_ROW], *COMPARED_COLUMNS
    )
    assert run_load(10, readings, master(spark)).isEmpty()
    with_late_reading = create_df(
        spark,
        "readings",
        [*READINGS, make_reading(f"{A}.01", "2024-01-08 23:00", gas=1)],
    )
    new_well_row = (Z, parse_timestamp("2024-01-07"), 9, None, 0, 0)
    assert_rows_equal(
        run_load(11, with_late_reading, master(spark, (A, A), (Z, Z))),
        [JAN_9_ROW, new_well_row],
        *COMPARED_COLUMNS,
    )

    full_history = production.build_daily_history(
        with_late_reading, master(spark), date(2024, 1, 9)
    )
    expected_drift = [
        (A, parse_timestamp("2024-01-08"), "different", 10, 9),
        (*new_well_row[:2], "only_incremental", None, 9),
    ]
    assert_rows_equal(
        audits.find_history_drift(history.read(), full_history), expected_drift
    )


def test_upsert_recomputes_affected_days_from_all_readings(spark, target):
    old_rows = [
        make_reading(f"{A}.01", "2023-11-01", "2023-11-02", gas=1),
        make_reading(f"{A}.01", "2023-12-01", "2023-12-02", gas=2),
        make_reading(f"{A}.01", "2024-01-04", "2024-01-04 12:00", gas=3),
    ]
    new_rows = [
        make_reading(f"{A}.02", "2023-12-01", tubing=-999),
        make_reading(A, "2024-01-09", "2024-01-10"),
    ]
    history = target["production_history"]
    previous_run = date(2024, 1, 5)
    jobs.reload_history(
        create_df(spark, "readings", old_rows),
        master(spark),
        history,
        SETTINGS.on(previous_run),
    )
    args = (
        create_df(spark, "readings", old_rows + new_rows),
        master(spark),
        history,
        SETTINGS,
        previous_run,
    )
    expected = [(1, 0, "kept"), (2, -999, "updated"), (3, 0, "inserted")]
    assert_rows_equal(
        jobs.upsert_late_days(*args), expected, GAS, "tubing_pressure", "change_kind"
    )
    merged_counts = count_rows(history.read())
    jobs.upsert_late_days(*args)
    assert count_rows(history.read()) == merged_counts


def test_single_day_load_shuffles_small_fraction_of_readings(
    spark, data_dir, target, configure, executed_plans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    inputs = InputFolder(spark, f"{data_dir}/sf0.01")
    previous_run = date(2023, 2, 1)
    readings = inputs["readings"]
    wells = materialize(shared.basic_master(inputs, DEFAULT_SETTINGS))
    history = target["booked_history"]
    jobs.append_new_days(
        readings.filter(was_posted_before(previous_run)),
        wells,
        history,
        DEFAULT_SETTINGS.on(previous_run),
    )

    executed_plans.clear()
    appended = jobs.append_new_days(readings, wells, history, DEFAULT_SETTINGS)
    assert (
        0
        < appended.count()
        < count_shuffled_rows(executed_plans)
        < readings.count() / 10
    )

    new_well_key = min(
        history.read().groupBy("well_key").count().filter("count > 700").collect()
    )[0]
    history.replace(history.read().filter(f"well_key <> '{new_well_key}'"))
    executed_plans.clear()
    appended = jobs.append_new_days(readings, wells, history, DEFAULT_SETTINGS)
    assert (
        700
        < appended.count()
        < count_shuffled_rows(executed_plans)
        < readings.count() / 5
    )

    executed_plans.clear()
    loaded_until = DEFAULT_SETTINGS.on(previous_run).last_settled_day
    last_day = DEFAULT_SETTINGS.last_settled_day
    affected_days = materialize(
        production.find_affected_days(
            readings, wells, previous_run, loaded_until, last_day
        )
    )
    recomputed = materialize(production.recompute_days(readings, affected_days))
    assert (
        0
        < recomputed.count()
        < count_shuffled_rows(executed_plans)
        < readings.count() / 20
    )


def test_reload_resumes_after_failed_step(spark, target, readings):
    history = target["production_history"]
    history.replace(readings.limit(1))

    def inject_failure(df):
        return materialize(df).filter("assert_true(well_key = 'none') IS NULL")

    for inputs in [
        (inject_failure(readings), master(spark)),
        (readings, inject_failure(master(spark))),
    ]:
        with pytest.raises(Exception, match="is not true"):
            jobs.reload_history_in_batches(
                *inputs, target["production_history"], SETTINGS
            )
        assert history.read().count() == 1
    assert jobs.reload_history_in_batches(
        inject_failure(readings), master(spark), history, SETTINGS
    )
    assert_rows_equal(
        target["production_history"].read(), [JAN_7_ROW, JAN_8_ROW], *COMPARED_COLUMNS
    )


def test_restart_loads_only_pending_batches(spark, target):
    rows = [
        make_reading(well, day, gas=1)
        for well in (A, B)
        for day in ("1975-03-01", "2024-01-01")
    ]
    readings = create_df(spark, "readings", rows)
    history = target["production_history"]
    assert not jobs.reload_history_in_batches(
        readings, master(spark), history, SETTINGS, 2, at_most=1
    )
    for first_well in (A, B):
        assert jobs.reload_history_in_batches(
            readings, master(spark, (B, B)), history, SETTINGS, 2
        )
        expected = [
            (first_well, parse_timestamp("1975-03-01")),
            (B, parse_timestamp("2024-01-01")),
        ]
        assert_rows_equal(history.read(), expected, "well_key", "date_time")


def test_reload_scans_readings_once_and_balances_batch_sizes(
    spark, data_dir, target, executed_plans
):
    inputs = InputFolder(spark, f"{data_dir}/sf0.01")
    history = target["production_history"]
    wells = shared.get_wells_in_scope(inputs, DEFAULT_SETTINGS)
    future_settings = DEFAULT_SETTINGS.on(date(2040, 1, 1))
    jobs.reload_history_in_batches(inputs["readings"], wells, history, future_settings)
    assert sum("readings.parquet" in plan for plan in executed_plans) == 1
    write_paths = history.read().selectExpr(
        "substring_index(input_file_name(), '/table_part', 1)"
    )
    batch_sizes = count_rows(write_paths).values()
    assert len(batch_sizes) == 4 and max(batch_sizes) < 1.5 * min(batch_sizes)
