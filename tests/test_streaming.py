"""Streaming tests. By default, each stream restarts after every batch and replays the last one."""

from pathlib import Path

import pytest

from tests.builders import (
    SETTINGS,
    A,
    B,
    assert_rows_equal,
    parse_timestamp,
    make_config_request,
    create_df,
    make_reading,
    count_shuffled_rows,
    make_survey_body,
)
from wellspark.plans.production import fill_null_pressures
from wellspark.schemas import GAS
from wellspark.sources import parquet_tables
from wellspark.streaming import runner
from wellspark.streaming.catalog import STREAMS, compact, read_merged_table


@pytest.fixture
def feed(spark, target, tmp_path):
    input_dir = str(tmp_path / "inbox")
    checkpoint = tmp_path / "checkpoint"
    master_rows = [(A, A, "north  "), (B, B, None)]
    schema = "well_key string, property_code string, field_name string"
    target["well_information"].replace(create_df(spark, schema, master_rows))

    def run_stream(name, *batches, restarts=True):
        source, build_writer = STREAMS[name]

        def process_available():
            writer = build_writer(
                runner.read_stream(spark, input_dir, source, 1), target, SETTINGS
            )
            query = runner.start(writer, str(checkpoint))
            query.awaitTermination()
            return query.lastProgress

        for batch in batches:
            create_df(spark, source, batch).coalesce(1).write.mode("append").parquet(
                input_dir
            )
            if restarts or batch is batches[-1]:
                process_available()
        # Delete the last commit file to simulate a mid-batch failure and force a replay.
        last_batch_id = max(
            int(path.name) for path in Path(checkpoint, "commits").glob("[0-9]*")
        )
        for filename in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            Path(checkpoint, "commits", filename).unlink(missing_ok=True)
        assert process_available()["batchId"] == last_batch_id

    return run_stream


def test_late_readings_update_daily_production(feed, target):
    feed(
        "daily_production",
        [
            make_reading(f"{A}.01", "2021-01-05", gas=1),
            make_reading(f"{A}.01", "2024-01-05", gas=8),
        ],
        [
            make_reading(f"{A}.02", "2021-01-05 09:00", gas=2, tubing=-999),
            make_reading(A, None),
        ],
    )
    daily_production = fill_null_pressures(target["daily_production"].read())
    assert_rows_equal(
        daily_production,
        [(2, 3, -999), (1, 8, 0)],
        "reading_count",
        GAS,
        "tubing_pressure",
    )


def make_monthly_readings(wells):
    return [
        make_reading(str(well), f"2021-0{month}-05", gas=1)
        for well in wells
        for month in (1, 2, 3)
    ]


def test_daily_production_shuffles_each_row_once(
    feed, target, configure, executed_plans, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(parquet_tables, "MOST_TASK_ROWS", 100)
    feed(
        "daily_production",
        make_monthly_readings(range(100)),
        make_monthly_readings(range(50, 150)),
    )
    assert 0 < count_shuffled_rows(executed_plans) <= 300 + 600
    daily_production = target["daily_production"].read()
    assert_rows_equal(
        daily_production, [(1, 1)] * 300 + [(2, 2)] * 150, "reading_count", GAS
    )
    # Six tasks, two of which may span a month boundary and write an extra file.
    assert 6 <= len(daily_production.inputFiles()) <= 8


def test_high_frequency_readings_are_aggregated_before_shuffle(
    feed, target, executed_plans
):
    feed("daily_production", [make_reading(A, "2021-01-05 09:00", gas=1)] * 2000)
    assert 0 < count_shuffled_rows(executed_plans) < 10
    assert_rows_equal(
        target["daily_production"].read(), [(2000, 2000)], "reading_count", GAS
    )


def test_deduplication_drops_duplicates_and_keeps_restatements(feed, target):
    original = make_reading(A, "2021-01-05", "2021-01-06", gas=1)
    unkeyed = make_reading(None, "2021-01-05")
    duplicate = original | {"posted_at": parse_timestamp("2023-01-01")}
    restated = original | {GAS: None}
    feed(
        "distinct_readings",
        [original, original, unkeyed],
        [duplicate, restated, unkeyed],
    )
    assert_rows_equal(target["distinct_readings"].read(), [(1,), (None,)], GAS)
    assert target["unkeyed_readings"].read().count() == 2


def test_deduplication_shuffles_each_row_once(
    feed, target, configure, executed_plans, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(parquet_tables, "MOST_TASK_ROWS", 100)
    monkeypatch.setattr(parquet_tables, "PREFILTER_SLOTS", 100)
    feed(
        "distinct_readings",
        make_monthly_readings(range(100)),
        make_monthly_readings(range(50, 150)),
    )
    assert 0 < count_shuffled_rows(executed_plans) <= 300 + 600
    expected = [
        (row["well_key"], row["date_time"]) for row in make_monthly_readings(range(150))
    ]
    assert_rows_equal(
        target["distinct_readings"].read(), expected, "well_key", "date_time"
    )


def test_deduplicating_small_batch_avoids_full_table_shuffle(
    feed, target, executed_plans
):
    feed(
        "distinct_readings",
        make_monthly_readings(range(100)),
        make_monthly_readings([99, 100]),
    )
    assert 0 < count_shuffled_rows(executed_plans) < 300 + 30
    assert target["distinct_readings"].read().count() == 303


def test_weekly_totals_accumulate_across_batches(feed, target):
    sunday, monday = "2024-01-07 23:59", "2024-01-08"
    feed(
        "field_weekly_totals",
        [
            make_reading(A, monday, gas=1),
            make_reading(B, sunday, oil=2),
            make_reading("unknown", monday, gas=9),
        ],
        [make_reading(A, sunday, gas=4), make_reading(B, sunday, oil=-1)],
    )
    first_week = parse_timestamp("2024-01-01").date()
    second_week = parse_timestamp(monday).date()
    expected = [
        ("NORTH", first_week, 1, 4, 0, 0),
        ("NORTH", second_week, 1, 1, 0, 0),
        (None, first_week, 2, 0, 1, 0),
    ]
    assert_rows_equal(target["field_weekly_totals"].read(), expected)


def test_late_reading_merges_two_sessions(feed, target):
    days = ["2021-03-24", "2021-03-30", "2021-04-02 00:00:00.000001"]
    feed(
        "flow_sessions",
        [
            *(make_reading(A, day, gas=1) for day in days),
            make_reading(A, "2021-04-01", gas=0),
        ],
        [make_reading(A, "2021-03-27", oil=5)],
    )
    expected = [
        (A, parse_timestamp(days[0]), parse_timestamp(days[1]), 3, 2, 5),
        (A, parse_timestamp(days[2]), parse_timestamp(days[2]), 1, 1, 0),
    ]
    assert_rows_equal(read_merged_table(target, "flow_sessions"), expected)


def test_out_of_order_reading_does_not_overwrite_latest_pressure(feed, target):
    feed(
        "well_state",
        [
            make_reading(A, "2024-01-05", tubing=50),
            make_reading(A, "2024-01-06", gas=1, tubing=0),
        ],
        [
            make_reading(A, "2024-01-01", gas=2, tubing=900),
            make_reading(B, "2024-01-02"),
        ],
    )
    expected = [
        (A, parse_timestamp("2024-01-06"), 3, 3, 50, parse_timestamp("2024-01-05")),
        (B, parse_timestamp("2024-01-02"), 1, 0, None, None),
    ]
    assert_rows_equal(target["well_state"].read(), expected)


@pytest.mark.parametrize("restarts", [True, False])
def test_incremental_load_appends_only_settled_days(feed, target, restarts):
    first_posted_at = "2024-01-05 06:00"
    second_posted_at = "2024-02-01 06:00"
    feed(
        "incremental_load",
        [
            make_reading(A, "2024-01-03", first_posted_at, gas=1),
            make_reading(A, "2024-01-04", first_posted_at, gas=2),
        ],
        [
            make_reading(A, "2024-01-02", second_posted_at, gas=10),
            make_reading(A, "2024-01-04", second_posted_at, gas=20),
            make_reading(B, "2020-01-01", second_posted_at, gas=30),
        ],
        restarts=restarts,
    )
    assert_rows_equal(
        target["booked_history"].read(), [(A, 1), (A, 22), (B, 30)], "well_key", GAS
    )
    assert target["landed_readings"].read().count() == 5


def test_restart_does_not_shuffle_landed_readings(
    feed, target, configure, executed_plans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    feed(
        "incremental_load", [make_reading(A, "2024-01-03", "2024-01-05", gas=1)] * 2000
    )
    executed_plans.clear()
    feed("incremental_load", [make_reading(A, "2024-01-04", "2024-01-06", gas=1)])
    assert 0 < count_shuffled_rows(executed_plans) < 100
    assert_rows_equal(target["booked_history"].read(), [(2000,), (1,)], GAS)


def test_only_newer_successful_response_replaces_survey(feed, target):
    def make_response(response_id, api14, *depths, status=200):
        return response_id, api14, status, None, make_survey_body(*depths)

    feed(
        "survey_stations",
        [
            make_response(1, "a", (0, 0), (9, 9)),
            make_response(5, "b", (5, 5)),
            make_response(6, "b", (6, None)),
        ],
        [
            make_response(2, "a", (7, 6)),
            make_response(4, "b", (1, 1), (2, 2)),
            make_response(7, "a", (1, 1), status=500),
        ],
    )
    compact(target, "survey_stations")
    assert_rows_equal(
        target["survey_stations"].read(), [("a", 1, 2, 7, 6), ("b", 1, 5, 5, 5)]
    )


@pytest.mark.parametrize("name", ["flow_sessions", "survey_stations"])
def test_rows_written_scale_with_batch_size_not_table_size(spark, feed, target, name):
    def make_row(seq, key):
        if name == "flow_sessions":
            return make_reading(str(key), "2021-03-24", gas=seq + 1)
        return seq, str(key), 200, None, make_survey_body((seq, seq))

    feed(name, [make_row(key, key) for key in range(300)])
    compact(target, name)
    existing_files = set(target[name].read().inputFiles())
    feed(name, [make_row(1000 + key, key) for key in range(290, 310)])
    assert (
        spark.read.parquet(
            *set(target[name].read().inputFiles()) - existing_files
        ).count()
        == 20
    )
    assert read_merged_table(target, name).count() == 310


def test_config_id_sequence_continues_across_batches(feed, target):
    feed(
        "config_intake",
        [make_config_request(1), make_config_request(2, config_name="")],
        [
            make_config_request(3),
            make_config_request(4, B),
            make_config_request(5, None),
        ],
    )
    assert_rows_equal(
        target["cwb_config"].read(),
        [(A, 1), (A, 2), (B, 1)],
        "well_key",
        "wb_config_id",
    )
    assert_rows_equal(target["rejected_requests"].read(), [(2,), (5,)], "request_id")
