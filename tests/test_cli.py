"""Tests for the CLI, including the full refresh job."""

import shutil
from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from tests.builders import (
    A,
    assert_rows_equal,
    parse_timestamp,
    count_rows,
    make_config_request,
    create_df,
    make_reading,
    make_survey_body,
)
from tests.comparison import assert_tables_equal, run_reference_sql
from wellspark import InputFolder, cli
from wellspark.cli import main
from wellspark.jobs.refresh import RefreshJob
from wellspark.operators.columns import SchemaError
from wellspark.queries.statements import load_sql
from wellspark.sources.survey_service import SurveyService


@pytest.fixture
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture
def run(folder, target):
    def run_command(command, *extra_args, run_date="2023-02-02"):
        date_args = ["--run-date", run_date] if run_date else []
        main(
            [
                command,
                "--input",
                folder,
                "--target",
                target.folder.path,
                *date_args,
                *extra_args,
            ]
        )

    return run_command


def test_refresh_writes_nothing_on_invalid_input_schema(spark, folder, tmp_path):
    input_dir = shutil.copytree(
        folder, tmp_path / "inputs", copy_function=shutil.copyfile
    )
    shutil.copyfile(
        input_dir / "readings.parquet", input_dir / "config_requests.parquet"
    )
    with pytest.raises(SchemaError, match="config_requests"):
        main(
            ["refresh", "--input", str(input_dir), "--target", str(tmp_path / "target")]
        )
    assert not (tmp_path / "target").exists()


def test_reload_then_upsert_matches_full_reload(run, folder, target):
    run("reload-history", "--portions", "2", run_date="2022-06-01")
    run("upsert-history", "--previous-run", "2022-06-01")
    expected = run_reference_sql(load_sql("production_full_reload"), folder)
    assert_tables_equal(target["production_history"].read(), expected)


def test_ingest_into_new_target_continues_existing_id_sequence(run, folder, target):
    run("take-in-requests")
    expected = run_reference_sql(load_sql("config_intake_accepted"), folder)
    assert_tables_equal(target["accepted_requests"].read(), expected)


def test_areas_option_filters_wells(run, target):
    run("append-history", "--areas", "kenai - ken")
    areas = {
        area.strip().lower()
        for (area,) in count_rows(target["well_master"].read(), "area_name")
    }
    assert areas == {"kenai - ken"}
    assert not target["booked_history"].read().isEmpty()


def test_query_writes_its_result(spark, folder, tmp_path):
    query_name = "history_freshness"
    output_path = str(tmp_path / "result")
    main(
        [
            "query",
            query_name,
            "--input",
            folder,
            "--run-date",
            "2023-02-02",
            "--output",
            output_path,
        ]
    )
    assert_tables_equal(
        spark.read.parquet(output_path), run_reference_sql(load_sql(query_name), folder)
    )


def test_ingest_merges_new_configs_from_later_extracts(spark, target, tmp_path):
    first_config = (A, Decimal(1))
    second_config = (A, Decimal(7))
    for i, existing_configs in enumerate(
        [[first_config], [first_config, second_config]]
    ):
        inputs = InputFolder(spark, str(tmp_path / str(i)))
        inputs.add(
            "wellbore_configs", create_df(spark, "wellbore_configs", existing_configs)
        )
        inputs.add(
            "config_requests",
            create_df(spark, "config_requests", [make_config_request(i)]),
        )
        main(
            [
                "take-in-requests",
                "--input",
                inputs.folder.path,
                "--target",
                target.folder.path,
            ]
        )
    assert_rows_equal(
        target["cwb_config"].read(), [(1,), (2,), (7,), (8,)], "wb_config_id"
    )


def test_import_fetches_only_missing_surveys(run, target, monkeypatch):
    # Stub the service with a fixed synthetic response and dummy credentials.
    response = 200, make_survey_body((0, 0), (10, 9))
    stub_service = partial(
        SurveyService, transport=lambda _: response, login=lambda: ("u", "p")
    )
    monkeypatch.setattr(cli, "SurveyService", stub_service)
    run("refresh")
    before_df = target["cwb_config_details"].read()
    for _ in range(2):
        main(
            [
                "import-surveys",
                "--target",
                target.folder.path,
                "--base-url",
                "https://x.invalid",
            ]
        )

    added_df = target["cwb_config_details"].read().exceptAll(before_df)
    wells_df = target["well_information"].read().join(added_df, "well_key", "left_semi")
    assert added_df.count() == 2 * wells_df.count() > 0
    expected_apis_df = wells_df.selectExpr("concat(api_fm, '00')").distinct()
    assert count_rows(target["survey_responses"].read(), "api14") == count_rows(
        expected_apis_df
    )


def test_bootstrap_creates_well_and_history_tables(run, folder, target):
    run("bootstrap", "--area-text", "Kenai", run_date=None)
    for table_name, kind in {
        "sample_wells": "well",
        "sample_history": "production",
    }.items():
        expected = run_reference_sql(load_sql(f"bootstrap_{kind}_table"), folder)
        assert_tables_equal(
            target[table_name].read().toDF(*expected.column_names), expected
        )


def test_merge_master_logs_newly_in_scope_wells_as_inserts(run, folder, target):
    run("merge-master", "--areas", "Kenai - KEN")
    run("merge-master")
    expected = run_reference_sql(load_sql("well_master_basic"), folder)
    assert_tables_equal(target["well_master"].read(), expected)
    inserted_df = (
        target["well_master_changes"].read().filter("change_kind = 'inserted'")
    )
    assert (
        inserted_df.count() == expected.num_rows
        and len(count_rows(inserted_df, "master_version")) == 2
    )


def test_stream_processes_each_input_file_once(spark, target, tmp_path):
    path_args = ["--input", str(tmp_path / "inbox"), "--target", target.folder.path]
    for day in ("2021-01-01", "2021-01-02"):
        create_df(spark, "readings", [make_reading(A, day, gas=1)]).write.mode(
            "append"
        ).parquet(path_args[1])
        main(["stream", "flow_sessions", *path_args])
    main(["compact", "flow_sessions", *path_args[2:]])
    assert_rows_equal(
        target["flow_sessions"].read(),
        [(A, parse_timestamp("2021-01-01"), parse_timestamp("2021-01-02"), 2, 2, 0)],
    )
