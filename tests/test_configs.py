"""Tests for configuration request ingestion."""

from decimal import Decimal

import pytest

from tests.builders import (
    SETTINGS,
    A,
    B,
    assert_rows_equal,
    parse_timestamp,
    make_config_request,
    create_df,
)
from wellspark.jobs import configs as jobs
from wellspark.plans.configs import rejected_requests


def test_reject_reason_is_first_failed_validation(spark):
    invalid_fields_by_reason = {
        "name_missing": {"config_name": ""},
        "datum_md_depth": {"datum_md_depth": "1,000"},
        "wellhead_temperature": {"wellhead_temperature": "NaN"},
        "sandface_temperature": {"sandface_temperature": None},
        "name_length": {"config_name": "x" * 21},
        "flow_path": {"flow_path": "tubing"},
        "date_time": {"date_time": ""},
        "well_key": {"well_key": None},
    }
    requests = [make_config_request(99, config_name="\U0001f600" * 20)]
    overrides = {}
    for request_id, invalid_fields in reversed(
        list(enumerate(invalid_fields_by_reason.values()))
    ):
        overrides |= invalid_fields
        requests.append(make_config_request(request_id, **overrides))
    rejected_df = rejected_requests(create_df(spark, "config_requests", requests))
    assert_rows_equal(
        rejected_df, enumerate(invalid_fields_by_reason), "request_id", "reject_reason"
    )


def test_ids_increment_per_well_and_are_stable_across_retries(
    spark, target, monkeypatch
):
    configs_table, accepted_table, rejected_table = (
        target[name] for name in ("configs", "accepted", "rejected")
    )
    jobs.merge_existing_configs(
        create_df(spark, "wellbore_configs", [(A, Decimal(2)), (A, None)]),
        configs_table,
    )
    rows = [
        make_config_request(1 << 40, config_name="O'Neil", datum_md_depth="1e3"),
        make_config_request(
            1, flow_path="Annulus", datum_md_depth="5000.5", date_time="2020-02-29"
        ),
        make_config_request(2, config_name=None),
        make_config_request(3, B, flow_path="Casing"),
    ]
    requests_df = create_df(spark, "config_requests", rows)
    args = requests_df, configs_table, accepted_table, rejected_table, SETTINGS.run_date
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(configs_table, "append", lambda df: 1 / 0)
        jobs.ingest_requests(*args)
    for _ in range(2):
        assert jobs.ingest_requests(*args).isEmpty()

    expected = [
        (A, 3, parse_timestamp("2020-02-29"), "Workover", 1, 5001, 60, 60),
        (A, 4, parse_timestamp("2024-01-10"), "O'Neil", 0, 1000, 60, 60),
        (B, 1, parse_timestamp("2024-01-10"), "Workover", 3, 60, 60, 60),
    ]
    assert_rows_equal(
        configs_table.read(), [(A, 2, *[None] * 6), (A, *[None] * 7), *expected]
    )
    expected_log = [
        (1, A, 3, None),
        (2, A, None, "name_missing"),
        (3, B, 1, None),
        (1 << 40, A, 4, None),
    ]
    assert_rows_equal(
        jobs.build_request_log(accepted_table, rejected_table), expected_log
    )
