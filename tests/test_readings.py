"""Tests for validation of the readings feed."""

import pytest

from tests.builders import (
    A,
    B,
    assert_rows_equal,
    make_completion,
    get_executed_plan,
    create_df,
    make_reading,
)
from wellspark.operators import joins
from wellspark.plans.readings import with_reject_reason


@pytest.mark.parametrize("join", ["BroadcastHashJoin", "ShuffledHashJoin"])
def test_validation_uses_hash_join_without_sorting(spark, configure, monkeypatch, join):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    if join == "ShuffledHashJoin":
        monkeypatch.setattr(joins, "KEY_SET_BYTES", 100)
    keys = [A] * 50 + [B] * 50 + [f"{A} ", "", None]
    readings = create_df(
        spark, "readings", [make_reading(key, "2021-01-05", gas=1) for key in keys]
    )
    completions = create_df(
        spark,
        "completions",
        [make_completion(A), make_completion(A), make_completion(None)],
    )
    validated = with_reject_reason(readings, completions)
    plan = get_executed_plan(validated)
    assert join in plan and "Sort" not in plan
    assert_rows_equal(
        validated,
        [(None,)] * 50 + [("unknown_completion",)] * 52 + [("no_key",)],
        "reason",
    )
