"""Registry of named streams and the target tables they use."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wellspark.plans.sessions import join_sessions
from wellspark.plans.surveys import latest_only
from wellspark.settings import Settings
from wellspark.sources.target import Target
from wellspark.streaming import configs, readings, surveys


class StreamDefinition(NamedTuple):
    source: str
    connect: Callable[[DataFrame, Target, Settings], DataStreamWriter]


STREAMS = {
    "daily_production": StreamDefinition(
        "readings",
        lambda df, target, _: readings.daily_production(df, target["daily_production"]),
    ),
    "distinct_readings": StreamDefinition(
        "readings",
        lambda df, target, _: readings.distinct_readings(
            df, target["distinct_readings"], target["unkeyed_readings"]
        ),
    ),
    "field_weekly_totals": StreamDefinition(
        "readings",
        lambda df, target, _: readings.field_weekly_totals(
            df, target["well_information"].read(), target["field_weekly_totals"]
        ),
    ),
    "flow_sessions": StreamDefinition(
        "readings",
        lambda df, target, _: readings.flow_sessions(df, target["flow_sessions"]),
    ),
    "well_state": StreamDefinition(
        "readings", lambda df, target, _: readings.well_state(df, target["well_state"])
    ),
    "incremental_load": StreamDefinition(
        "readings",
        lambda df, target, settings: readings.incremental_load(
            df,
            target["well_information"].read(),
            target["landed_readings"],
            target["booked_history"],
            settings,
        ),
    ),
    "survey_stations": StreamDefinition(
        "survey_responses",
        lambda df, target, _: surveys.survey_stations(df, target["survey_stations"]),
    ),
    "config_intake": StreamDefinition(
        "config_requests",
        lambda df, target, settings: configs.config_intake(
            df,
            target["cwb_config"],
            target["accepted_requests"],
            target["rejected_requests"],
            settings.run_date,
        ),
    ),
}

# For each append-only stream, the function that merges its rows across batches.
MERGE_FUNCTIONS = {"flow_sessions": join_sessions, "survey_stations": latest_only}


def read_merged_table(target: Target, name: str) -> DataFrame:
    """Read an append-only stream's table, merging all batches committed so far."""
    return MERGE_FUNCTIONS[name](target[name].read())


def compact(target: Target, name: str) -> None:
    """Overwrite an append-only table with its merged rows. The stream can then keep appending."""
    target[name].replace(read_merged_table(target, name))
